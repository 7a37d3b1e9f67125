"""Runnable jobs: each reads the tables stored under one folder and returns a DataFrame.

Every function has the signature ``job(spark, tables_dir)``. ``tables_dir``
holds ``ledger_trades.parquet``, ``screener_legs.parquet``,
``instruments.parquet`` and ``trade_models.parquet``. The jobs use the
default parameters of :mod:`tradeflow.config`; call the functions in
:mod:`tradeflow.plans` directly to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.config import ForecastParams, ReconcileParams
from tradeflow.plans import dashboards as dash
from tradeflow.plans import backtest as bt
from tradeflow.plans.backtest import forecast_backtest as _forecast_backtest
from tradeflow.plans import ledger_reports as lr
from tradeflow.plans import changes, clocks, fills, odds, pairing, risk
from tradeflow.plans import quality as q
from tradeflow.plans import reconcile as rc
from tradeflow.plans.forecast import ForecastParts
from tradeflow.plans.forecast import forecast_by_model_code as _forecast_by_model_code
from tradeflow.sources import tables as src

RECONCILE = ReconcileParams()
FORECAST = ForecastParams()


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return src.read_ledger(spark, src.table_path(root, "ledger_trades"))


def _legs(spark: SparkSession, root: str) -> DataFrame:
    return src.read_legs(spark, src.table_path(root, "screener_legs"))


def _instruments(spark: SparkSession, root: str) -> DataFrame:
    return src.read_instruments(spark, src.table_path(root, "instruments"))


def _trade_models(spark: SparkSession, root: str) -> DataFrame:
    return src.read_trade_models(spark, src.table_path(root, "trade_models"))


def _reconcile(spark: SparkSession, root: str) -> rc.ReconcileParts:
    return rc.ReconcileParts(_ledger(spark, root), _legs(spark, root), RECONCILE)


def _forecast(spark: SparkSession, root: str) -> ForecastParts:
    return ForecastParts(_ledger(spark, root), FORECAST)


# Sources ---------------------------------------------------------------


def load_ledger_trades(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed ledger, every row kept, partitioned by ``close_date``, and return the new table."""
    target = src.new_table_path(spark, "ledger_trades")
    src.write_ledger_table(src.load_ledger_trades(spark, src.table_path(root, "ledger_trades")), target)
    return src.read_ledger_table(spark, target)


def load_screener_legs(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed screener legs, repeats and open legs kept, and return the new table."""
    target = src.new_table_path(spark, "screener_legs")
    src.write_leg_table(src.load_screener_legs(spark, src.table_path(root, "screener_legs")), target)
    return src.read_legs(spark, target)


# Reconciliation --------------------------------------------------------


def model_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    return _reconcile(spark, root).bounds


def legs_to_deals(spark: SparkSession, root: str) -> DataFrame:
    return _reconcile(spark, root).deals


def ledger_deals(spark: SparkSession, root: str) -> DataFrame:
    return _reconcile(spark, root).trades


def clip_screener_deals(spark: SparkSession, root: str) -> DataFrame:
    return _reconcile(spark, root).clipped_deals


def clip_ledger_deals(spark: SparkSession, root: str) -> DataFrame:
    return _reconcile(spark, root).clipped_trades


def candidate_matches(spark: SparkSession, root: str) -> DataFrame:
    return _reconcile(spark, root).candidates


def nearest_match(spark: SparkSession, root: str) -> DataFrame:
    return _reconcile(spark, root).matches


def screener_deal_metrics(spark: SparkSession, root: str) -> DataFrame:
    parts = _reconcile(spark, root)
    return rc.screener_deal_metrics(parts.clipped_deals, parts.legs, RECONCILE)


def flat_cost_model(spark: SparkSession, root: str) -> DataFrame:
    parts = _reconcile(spark, root)
    return rc.flat_cost_model(parts.clipped_deals, parts.legs, RECONCILE)


def explode_entry_prices(spark: SparkSession, root: str) -> DataFrame:
    return rc.explode_entry_prices(_legs(spark, root))


def entry_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return _reconcile(spark, root).entry_prices


def min_sell_order_price(spark: SparkSession, root: str) -> DataFrame:
    return rc.min_sell_order_price(_ledger(spark, root), RECONCILE.side)


def ledger_deal_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _reconcile(spark, root).ledger_side


def unmatched_screener_deals(spark: SparkSession, root: str) -> DataFrame:
    parts = _reconcile(spark, root)
    return rc.unmatched_screener_deals(parts.clipped_deals, parts.trades, RECONCILE)


def unmatched_ledger_trades(spark: SparkSession, root: str) -> DataFrame:
    parts = _reconcile(spark, root)
    return rc.unmatched_ledger_trades(parts.trades, parts.deals, RECONCILE)


def reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    return _reconcile(spark, root).report()


def reconciliation_by_model_code(spark: SparkSession, root: str) -> DataFrame:
    """The reconciliation of every code in ``trade_models`` in one plan, ``model_code`` first."""
    return rc.reconciliation_by_model_code(
        _ledger(spark, root), _legs(spark, root), _trade_models(spark, root), RECONCILE
    )


def reconciliation_summary_by_model_code(spark: SparkSession, root: str) -> DataFrame:
    """Per listed code and symbol: how many screener deals the ledger explains, and how closely."""
    return rc.reconciliation_summary_by_model_code(
        _ledger(spark, root), _legs(spark, root), _trade_models(spark, root), RECONCILE
    )


# Profit and loss, forecast ---------------------------------------------


def select_trades(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).trades


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).curve.select("id", "close_time", "net_profit", "cum_pnl")


def last_equity_point(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).last_point


def profit_stats(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).stats


def trade_rate(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).rate


def recent_quantile_offsets(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).offsets


def indexed_curve(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).indexed


def curve_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).endpoints


def chord_slope(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).chord


def ols_slope(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).slope


def median_drift_line(spark: SparkSession, root: str) -> DataFrame:
    from tradeflow.plans import pnl

    parts = _forecast(spark, root)
    return pnl.median_drift_line(parts.indexed, parts.stats, FORECAST)


def regression_line(spark: SparkSession, root: str) -> DataFrame:
    from tradeflow.plans import pnl

    parts = _forecast(spark, root)
    return pnl.regression_line(parts.indexed, parts.slope)


def chord_line(spark: SparkSession, root: str) -> DataFrame:
    from tradeflow.plans import pnl

    parts = _forecast(spark, root)
    return pnl.chord_line(parts.indexed, parts.endpoints, parts.chord)


def actual_series(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).actual


def last_chord_value(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).last_chord


def forecast_grid(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).grid.select("step", "step_time")


def forecast_fan(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).fan


def combine_series(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).combined


def attach_trade_fields(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).with_fields


def forecast_report(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root).report()


def forecast_by_model_code(spark: SparkSession, root: str) -> DataFrame:
    """The forecast chart of every code in ``trade_models`` in one plan, ``model_code`` first."""
    return _forecast_by_model_code(_ledger(spark, root), _trade_models(spark, root), FORECAST)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The forecast replayed at every past day's close and scored against the next days."""
    return _forecast_backtest(_ledger(spark, root), FORECAST)


def forecast_backtest_by_model_code(spark: SparkSession, root: str) -> DataFrame:
    """The forecast backtest of every code in ``trade_models`` in one plan, ``model_code`` first."""
    return bt.backtest_by_model_code(_ledger(spark, root), _trade_models(spark, root), FORECAST)


def forecast_coverage_by_model_code(spark: SparkSession, root: str) -> DataFrame:
    """Per listed code: share of complete backtest cutoffs inside each fan band, and the mean error."""
    return bt.forecast_coverage_by_model_code(_ledger(spark, root), _trade_models(spark, root), FORECAST)


# Dashboards --------------------------------------------------------------


def refresh_dashboards(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the reconciliation and forecast tables for every listed model code.

    The tables go to :func:`tradeflow.plans.dashboards.dashboard_folder`;
    the result counts their rows per dashboard and code.
    """
    return dash.refresh_dashboards(
        _ledger(spark, root),
        _legs(spark, root),
        _trade_models(spark, root),
        dash.dashboard_folder(spark),
        RECONCILE,
        FORECAST,
    )


# Ledger summaries --------------------------------------------------------


def model_daily_pnl(spark: SparkSession, root: str) -> DataFrame:
    return lr.model_daily_pnl(_ledger(spark, root))


def symbol_model_summary(spark: SparkSession, root: str) -> DataFrame:
    return lr.symbol_model_summary(_ledger(spark, root))


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return lr.category_breakdown(_ledger(spark, root))


def profit_stats_by_model(spark: SparkSession, root: str) -> DataFrame:
    return lr.profit_stats_by_model(_ledger(spark, root))


def equity_curve_by_model(spark: SparkSession, root: str) -> DataFrame:
    return lr.equity_curve_by_model(_ledger(spark, root), FORECAST)


def trend_by_model(spark: SparkSession, root: str) -> DataFrame:
    return lr.trend_by_model(_ledger(spark, root), FORECAST)


def latest_trades_by_model(spark: SparkSession, root: str) -> DataFrame:
    return lr.latest_trades_by_model(_ledger(spark, root), FORECAST.recent_n)


def latest_trade_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return lr.latest_trade_per_symbol(_ledger(spark, root))


def trade_sequence_in_symbol(spark: SparkSession, root: str) -> DataFrame:
    return lr.trade_sequence_in_symbol(_ledger(spark, root))


def ledger_trade_ordinal(spark: SparkSession, root: str) -> DataFrame:
    return lr.ledger_trade_ordinal(_ledger(spark, root))


def approx_profit_percentiles_by_model(spark: SparkSession, root: str) -> DataFrame:
    return lr.approx_profit_percentiles_by_model(_ledger(spark, root))


def approx_symbols_by_model(spark: SparkSession, root: str) -> DataFrame:
    return lr.approx_symbols_by_model(_ledger(spark, root))


# Data quality ------------------------------------------------------------


def explode_orders(spark: SparkSession, root: str) -> DataFrame:
    return q.explode_orders(_ledger(spark, root))


def orders_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write clean trades and quarantined ones to two tables, and return the quarantined ones with their reason."""
    clean, quarantine = (src.new_table_path(spark, name) for name in ("ledger_clean", "ledger_quarantine"))
    q.split_orders_quarantine(_ledger(spark, root), clean, quarantine)
    return spark.read.schema("id long, model_name string, reason string").parquet(quarantine)


def repeated_ledger_trades(spark: SparkSession, root: str) -> DataFrame:
    return q.repeated_ledger_trades(_ledger(spark, root))


def dedup_ledger_trades(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger with each repeated trade kept once, and return the new table."""
    target = src.new_table_path(spark, "ledger_distinct")
    q.write_dedup_ledger(_ledger(spark, root), target)
    return src.read_ledger_table(spark, target).drop("close_date")


def distinct_screener_legs(spark: SparkSession, root: str) -> DataFrame:
    return q.distinct_screener_legs(_legs(spark, root))


def unknown_ledger_symbols(spark: SparkSession, root: str) -> DataFrame:
    return q.unknown_ledger_symbols(_ledger(spark, root), _instruments(spark, root))


def instrument_trade_activity(spark: SparkSession, root: str) -> DataFrame:
    return q.instrument_trade_activity(_instruments(spark, root), _ledger(spark, root), _legs(spark, root))


def trades_by_model_code(spark: SparkSession, root: str) -> DataFrame:
    return q.trades_by_model_code(_ledger(spark, root), _trade_models(spark, root))


def open_legs_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return q.open_legs_by_symbol(_legs(spark, root))


# Risk and one-to-one pairing --------------------------------------------


def drawdown_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every losing stretch of each model's cumulative profit: depth, length and recovery."""
    return risk.drawdown_periods(_ledger(spark, root), FORECAST)


def peak_exposure_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per model name and date, the most trades and the largest notional open at one moment."""
    return risk.peak_exposure_by_day(_ledger(spark, root))


def one_to_one_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Screener deals and model trades paired one to one, closest first, unpaired ones included."""
    return pairing.one_to_one_reconciliation(_ledger(spark, root), _legs(spark, root), RECONCILE)


def profit_gap_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the gap between account and screener profit split by its causes."""
    return pairing.profit_gap_by_day(one_to_one_reconciliation(spark, root))


def clock_offset_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per week, how far the screener's clock runs ahead of the ledger's."""
    return clocks.clock_offset_estimate(_ledger(spark, root), _legs(spark, root), RECONCILE)


def best_stop_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per model name, the stop-loss level that would have earned the most on its past trades."""
    return risk.best_stop_by_model(_ledger(spark, root), FORECAST)


def profit_change_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per model name, when its trade profits changed level most clearly, and how likely chance explains it."""
    return changes.profit_change_by_model(_ledger(spark, root), FORECAST)


def order_fill_profit(spark: SparkSession, root: str) -> DataFrame:
    """Each trade's gross profit by its recorded orders, against the ledger's."""
    return fills.order_fill_profit(_ledger(spark, root))


def profit_probability_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Probability range of one model's cumulative profit over the next three days."""
    return odds.profit_probability_forecast(_ledger(spark, root), FORECAST)
