"""Reconciliation of screener deals with one model's ledger trades.

The screener records trade *legs*; legs sharing a symbol and a close time
form a *deal*. Each deal is paired with the ledger trade of the same symbol
that opens nearest to the deal's start, within a tolerance band, and the
report sets both sides' prices, volumes, costs and profit side by side.

Semantics kept from the dashboard this report feeds:

* matching is not one-to-one: one trade may win several deals, and a trade
  that was a candidate but won no deal is not shown;
* all unpaired trades of a symbol form one group, of which only the earliest
  survives;
* deal metrics come from every leg of the symbol entered within the deal
  (open legs and legs of overlapping deals included), and ledger metrics from
  every trade of the model opened within the matched trade's interval, with
  sums multiplied by the number of deals the trade won;
* each side is clipped to the other's overall time span first, so when either
  side is empty the report is empty.

The nearest trade is found in time order
(:mod:`tradeflow.plans.nearest`), and metrics over the rows within a deal or
trade are added up from blocks of neighbouring rows
(:func:`tradeflow.operators.intervals.interval_totals`). Where all pairs are
wanted, a binned equi-join lists them
(:class:`tradeflow.operators.intervals.BinnedIntervals`), never nested loops;
one-row bounds are attached with broadcast cross joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.config import ReconcileParams
from tradeflow.functions.prices import entry_price_values, min_side_price
from tradeflow.functions.timecols import ntz_literal, seconds_between, shift
from tradeflow.operators.ordered import materialize
from tradeflow.operators.intervals import BinnedIntervals, interval_totals
from tradeflow.plans.codes import MAX_CODES, code_names, tag_codes
from tradeflow.plans.nearest import NearestTrades

DEFAULT = ReconcileParams()

DEAL_COLUMNS = ["symbol", "deal_start", "deal_exit", "entry_prices", "leg_count"]
TRADE_COLUMNS = ["id", "symbol", "open_msk", "close_msk", "avg_price_entry", "orders"]

# Ledger columns the trade-side metrics read, carried next to the shifted times.
_METRIC_INPUTS = [
    "qty",
    "avg_price_exit",
    "realized_pnl",
    "commission",
    "funding",
    "trades_count",
    "profit_deposit",
    "unit_percent",
    "duration",
    "maximum_drawdown",
]

REPORT_COLUMNS = [
    "symbol",
    "min_time",
    "scr_start_time",
    "tmm_start_time",
    "scr_exit_time",
    "tmm_close_time",
    "tmm_duration_sec",
    "scr_first_entry_price",
    "tmm_first_entry_price",
    "scr_avg_entry_price",
    "tmm_avg_entry_price",
    "scr_close_price",
    "tmm_exit_price",
    "scr_trade_count",
    "tmm_trade_count",
    "scr_vol_usd",
    "tmm_vol_usd",
    "scr_pnl",
    "tmm_unit_percent",
    "tmm_profit_deposit",
    "tmm_realized_pnl",
    "scr_commission",
    "tmm_commission",
    "scr_funding",
    "tmm_funding",
    "scr_drawdown",
    "tmm_drawdown",
    "scr_link",
]


def model_trades(ledger: DataFrame, p: ReconcileParams = DEFAULT) -> DataFrame:
    """Ledger rows whose ``model_name`` contains the model code (case-sensitive)."""
    return ledger.filter(F.col("model_name").contains(p.model))


def model_time_bounds(ledger: DataFrame, p: ReconcileParams = DEFAULT) -> DataFrame:
    """One row: ``lo`` = earliest open + offset, ``hi`` = latest close + offset.

    Every category counts. Both are NULL when no trade belongs to the model.
    The offset is added after the aggregate, so the model filter still reaches
    the Parquet scan.
    """
    agg = model_trades(ledger, p).agg(F.min("open_time").alias("_lo"), F.max("close_time").alias("_hi"))
    return agg.select(shift("_lo", p.offset).alias("lo"), shift("_hi", p.offset).alias("hi"))


def legs_to_deals(legs: DataFrame, bounds: DataFrame | tuple, by: Sequence[str] = ()) -> DataFrame:
    """Closed legs inside the bounds grouped into deals by (symbol, close_time).

    ``bounds`` is the one-row ``lo, hi`` table or the pair of values; values
    become literals that reach the Parquet scan. ``entry_prices`` lists the
    distinct raw texts in ascending binary order, then one NULL if any leg
    had none. ``leg_count`` counts repeated rows.

    With key columns ``by``, ``bounds`` is a small table with one row per key
    and each key gets the deals of the legs inside its own bounds, keyed by
    those columns too.
    """
    closed = legs.filter(F.col("close_time").isNotNull())
    if isinstance(bounds, DataFrame):
        closed = closed.crossJoin(F.broadcast(bounds))
        lo, hi = F.col("lo"), F.col("hi")
    else:
        lo, hi = ntz_literal(bounds[0]), ntz_literal(bounds[1])
    inside = closed.filter((F.col("close_time") >= lo) & (F.col("entry_time") <= hi))
    deals = inside.groupBy(*by, "symbol", "close_time").agg(
        F.min("entry_time").alias("deal_start"),
        F.array_sort(F.collect_set("entry_price")).alias("_prices"),
        F.max(F.col("entry_price").isNull()).alias("_has_null"),
        F.count("*").alias("leg_count"),
    )
    prices = F.when(
        F.col("_has_null"), F.concat(F.col("_prices"), F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("_prices"))
    return deals.select(
        *by,
        "symbol",
        "deal_start",
        F.col("close_time").alias("deal_exit"),
        prices.alias("entry_prices"),
        "leg_count",
    )


def ledger_deals(ledger: DataFrame, p: ReconcileParams = DEFAULT, extra: list[str] | None = None) -> DataFrame:
    """The model's trades with both times present, moved onto the screener clock.

    ``extra`` ledger columns are carried along for the metrics.
    """
    return screener_clock(model_trades(ledger, p), p, extra)


def screener_clock(
    trades: DataFrame, p: ReconcileParams = DEFAULT, extra: list[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Trades with both times present, moved onto the screener clock, key columns ``by`` first."""
    return (
        trades.filter(F.col("open_time").isNotNull() & F.col("close_time").isNotNull())
        .select(
            *by,
            "id",
            "symbol",
            shift("open_time", p.offset).alias("open_msk"),
            shift("close_time", p.offset).alias("close_msk"),
            "avg_price_entry",
            "orders",
            *(extra or []),
        )
    )


def clip_screener_deals(deals: DataFrame, bounds: DataFrame | tuple, by: Sequence[str] = ()) -> DataFrame:
    """Deals overlapping [lo, hi], ends included; nothing when a bound is NULL.

    ``bounds`` is the one-row ``lo, hi`` table or the pair of values; with key
    columns ``by``, a small table of one row per key, joined on the keys.
    """
    if not isinstance(bounds, DataFrame):
        lo, hi = ntz_literal(bounds[0]), ntz_literal(bounds[1])
        return deals.filter((F.col("deal_start") <= hi) & (F.col("deal_exit") >= lo))
    attached = deals.join(F.broadcast(bounds), list(by)) if by else deals.crossJoin(F.broadcast(bounds))
    return (
        attached
        .filter((F.col("deal_start") <= F.col("hi")) & (F.col("deal_exit") >= F.col("lo")))
        .select(*deals.columns)
    )


def deal_span(deals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Earliest deal start ``_s`` and latest deal exit ``_e`` over all symbols.

    One row, or one row per key of ``by``.
    """
    return deals.groupBy(*by).agg(F.min("deal_start").alias("_s"), F.max("deal_exit").alias("_e"))


def clip_ledger_deals(
    trades: DataFrame, deals: DataFrame, span: DataFrame | tuple | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Trades overlapping the span from the earliest deal start to the latest deal exit.

    The span is taken over all symbols together, or given as ``span`` (one
    row of ``_s, _e``, or the pair of values); with no deals it is NULL and
    nothing is kept. With key columns ``by``, each key has its own span.
    """
    if isinstance(span, tuple):
        s, e = ntz_literal(span[0]), ntz_literal(span[1])
        return trades.filter((F.col("open_msk") <= e) & (F.col("close_msk") >= s))
    span = span if span is not None else deal_span(deals, by)
    attached = trades.join(F.broadcast(span), list(by)) if by else trades.crossJoin(F.broadcast(span))
    return (
        attached
        .filter((F.col("open_msk") <= F.col("_e")) & (F.col("close_msk") >= F.col("_s")))
        .select(*trades.columns)
    )


def _prefixed(prefix: str, by: Sequence[str]) -> list:
    return [F.col(c).alias(prefix + c) for c in by]


def _unprefixed(prefix: str, by: Sequence[str]) -> list:
    return [F.col(prefix + c).alias(c) for c in by]


def _bands(deals: DataFrame, trades: DataFrame, p: ReconcileParams, by: Sequence[str] = ()) -> BinnedIntervals:
    """Deals' tolerance bands and the trades of the same symbol (and keys) by their opening."""
    d = deals.select(
        *_prefixed("d_", by),
        F.col("symbol").alias("d_symbol"),
        F.col("deal_start").alias("d_start"),
        F.col("deal_exit").alias("d_exit"),
    )
    t = trades.select(
        *_prefixed("t_", by),
        F.col("id").alias("t_id"),
        F.col("symbol").alias("t_symbol"),
        F.col("open_msk").alias("t_open"),
        F.col("close_msk").alias("t_close"),
    )
    return BinnedIntervals(
        t,
        d,
        point_key=[*("t_" + c for c in by), "t_symbol"],
        point_time="t_open",
        interval_key=[*("d_" + c for c in by), "d_symbol"],
        start=shift("d_start", -p.tolerance),
        end=shift("d_exit", p.tolerance),
        bin_width=p.bin_width,
    )


def candidate_matches(
    deals: DataFrame, trades: DataFrame, p: ReconcileParams = DEFAULT, by: Sequence[str] = ()
) -> DataFrame:
    """Every deal-trade pair within the band, plus each unpaired deal and trade once.

    ``time_diff`` is the absolute difference in seconds between the trade's
    open and the deal's start (NULL on unpaired rows). With key columns
    ``by``, deals and trades pair only within a key, and a deal or trade is
    unpaired per key.
    """
    bands = _bands(deals, trades, p, by)
    paired = bands.pairs().select(
        *_unprefixed("d_", by),
        F.col("d_symbol").alias("symbol"),
        F.col("d_start").alias("deal_start"),
        F.col("d_exit").alias("deal_exit"),
        F.col("t_id").alias("id"),
        F.col("t_open").alias("open_msk"),
        F.col("t_close").alias("close_msk"),
        F.abs(seconds_between("d_start", "t_open")).alias("time_diff"),
    )
    deal_keys = bands.intervals_with_points().select(
        *_unprefixed("d_", by), F.col("d_symbol").alias("symbol"), F.col("d_exit").alias("deal_exit")
    ).distinct()
    lonely_deals = deals.join(deal_keys, [*by, "symbol", "deal_exit"], "left_anti").select(
        *by,
        "symbol",
        "deal_start",
        "deal_exit",
        F.lit(None).cast("long").alias("id"),
        F.lit(None).cast("timestamp_ntz").alias("open_msk"),
        F.lit(None).cast("timestamp_ntz").alias("close_msk"),
        F.lit(None).cast("double").alias("time_diff"),
    )
    lonely_trades = bands.points_outside().select(
        *_unprefixed("t_", by),
        F.col("t_symbol").alias("symbol"),
        F.lit(None).cast("timestamp_ntz").alias("deal_start"),
        F.lit(None).cast("timestamp_ntz").alias("deal_exit"),
        F.col("t_id").alias("id"),
        F.col("t_open").alias("open_msk"),
        F.col("t_close").alias("close_msk"),
        F.lit(None).cast("double").alias("time_diff"),
    )
    return paired.unionByName(lonely_deals).unionByName(lonely_trades)


def nearest_match(
    deals: DataFrame, trades: DataFrame, p: ReconcileParams = DEFAULT, by: Sequence[str] = ()
) -> DataFrame:
    """One row per deal with its nearest trade, and one per symbol with its earliest unpaired trade.

    The nearest of a deal's :func:`candidate_matches` opens the fewest
    seconds (``time_diff``) from the deal's start; ties go to the earliest
    open, then the earliest close, then the lowest id. At most two trades per
    deal are looked at (:class:`NearestTrades`). With key columns ``by``,
    deals and trades meet only within a key.
    """
    return NearestTrades(deals, trades, p, by).matches()


def _leg_totals(deals: DataFrame, legs: DataFrame, measures: dict) -> DataFrame:
    """Totals per symbol, start and exit of the legs entered within [deal_start, deal_exit].

    Legs carry no key, so deals of several keys with the same times share one row.
    """
    return interval_totals(
        legs, deals, key=["symbol"], time="entry_time", start="deal_start", end="deal_exit", measures=measures
    )


def _price_totals() -> dict:
    """Lowest, sum and number of the entry prices that legs write."""
    prices = entry_price_values("entry_price")
    return {
        "scr_first_entry_price": (F.min, F.array_min(prices)),
        "_price_sum": (F.sum, F.aggregate(prices, F.lit(0.0), lambda acc, x: acc + x)),
        "_price_n": (F.sum, F.size(prices)),
    }


def _mean_price() -> Column:
    return F.when(F.col("_price_n") > 0, F.col("_price_sum") / F.col("_price_n").cast("double"))


def _screener_totals(deals: DataFrame, legs: DataFrame, with_prices: bool = False) -> DataFrame:
    """Per symbol, start and exit of a deal, the metrics of the legs entered within it; none for a deal without legs.

    ``with_prices`` adds the lowest and the mean entry price of those legs,
    as :func:`entry_price_stats` gives them, from the same pass over the
    legs.
    """
    measures = {
        "scr_trade_count": (F.sum, F.col("trades_count")),
        "scr_pnl": (F.sum, F.col("pnl")),
        "scr_drawdown": (F.max, F.col("maximum_drawdown")),
        "scr_link": (F.max, F.col("link")),
        "scr_close_price": (F.max, F.col("close_price")),
        "_legs": (F.sum, F.lit(1)),
    }
    agg = _leg_totals(deals, legs, measures | (_price_totals() if with_prices else {}))
    if with_prices:
        agg = agg.withColumn("scr_avg_entry_price", _mean_price()).drop("_price_sum", "_price_n")
    return agg


def _screener_aggregates(deals: DataFrame, legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every deal with its :func:`_screener_totals` (NULL for a deal without legs)."""
    base = deals.select(*by, "symbol", "deal_start", "deal_exit")
    return base.join(_screener_totals(deals, legs), ["symbol", "deal_start", "deal_exit"], "left")


def screener_deal_metrics(
    deals: DataFrame, legs: DataFrame, p: ReconcileParams = DEFAULT, by: Sequence[str] = ()
) -> DataFrame:
    """Per deal: fill count, profit, drawdown, link and close price of the legs entered within it.

    All five are NULL for a deal with no such leg.
    """
    return _screener_aggregates(deals, legs, by).select(
        *by,
        "symbol",
        "deal_start",
        "deal_exit",
        F.col("scr_trade_count").cast("long").alias("scr_trade_count"),
        "scr_pnl",
        "scr_drawdown",
        "scr_link",
        "scr_close_price",
    )


def _flat_costs(legs_col, p: ReconcileParams) -> list:
    vol = F.greatest(F.coalesce(legs_col, F.lit(0)), F.lit(1)).cast("double") * F.lit(p.notional)
    return [
        vol.alias("scr_vol_usd"),
        (vol * F.lit(p.commission_rate)).alias("scr_commission"),
        (vol * F.lit(p.funding_rate)).alias("scr_funding"),
    ]


def flat_cost_model(
    deals: DataFrame, legs: DataFrame, p: ReconcileParams = DEFAULT, by: Sequence[str] = ()
) -> DataFrame:
    """Per deal: volume = legs entered within it (at least 1) times the notional, and its costs."""
    agg = _screener_aggregates(deals, legs, by)
    return agg.select(*by, "symbol", "deal_start", "deal_exit", *_flat_costs(F.col("_legs"), p))


def explode_entry_prices(legs: DataFrame) -> DataFrame:
    """One row per price written in a leg's ``entry_price``; a non-number stops the job."""
    return legs.select(
        "symbol", "entry_time", "close_time", F.explode(entry_price_values("entry_price")).alias("price")
    )


def entry_price_stats(
    deals: DataFrame, legs: DataFrame, p: ReconcileParams = DEFAULT, by: Sequence[str] = ()
) -> DataFrame:
    """Per deal: lowest and mean of every price written by legs entered within it.

    Only legs that fall in a deal are parsed. A deal with no price has no row.
    """
    agg = _leg_totals(deals, legs.filter(F.col("entry_price").isNotNull()), _price_totals())
    priced = agg.filter(F.col("_price_n") > 0).withColumn("scr_avg_entry_price", _mean_price())
    deal_key = ["symbol", "deal_start", "deal_exit"]
    found = deals.select(*by, *deal_key).join(priced, deal_key)
    return found.select(*by, *deal_key, "scr_first_entry_price", "scr_avg_entry_price")


def min_sell_order_price(ledger: DataFrame, side: str = DEFAULT.side) -> DataFrame:
    """Per ledger row: the least counted price among the orders of ``side``.

    NULL when there are no orders, no order of that side, or no counted price;
    ``orders`` text that is not a JSON array stops the job.
    """
    return ledger.select("id", min_side_price("orders", side).alias("min_sell_price"))


def ledger_deal_metrics(
    matches: DataFrame, trades: DataFrame, p: ReconcileParams = DEFAULT, by: Sequence[str] = ()
) -> DataFrame:
    """Per matched trade interval: sums (times the deals won) and maxima over trades opened in it.

    ``matches`` is :func:`nearest_match`; ``trades`` is :func:`ledger_deals`
    built with the metric columns. The order JSON is parsed only for trades
    that fall in an interval. With key columns ``by``, intervals and trades
    meet only within a key. A matched trade without a symbol has no row here,
    as NULL equals no symbol; the report shows it with empty metrics.
    """
    won = (
        matches.filter(F.col("id").isNotNull())
        .groupBy(*by, "symbol", "open_msk", "close_msk")
        .agg(F.count("*").alias("m"))
    )
    agg = interval_totals(
        trades.withColumnsRenamed({"open_msk": "_opened", "close_msk": "_closed"}),
        won,
        key=[*by, "symbol"],
        time="_opened",
        start="open_msk",
        end="close_msk",
        measures={
            "_vol": (F.sum, F.col("qty") * F.col("avg_price_exit")),
            "_pnl": (F.sum, F.col("realized_pnl")),
            "_com": (F.sum, F.col("commission")),
            "_fund": (F.sum, F.col("funding")),
            "_cnt": (F.sum, F.col("trades_count")),
            "_dep": (F.sum, F.col("profit_deposit")),
            "tmm_unit_percent": (F.max, F.col("unit_percent")),
            "_dur": (F.max, F.col("duration")),
            "tmm_drawdown": (F.max, F.col("maximum_drawdown")),
            "tmm_avg_entry_price": (F.max, F.col("avg_price_entry")),
            "tmm_exit_price": (F.max, F.col("avg_price_exit")),
            "tmm_first_entry_price": (F.max, min_side_price("orders", p.side)),
        },
    )
    return agg.join(won, [*by, "symbol", "open_msk", "close_msk"]).select(
        *by,
        "symbol",
        "open_msk",
        "close_msk",
        (F.col("_vol") * F.col("m")).alias("tmm_vol_usd"),
        (F.col("_pnl") * F.col("m")).alias("tmm_realized_pnl"),
        (F.col("_com") * F.col("m")).alias("tmm_commission"),
        (F.col("_fund") * F.col("m")).alias("tmm_funding"),
        (F.col("_cnt") * F.col("m")).cast("long").alias("tmm_trade_count"),
        (F.col("_dep") * F.col("m")).alias("tmm_profit_deposit"),
        "tmm_unit_percent",
        F.expr("_dur div 1000").cast("long").alias("tmm_duration_sec"),
        "tmm_drawdown",
        "tmm_avg_entry_price",
        "tmm_exit_price",
        "tmm_first_entry_price",
    )


def unmatched_screener_deals(deals: DataFrame, trades: DataFrame, p: ReconcileParams = DEFAULT) -> DataFrame:
    """Deals for which no trade of the symbol (exact text) opens within the band."""
    paired = NearestTrades(deals, trades, p).deals_with_a_trade()
    return deals.join(paired, ["symbol", "deal_exit"], "left_anti").select(*DEAL_COLUMNS)


def unmatched_ledger_trades(trades: DataFrame, deals: DataFrame, p: ReconcileParams = DEFAULT) -> DataFrame:
    """Trades that no deal of the same symbol (exact text) covers within the band."""
    near = NearestTrades(deals, trades, p).opens_near_a_deal()
    return trades.join(near, ["symbol", "open_msk"], "left_anti").select(*TRADE_COLUMNS)


class ReconcileParts:
    """Shared, lazily built pieces of one reconciliation.

    The two one-row bounds (the model's time bounds and the deal span) are
    read once as values, so they reach the Parquet scans as pushed filters.
    The pieces several branches of the report read (the deals' times and the
    matches) are materialised once (see
    :func:`tradeflow.operators.ordered.materialize`) instead of being
    recomputed by every branch. :meth:`release` frees persisted copies.
    """

    # Key columns of every piece; empty for the reconciliation of one model.
    by: tuple[str, ...] = ()

    def __init__(
        self,
        ledger: DataFrame,
        legs: DataFrame,
        p: ReconcileParams = DEFAULT,
        bounds: DataFrame | None = None,
        span: DataFrame | None = None,
    ):
        """``bounds`` (one row ``lo, hi``) and ``span`` (one row ``_s, _e``) may be
        given from outside, when ``ledger`` and ``legs`` hold only some symbols
        but the clipping must follow all of them."""
        self.ledger = ledger
        self.legs = legs
        self.p = p
        self._bounds = bounds
        self._span = span
        self._held: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        kept = materialize(df)
        self._held.append(kept)
        return kept

    def release(self) -> None:
        """Unpersist the materialised pieces (checkpointed ones stay on storage)."""
        for df in self._held:
            df.unpersist()
        self._held.clear()

    @cached_property
    def bounds(self) -> DataFrame:
        if self._bounds is not None:
            return self._bounds
        return model_time_bounds(self.ledger, self.p)

    @cached_property
    def bound_values(self) -> tuple:
        """``(lo, hi)`` of the one-row bounds, read once."""
        row = self.bounds.first()
        return (row.lo, row.hi) if row is not None else (None, None)

    @cached_property
    def deals(self) -> DataFrame:
        return legs_to_deals(self.legs, self.bound_values)

    @cached_property
    def trades(self) -> DataFrame:
        return ledger_deals(self.ledger, self.p)

    @cached_property
    def trades_with_metrics(self) -> DataFrame:
        return ledger_deals(self.ledger, self.p, extra=_METRIC_INPUTS)

    @cached_property
    def clipped_deals(self) -> DataFrame:
        return clip_screener_deals(self.deals, self.bound_values)

    @cached_property
    def deal_times(self) -> DataFrame:
        """Symbol, start and exit of the clipped deals: all that the report needs of them."""
        return self._keep(self.clipped_deals.select(*self.by, "symbol", "deal_start", "deal_exit"))

    @cached_property
    def span_values(self) -> tuple:
        """``(start, end)`` of the deal span over all symbols, read once."""
        span = self._span if self._span is not None else deal_span(self.deal_times)
        row = span.first()
        return (row["_s"], row["_e"]) if row is not None else (None, None)

    @cached_property
    def clipped_trades(self) -> DataFrame:
        s, e = self.span_values
        # The same test on the unshifted times, so it reaches the Parquet scan.
        early = self.ledger.filter(
            (F.col("open_time") <= ntz_literal(None if e is None else e - self.p.offset))
            & (F.col("close_time") >= ntz_literal(None if s is None else s - self.p.offset))
        )
        return clip_ledger_deals(ledger_deals(early, self.p), self.deal_times, (s, e))

    @cached_property
    def candidates(self) -> DataFrame:
        return candidate_matches(self.clipped_deals, self.clipped_trades, self.p, self.by)

    @cached_property
    def matches(self) -> DataFrame:
        return self._keep(nearest_match(self.deal_times, self.clipped_trades, self.p, self.by))

    @cached_property
    def screener_side(self) -> DataFrame:
        return _screener_totals(self.deal_times, self.legs, with_prices=True)

    @cached_property
    def entry_prices(self) -> DataFrame:
        return entry_price_stats(self.clipped_deals, self.legs, self.p, self.by)

    @cached_property
    def ledger_side(self) -> DataFrame:
        return ledger_deal_metrics(self.matches, self.trades_with_metrics, self.p, self.by)

    def report(self, sort: bool = True) -> DataFrame:
        """The 28-column report sorted by symbol and deal start (NULLs last).

        ``sort=False`` skips the final range shuffle, for writing the rows
        to a table.
        """
        d = self.matches.alias("d")
        s = self.screener_side.alias("s")
        t = self.ledger_side.alias("t")
        deal_key = ["symbol", "deal_start", "deal_exit"]
        trade_key = [*self.by, "symbol", "open_msk", "close_msk"]
        joined = (
            d.join(s, _same("d", "s", deal_key), "left")
            .join(t, _same("d", "t", trade_key), "left")
        )
        has_deal = F.col("d.symbol").isNotNull() & F.col("d.deal_start").isNotNull()
        costs = _flat_costs(F.col("s._legs"), self.p)
        out = joined.select(
            *(F.col(f"d.{c}").alias(c) for c in self.by),
            F.col("d.symbol").alias("symbol"),
            F.col("d.min_time").alias("min_time"),
            F.col("d.deal_start").alias("scr_start_time"),
            F.col("d.open_msk").alias("tmm_start_time"),
            F.col("d.deal_exit").alias("scr_exit_time"),
            F.col("d.close_msk").alias("tmm_close_time"),
            F.col("t.tmm_duration_sec").cast("int").alias("tmm_duration_sec"),
            F.col("s.scr_first_entry_price").alias("scr_first_entry_price"),
            F.col("t.tmm_first_entry_price").alias("tmm_first_entry_price"),
            F.col("s.scr_avg_entry_price").alias("scr_avg_entry_price"),
            F.col("t.tmm_avg_entry_price").alias("tmm_avg_entry_price"),
            F.col("s.scr_close_price").alias("scr_close_price"),
            F.col("t.tmm_exit_price").alias("tmm_exit_price"),
            F.col("s.scr_trade_count").cast("int").alias("scr_trade_count"),
            F.col("t.tmm_trade_count").cast("int").alias("tmm_trade_count"),
            F.when(has_deal, costs[0]).alias("scr_vol_usd"),
            F.col("t.tmm_vol_usd").alias("tmm_vol_usd"),
            F.col("s.scr_pnl").alias("scr_pnl"),
            F.col("t.tmm_unit_percent").alias("tmm_unit_percent"),
            F.col("t.tmm_profit_deposit").alias("tmm_profit_deposit"),
            F.col("t.tmm_realized_pnl").alias("tmm_realized_pnl"),
            F.when(has_deal, costs[1]).alias("scr_commission"),
            F.col("t.tmm_commission").alias("tmm_commission"),
            F.when(has_deal, costs[2]).alias("scr_funding"),
            F.col("t.tmm_funding").alias("tmm_funding"),
            F.col("s.scr_drawdown").alias("scr_drawdown"),
            F.col("t.tmm_drawdown").alias("tmm_drawdown"),
            F.col("s.scr_link").alias("scr_link"),
        )
        if not sort:
            return out
        return out.orderBy(
            *(F.col(c).asc_nulls_last() for c in self.by),
            F.col("symbol").asc_nulls_last(),
            F.col("scr_start_time").asc_nulls_last(),
            F.col("scr_exit_time").asc_nulls_last(),
            F.col("tmm_start_time").asc_nulls_last(),
        )


def _same(left: str, right: str, cols: Sequence[str]) -> Column:
    """Equality of ``cols`` between two aliased inputs."""
    cond = None
    for c in cols:
        eq = F.col(f"{left}.{c}") == F.col(f"{right}.{c}")
        cond = eq if cond is None else cond & eq
    return cond


class ReconcileByCode(ReconcileParts):
    """The reconciliation of every listed model code in one plan, keyed by ``model_code``.

    Each code's rows equal :class:`ReconcileParts` run with that code as the
    model. Instead of one plan branch and one pass over the tables per code,
    the ledger is tagged with its codes through a broadcast name-to-code
    table, and every grouping and join carries ``model_code`` as a key. The
    per-code bounds and deal spans are tables of at most one row per listed
    code (a bounded count) and are broadcast. A leg is kept once per code
    whose bounds hold it, since each code's report reads all such legs.
    """

    by = ("model_code",)

    def __init__(
        self,
        ledger: DataFrame,
        legs: DataFrame,
        trade_models: DataFrame,
        p: ReconcileParams = DEFAULT,
        max_codes: int = MAX_CODES,
    ):
        """``p`` gives every setting but the model, which is each listed code."""
        super().__init__(ledger, legs, p)
        self.trade_models = trade_models
        self.max_codes = max_codes

    @cached_property
    def names(self) -> DataFrame:
        return self._keep(code_names(self.ledger, self.trade_models, self.max_codes))

    @cached_property
    def tagged(self) -> DataFrame:
        """Ledger rows with ``model_code``, once per code their model name holds."""
        return tag_codes(self.ledger, self.names)

    @cached_property
    def bounds(self) -> DataFrame:
        agg = self.tagged.groupBy("model_code").agg(F.min("open_time").alias("_lo"), F.max("close_time").alias("_hi"))
        return self._keep(
            agg.select("model_code", shift("_lo", self.p.offset).alias("lo"), shift("_hi", self.p.offset).alias("hi"))
        )

    @cached_property
    def bound_values(self) -> tuple:
        """``(lo, hi)`` over all codes, read once: every code's legs lie inside them."""
        row = self.bounds.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
        return (row.lo, row.hi)

    @cached_property
    def deals(self) -> DataFrame:
        # The union of the codes' bounds reaches the Parquet scan as literals;
        # each code's own bounds are applied by the join.
        lo, hi = (ntz_literal(v) for v in self.bound_values)
        within = self.legs.filter((F.col("close_time") >= lo) & (F.col("entry_time") <= hi))
        return legs_to_deals(within, self.bounds, self.by)

    @cached_property
    def trades(self) -> DataFrame:
        return screener_clock(self.tagged, self.p, by=self.by)

    @cached_property
    def trades_with_metrics(self) -> DataFrame:
        return screener_clock(self.tagged, self.p, extra=_METRIC_INPUTS, by=self.by)

    @cached_property
    def clipped_deals(self) -> DataFrame:
        return clip_screener_deals(self.deals, self.bounds, self.by)

    @cached_property
    def span(self) -> DataFrame:
        # At most one row per code; its union is read once.
        return deal_span(self.deal_times, self.by)

    @cached_property
    def span_values(self) -> tuple:
        """Earliest deal start and latest deal exit over all codes, read once."""
        row = self.span.agg(F.min("_s").alias("_s"), F.max("_e").alias("_e")).first()
        return (row["_s"], row["_e"])

    @cached_property
    def clipped_trades(self) -> DataFrame:
        # The union of the codes' spans, on the unshifted times, reaches the
        # Parquet scan; each code's own span is applied by the join.
        s, e = self.span_values
        off = self.p.offset
        early = self.ledger.filter(
            (F.col("open_time") <= ntz_literal(None if e is None else e - off))
            & (F.col("close_time") >= ntz_literal(None if s is None else s - off))
        )
        trades = screener_clock(tag_codes(early, self.names), self.p, by=self.by)
        return clip_ledger_deals(trades, self.deal_times, self.span, self.by)


def reconciliation_by_model_code(
    ledger: DataFrame, legs: DataFrame, trade_models: DataFrame, p: ReconcileParams = DEFAULT
) -> DataFrame:
    """The reconciliation report of every listed model code, ``model_code`` first."""
    return ReconcileByCode(ledger, legs, trade_models, p).report()


def reconciliation_summary(report: DataFrame, by: Sequence[str] = ("model_code",)) -> DataFrame:
    """Per key and symbol: how much of the screener the ledger explains.

    ``report`` is the keyed reconciliation (``by`` columns first, then the
    report's columns, unsorted). Columns: ``deals`` (screener deals),
    ``matched`` (deals paired with a trade), ``unmatched_trades`` (rows of
    the symbol's surviving unpaired trade), ``match_share`` (matched / deals,
    NULL without deals), ``mean_gap_sec`` and ``max_gap_sec`` (absolute
    seconds between deal start and trade open over matched deals),
    ``scr_pnl`` (screener profit of all deals) and ``scr_pnl_matched`` (of
    matched deals). One aggregate, partial in each task.
    """
    deal = F.col("scr_start_time").isNotNull()
    matched = deal & F.col("tmm_start_time").isNotNull()
    gap = F.abs(seconds_between("scr_start_time", "tmm_start_time"))
    agg = report.groupBy(*by, "symbol").agg(
        F.count(F.when(deal, 1)).alias("deals"),
        F.count(F.when(matched, 1)).alias("matched"),
        F.count(F.when(~deal, 1)).alias("unmatched_trades"),
        F.avg(F.when(matched, gap)).alias("mean_gap_sec"),
        F.max(F.when(matched, gap)).alias("max_gap_sec"),
        F.sum(F.when(deal, F.col("scr_pnl"))).alias("scr_pnl"),
        F.sum(F.when(matched, F.col("scr_pnl"))).alias("scr_pnl_matched"),
    )
    share = F.try_divide(F.col("matched").cast("double"), F.when(F.col("deals") > 0, F.col("deals")).cast("double"))
    return agg.select(
        *by,
        "symbol",
        "deals",
        "matched",
        "unmatched_trades",
        share.alias("match_share"),
        "mean_gap_sec",
        "max_gap_sec",
        "scr_pnl",
        "scr_pnl_matched",
    )


def reconciliation_summary_by_model_code(
    ledger: DataFrame, legs: DataFrame, trade_models: DataFrame, p: ReconcileParams = DEFAULT
) -> DataFrame:
    """Per listed model code and symbol: deals, matched share, start-time gaps and screener profit."""
    return reconciliation_summary(ReconcileByCode(ledger, legs, trade_models, p).report(sort=False))


def reconciliation_report(ledger: DataFrame, legs: DataFrame, p: ReconcileParams = DEFAULT) -> DataFrame:
    """Pair each screener deal with its nearest model trade and set both sides' metrics side by side."""
    return ReconcileParts(ledger, legs, p).report()
