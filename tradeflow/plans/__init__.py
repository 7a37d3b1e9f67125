"""The reports and summaries, as compositions of DataFrame operations.

* :mod:`~tradeflow.plans.reconcile`: screener deals against ledger trades.
* :mod:`~tradeflow.plans.pnl` and :mod:`~tradeflow.plans.forecast`: the
  profit curve, its statistics and trend lines, and the forecast chart.
* :mod:`~tradeflow.plans.ledger_reports`: summaries for every model at once.
* :mod:`~tradeflow.plans.quality`: order parsing, repeats, reference checks.
* :mod:`~tradeflow.plans.codes`: which listed model codes a ledger row
  belongs to, for the reports keyed by ``model_code`` (``ReconcileByCode``,
  ``ForecastByCode``, ``backtest_by_model_code``).
* :mod:`~tradeflow.plans.backtest`: the forecast replayed at past cutoffs.
* :mod:`~tradeflow.plans.pairing`: deals and trades paired one to one.
* :mod:`~tradeflow.plans.risk`, :mod:`~tradeflow.plans.odds`: drawdowns,
  exposure, stop levels and the odds of the next days' profit.
* :mod:`~tradeflow.plans.fills`, :mod:`~tradeflow.plans.clocks`: profit by
  recorded orders, and the offset between both clocks.
* :mod:`~tradeflow.plans.dashboards`: the dashboard tables for every code.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what query ``name`` returns, for testing the Spark plan.

    The SQL reads views named after the tables (``ledger_trades``,
    ``screener_legs``, ``instruments``, ``trade_models``) and uses the
    default parameters. It is a plain restatement, without the binning,
    bucketing or splitting the Spark plans use to scale.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
