"""Parameters of the two reports, with their defaults.

The defaults are the values the dashboards were built with: model code
1233 is reconciled against the screener and model code 1232 is forecast.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Close categories left out of the forecast: "closed by hand" and "bug".
EXCLUDED_CATEGORIES: tuple[str, ...] = ("ЗАКРЫТА РУКАМИ", "БАГ")

# Quantiles of the forecast fan, in the order the report lists its paths.
FAN_QUANTILES: tuple[float, ...] = (0.01, 0.05, 0.25, 0.75, 0.95, 0.99)


@dataclass(frozen=True)
class ReconcileParams:
    """Settings of the deal-to-trade reconciliation.

    model: substring of ``model_name`` selecting the ledger trades (case-sensitive).
    offset: added to ledger times to move them onto the screener clock.
    tolerance: how far outside a deal a trade may open and still be a candidate.
    notional, commission_rate, funding_rate: the flat cost model per screener leg.
    side: order side whose prices give the ledger's first entry price.
    bin_width: width of the time bins used to split range joins into equi-joins.
    """

    model: str = "1233"
    offset: dt.timedelta = dt.timedelta(hours=3)
    tolerance: dt.timedelta = dt.timedelta(hours=3)
    notional: float = 10.0
    commission_rate: float = 0.001
    funding_rate: float = 0.0006
    side: str = "SELL"
    bin_width: dt.timedelta = dt.timedelta(hours=1)


@dataclass(frozen=True)
class ForecastParams:
    """Settings of the profit-and-loss analysis and forecast.

    model: substring of ``model_name`` selecting the trades (case-sensitive).
    since: trades must close strictly after this time.
    excluded: close categories that are left out (exact text).
    scale: factor applied to every profit before it is accumulated.
    recent_n: how many of the latest trades give the quantile offsets.
    quantiles: quantiles of the forecast fan.
    marker: category of stored forecast rows, kept out of the trend fits.
    horizon_days: length of the forecast.
    tie_fanout: join the chart rows to trades by close time, as the original
        dashboard query did, multiplying rows when trades share a close time.
    """

    model: str = "1232"
    since: dt.datetime = dt.datetime(2025, 4, 3)
    excluded: tuple[str, ...] = field(default=EXCLUDED_CATEGORIES)
    scale: float = 10.0
    recent_n: int = 300
    quantiles: tuple[float, ...] = field(default=FAN_QUANTILES)
    marker: str = "predict"
    horizon_days: int = 3
    tie_fanout: bool = False
