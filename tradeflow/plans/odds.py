"""Odds of one model's cumulative profit over the next days, from random sequences of its past trades.

Each forecast step adds one trade, drawn at random from the past ones. The sum
of many draws has a distribution that is found by convolution, not by
simulation, so every run gives the same figures:

* profits are gathered in cells of a 65,536th of their range, each standing for
  its mean, so the table of different profits stays small however many trades
  there are;
* sums with few possible values are listed with their exact odds;
* others lie on a grid. A profit between two points is shared by them so that
  its mean is kept, which leaves an error far below one percent of probability
  after any number of draws. The two most frequent profits lie on the grid
  themselves, so outcomes that many sequences share are not spread out;
* after many draws the odds change so slowly from one sum to the next that the
  low frequencies of the same convolution give them. One transform then serves
  all numbers of draws up to twice as many, and a step costs little. Sums that
  still gather on few values keep the full grid.

Steps are independent of each other and are dealt to many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.config import ForecastParams
from tradeflow.plans import pnl
from tradeflow.plans.forecast import ForecastParts

DEFAULT = ForecastParams()
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

_CELLS = 1 << 16
_LISTED_SUMS = 1 << 17
_POINTS = 1 << 19
_MANY_DRAWS = 64
_COARSE_POINTS = 1 << 14
_MOST_IN_ONE = 0.001  # probability that a coarse point may hold


def profit_odds(trades: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different profits of past trades, ascending, and how likely a draw has each."""
    known = trades.filter(F.col("net_profit").isNotNull())
    ends = known.agg(F.min("net_profit").alias("lo"), F.max("net_profit").alias("hi")).first()
    if ends.lo is None:
        return np.empty(0), np.empty(0)
    width = (ends.hi - ends.lo) / _CELLS or 1.0
    cell = F.floor((F.col("net_profit") - F.lit(ends.lo)) / F.lit(width))
    cells = known.groupBy(cell.alias("cell")).agg(F.avg("net_profit").alias("value"), F.count("*").alias("n"))
    found = cells.select("value", "n").toPandas().sort_values("value")  # at most one row a cell
    return found["value"].to_numpy(), found["n"].to_numpy() / found["n"].sum()


def _listed_sums(values: np.ndarray, odds: np.ndarray, draws: int) -> tuple[np.ndarray, np.ndarray]:
    sums, chances = values, odds
    for _ in range(draws - 1):
        # sums that differ by rounding alone are one
        every = np.round(np.add.outer(sums, values).ravel(), 9)
        sums, which = np.unique(every, return_inverse=True)
        chances = np.bincount(which.ravel(), np.multiply.outer(chances, odds).ravel())
    return sums, chances


def _one_draw(values: np.ndarray, odds: np.ndarray, draws: int) -> tuple[float, float, np.ndarray]:
    """(first value, width, odds by point) of one draw on a circular grid that holds the sum of ``draws``."""
    first, second = values[np.argsort(-odds, kind="stable")[:2]]
    mean = odds @ values
    spread, farthest = draws * (odds @ (values - mean) ** 2), np.abs(values - mean).max()
    # the sum leaves this distance from its mean with a chance below one in 10,000 (Bernstein's inequality)
    tail = math.log(20_000)
    reach = farthest * tail / 3 + math.sqrt((farthest * tail / 3) ** 2 + 2 * spread * tail)
    width = 2 * min(reach, draws * farthest + 1) / _POINTS
    apart = abs(second - first)
    if apart > width:
        width = apart / math.floor(apart / width)
    place = (values - first) / width
    below = np.floor(place + 1e-9).astype(np.int64)
    share = np.clip(place - below, 0, 1)
    one = np.bincount(below % _POINTS, odds * (1 - share), _POINTS) + np.bincount((below + 1) % _POINTS, odds * share, _POINTS)
    return first, width, one


def _around_mean(chances: np.ndarray, first: float, width: float, mean: float, draws: int) -> tuple[np.ndarray, np.ndarray]:
    """The sums that the points of a circular grid stand for, ascending, and their odds."""
    start = round(draws * (mean - first) / width) - len(chances) // 2
    points = np.arange(start, start + len(chances))
    chances = np.maximum(chances, 0)
    return draws * first + width * points, chances[points % len(chances)] / chances.sum()


def _sums_on_grid(values: np.ndarray, odds: np.ndarray, draws: int) -> tuple[np.ndarray, np.ndarray]:
    first, width, one = _one_draw(values, odds, draws)
    return _around_mean(np.fft.irfft(np.fft.rfft(one) ** draws, _POINTS), first, width, odds @ values, draws)


class LongSums:
    """Odds of the sums of many draws from the low frequencies of one draw."""

    def __init__(self, values: np.ndarray, odds: np.ndarray):
        self.values, self.odds, self.mean = values, odds, odds @ values
        self._draw: dict[int, tuple[float, float, np.ndarray]] = {}  # by the most draws that it serves

    def __call__(self, draws: int) -> tuple[np.ndarray, np.ndarray] | None:
        """(sums, odds), or None if a few sums are too likely to be told from their neighbours."""
        most = 1 << (draws - 1).bit_length()
        if most not in self._draw:
            first, width, one = _one_draw(self.values, self.odds, most)
            low = np.fft.rfft(one)[: _COARSE_POINTS // 2 + 1]
            self._draw[most] = first, width * (_POINTS // _COARSE_POINTS), np.log(np.where(low == 0, 1e-300, low))
        first, width, low = self._draw[most]
        if 2 * np.exp(draws * low.real).sum() / _COARSE_POINTS > _MOST_IN_ONE:
            return None
        fading = np.cos(np.linspace(0, np.pi / 2, len(low))) ** 2
        return _around_mean(np.fft.irfft(fading * np.exp(draws * low), _COARSE_POINTS), first, width, self.mean, draws)


def sum_quantiles(values: np.ndarray, odds: np.ndarray, draws: int, quantiles: Sequence[float] = QUANTILES, long_sums: LongSums | None = None) -> tuple[np.ndarray, float]:
    """Quantiles of the sum of independent draws, and the chance that it is negative.

    ``long_sums`` of the same values keeps what many calls share.
    """
    if not draws:
        return np.zeros(len(quantiles)), 0.0
    # with 18 or more of both there are more sums than are listed, and counting them would take long
    countable = min(len(values) - 1, draws) < 18
    few = len(values) == 1 or draws == 1 or countable and math.comb(len(values) + draws - 1, draws) <= _LISTED_SUMS
    found = None
    if not few and draws >= _MANY_DRAWS:
        found = (long_sums or LongSums(values, odds))(draws)
    sums, chances = found or (_listed_sums if few else _sums_on_grid)(values, odds, draws)
    at = np.searchsorted(np.cumsum(chances), np.array(quantiles) - 1e-12)
    return sums[np.minimum(at, len(sums) - 1)], float(chances[sums < -1e-9].sum())


def profit_probability_forecast(ledger: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """Per forecast step, quantiles of the cumulative profit and the chance to end below today's.

    The steps are those of the forecast chart; the first is today's profit
    itself. Quantiles and chance are NULL when no profit is known, and there
    are no rows without trades.
    """
    parts = ForecastParts(ledger, p)
    values, odds = profit_odds(parts.trades)
    today = parts.values["last_cum_pnl"]
    names = [pnl.path_name(q) for q in QUANTILES]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        long_sums = LongSums(values, odds) if len(values) else None
        for steps in batches:
            out = {name: np.full(len(steps), np.nan) for name in [*names, "loss_probability"]}
            for row, step in enumerate(steps["step"] if len(values) else []):
                found, loss = sum_quantiles(values, odds, step - 1, long_sums=long_sums)
                for name, value in zip(names, found, strict=True):
                    out[name][row] = today + p.scale * value
                out["loss_probability"][row] = loss
            yield steps.assign(**out)

    grid = parts.grid.select("step", F.col("step_time").alias("close_time"))
    columns = ", ".join(f"{name} double" for name in [*names, "loss_probability"])
    found = grid.mapInPandas(run, f"step int, close_time timestamp_ntz, {columns}")
    return found.select("step", "close_time", *(F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in [*names, "loss_probability"]))
