"""Odds of summed profits against full enumeration and simulation; all trades are made up."""

import datetime as dt
import itertools

import numpy as np
import pytest

from tests.test_risk import ledger
from tradeflow.plans.odds import QUANTILES, LongSums, _sums_on_grid, profit_probability_forecast, sum_quantiles


def _errors(found, loss, sums):
    """How far the quantiles miss their probability, and the chance of a loss its share."""
    off = [max(q - np.mean(sums <= x + 1e-9), np.mean(sums < x - 1e-9) - q) for x, q in zip(found, QUANTILES, strict=True)]
    return max(off), abs(loss - np.mean(sums < -1e-9))


@pytest.mark.parametrize("draws", [1, 2, 5])
def test_few_profits_are_exact(draws):
    values, odds = np.array([-0.3, 0.1, 0.7]), np.array([0.25, 0.5, 0.25])
    every = np.array([sum(c) for c in itertools.product([-0.3, 0.1, 0.1, 0.7], repeat=draws)])
    off, loss_off = _errors(*sum_quantiles(values, odds, draws), every)
    assert off < 1e-9 and loss_off < 1e-9


@pytest.mark.parametrize("draws", [2, 3, 40])
@pytest.mark.parametrize("shape", ["even", "stakes", "outlier"])
def test_many_profits_are_within_half_a_percent(draws, shape):
    rng = np.random.default_rng(draws)
    past = rng.normal(0.05, 1, 2000)
    if shape == "stakes":  # a third of the trades lose the same stake, a third end even
        past = np.concatenate([past, np.full(2000, -0.1), np.zeros(2000)])
    if shape == "outlier":
        past = np.append(past, 900.0)
    values, counts = np.unique(past, return_counts=True)
    sums = np.round(rng.choice(past, (draws, 400_000)).sum(axis=0), 9)
    assert max(_errors(*sum_quantiles(values, counts / len(past), draws), sums)) < 0.005


def test_grid_agrees_with_enumeration():
    values, odds = np.array([-1.0, 0.25, 3.0]), np.array([0.2, 0.5, 0.3])
    sums, chances = _sums_on_grid(values, odds, 3)
    every = np.array([sum(c) for c in itertools.product(values, repeat=3)])
    weights = np.array([np.prod(c) for c in itertools.product(odds, repeat=3)])
    for x in (-2.9, 0.0, 1.6, 4.0, 8.9):
        assert abs(chances[sums < x].sum() - weights[every < x].sum()) < 1e-3


@pytest.mark.parametrize("draws", [64, 1000, 70_000])
def test_many_draws_agree_with_the_full_grid(draws):
    rng = np.random.default_rng(1)
    values, counts = np.unique(np.round(np.append(rng.standard_t(3, 5000), np.zeros(2000)), 3), return_counts=True)
    odds = counts / counts.sum()
    sums, chances = LongSums(values, odds)(draws)
    assert len(sums) < 20_000
    every, weights = _sums_on_grid(values, odds, draws)
    for q in QUANTILES:
        x = sums[np.searchsorted(np.cumsum(chances), q)]
        assert abs(weights[every <= x].sum() - q) < 0.002
    assert abs(chances[sums < 0].sum() - weights[every < 0].sum()) < 0.002


def test_likely_sums_keep_the_full_grid():
    assert LongSums(np.array([-1.0, 0.5, 1.0]), np.array([0.5, 0.1, 0.4]))(100) is None


def test_forecast_rows(spark):
    start = dt.datetime(2025, 5, 1)
    row = lambda i, profit: dict(id=i, model_name="m-1232", category_name="ok", close_time=start + dt.timedelta(hours=6 * i), net_profit=profit)
    rows = profit_probability_forecast(ledger(spark, [row(i, (1.0, -0.5, None)[i % 3]) for i in range(12)])).orderBy("step").collect()
    assert [r.step for r in rows] == list(range(1, 19))
    assert tuple(rows[0])[2:] == (20.0,) * 7 + (0.0,)
    assert (rows[1].cum_p25, rows[1].cum_p75, rows[1].loss_probability) == (15.0, 30.0, 0.5)
    for r in rows:
        assert list(r[2:9]) == sorted(r[2:9])
    unknown = profit_probability_forecast(ledger(spark, [row(0, None)])).collect()
    assert len(unknown) == 1 and set(unknown[0][2:]) == {None}
    assert profit_probability_forecast(ledger(spark, [])).collect() == []
