"""The forecast backtest against a plain pandas replay of the forecast at every cutoff day."""

import datetime as dt
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from tradeflow.config import ForecastParams
from tradeflow.plans import pnl
from tradeflow.plans.backtest import forecast_backtest
from tradeflow.sources import tables as src

P = ForecastParams()


def _selected(root: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(root, "ledger_trades.parquet"))
    keep = (
        df["model_name"].fillna("").str.contains(P.model, regex=False)
        & (df["close_time"] > pd.Timestamp(P.since))
        & df["category_name"].notna()
        & ~df["category_name"].isin(P.excluded)
    )
    return df[keep].sort_values(["close_time", "id"]).reset_index(drop=True)


def _half_up(x: Decimal) -> int:
    return int(x.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _replay(trades: pd.DataFrame) -> dict:
    """Expected row per cutoff date, computed directly from the sorted trades."""
    scaled = trades["net_profit"] * P.scale
    cum = scaled.fillna(0.0).cumsum().where(scaled.notna().cumsum() > 0)
    dates = trades["close_time"].dt.date
    first_date = dates.iloc[0]
    horizon_us = P.horizon_days * 86_400_000_000
    out = {}
    for d in sorted(dates.unique()):
        upto = trades[dates <= d]
        n = len(upto)
        profits = upto["net_profit"].dropna().to_numpy()
        median = float(np.median(profits)) if len(profits) else None
        sd = float(np.std(profits, ddof=1)) if len(profits) >= 2 else None
        recent = upto.iloc[-P.recent_n:]["net_profit"].dropna().to_numpy()
        rsd = float(np.std(recent, ddof=1)) if len(recent) >= 2 else None
        z = {}
        for q in P.quantiles:
            ok = rsd not in (None, 0.0) and len(recent) > 0
            z[q] = (np.percentile(recent, q * 100) - np.percentile(recent, 50)) / rsd if ok else None
        days = (d - first_date).days
        if days == 0:
            steps = 1
        else:
            rate = Decimal(repr(n / days)).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
            steps = max(1, _half_up(rate * P.horizon_days))
        step_us = math.floor(horizon_us / steps + 0.5)
        last_close = upto["close_time"].iloc[-1]
        end = last_close + pd.Timedelta(microseconds=steps * step_us)
        last_cum = cum.iloc[n - 1]
        reached = trades[trades["close_time"] <= end]
        realised = cum.iloc[len(reached) - 1]
        paths = {}
        for q in P.quantiles:
            if None in (median, sd, z[q]) or pd.isna(last_cum):
                paths[q] = None
            else:
                paths[q] = last_cum + (steps - 1) * (median + z[q] * sd) * P.scale
        out[d] = dict(
            trades=n,
            last_close_time=last_close.to_pydatetime(),
            last_cum_pnl=None if pd.isna(last_cum) else float(last_cum),
            median=median,
            stddev=sd,
            steps=steps,
            horizon_end=end.to_pydatetime(),
            realised_cum_pnl=None if pd.isna(realised) else float(realised),
            realised_trades=len(reached) - n,
            complete=end <= trades["close_time"].iloc[-1],
            **{pnl.path_name(q): paths[q] for q in P.quantiles},
        )
    return out


def _same(a, b) -> bool:
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or (isinstance(b, float) and math.isnan(b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_backtest_matches_replay_at_every_cutoff(spark, tables, scale):
    root = tables(scale)
    want = _replay(_selected(root))
    ledger = src.read_ledger(spark, src.table_path(root, "ledger_trades"))
    got = {r.cutoff_date: r.asDict() for r in forecast_backtest(ledger).collect()}
    assert set(got) == set(want)
    for d, row in want.items():
        for col, value in row.items():
            assert _same(got[d][col], value), (d, col, got[d][col], value)
        band = got[d]["within_p05_p95"]
        if got[d]["realised_cum_pnl"] is not None and got[d]["cum_p05"] is not None:
            assert band == (got[d]["cum_p05"] <= got[d]["realised_cum_pnl"] <= got[d]["cum_p95"])


def test_backtest_of_a_model_without_trades_is_empty(spark, tables):
    ledger = src.read_ledger(spark, src.table_path(tables("sf0.001"), "ledger_trades"))
    empty = forecast_backtest(ledger, ForecastParams(model="no such model"))
    assert empty.count() == 0
    assert "within_p25_p75" in empty.columns


def test_horizon_is_counted_from_the_last_trade(spark):
    # Made-up trades: two on day one, one on day three, one much later.
    from pyspark.sql import functions as F

    from tradeflow.sources.schemas import LEDGER_SCHEMA

    base = dt.datetime(2025, 5, 1, 10, 0)
    rows = []
    for i, (offset, profit) in enumerate([(0, 1.0), (2, 2.0), (50, 4.0), (500, 8.0)]):
        r = dict.fromkeys(LEDGER_SCHEMA.fieldNames())
        r.update(id=i, model_name="m-1232", category_name="TP", close_time=base + dt.timedelta(hours=offset), net_profit=profit)
        rows.append(tuple(r[c] for c in LEDGER_SCHEMA.fieldNames()))
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    got = forecast_backtest(ledger).orderBy("cutoff_date").collect()
    first = got[0]
    assert first.trades == 2 and first.steps == 1
    assert first.horizon_end == base + dt.timedelta(hours=2, days=3)
    # Day one's forecast ends three days after 12:00; the trade at +50 h is inside.
    assert first.realised_trades == 1 and first.realised_cum_pnl == pytest.approx(70.0)
    assert got[-1].complete is False
    assert ledger.filter(F.col("id") == 3).count() == 1
