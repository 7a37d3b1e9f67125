"""The backtest keyed by model code equals the one-model backtest per code, and its coverage summary."""

import math

import pytest

from tests.support import assert_same_rows
from tradeflow.config import ForecastParams
from tradeflow.plans.backtest import (
    backtest_by_model_code,
    forecast_backtest,
    forecast_coverage_by_model_code,
)
from tradeflow.sources import tables as src

BANDS = ["within_p05_p95", "within_p25_p75", "within_p01_p99"]


def _inputs(spark, root):
    ledger = src.read_ledger(spark, src.table_path(root, "ledger_trades"))
    models = src.read_trade_models(spark, src.table_path(root, "trade_models"))
    return ledger, models


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyed_backtest_equals_backtest_per_code(spark, tables, scale):
    ledger, models = _inputs(spark, tables(scale))
    keyed = backtest_by_model_code(ledger, models)
    assert keyed.columns[0] == "model_code"
    rows = keyed.collect()
    codes = sorted({r.model_code for r in models.collect()})
    for code in codes:
        single = forecast_backtest(ledger, ForecastParams(model=str(code)))
        expected = [tuple(r) for r in single.collect()]
        actual = [tuple(r)[1:] for r in rows if r.model_code == code]
        assert_same_rows(keyed.columns[1:], actual, single.columns, expected)


def test_coverage_summarises_complete_cutoffs(spark, tables):
    ledger, models = _inputs(spark, tables("sf0.01"))
    rows = [r.asDict() for r in backtest_by_model_code(ledger, models).collect()]
    got = {r.model_code: r.asDict() for r in forecast_coverage_by_model_code(ledger, models).collect()}
    expected = {}
    for r in rows:
        if r["complete"]:
            expected.setdefault(r["model_code"], []).append(r)
    assert set(got) == set(expected)
    for code, cut in expected.items():
        g = got[code]
        assert g["cutoffs"] == len(cut)
        scored = [r for r in cut if r["realised_cum_pnl"] is not None and all(r[b] is not None for b in BANDS)]
        assert g["scored"] == len(scored)
        errors = [abs(r["error"]) for r in cut if r["error"] is not None]
        if errors:
            assert math.isclose(g["mean_abs_error"], sum(errors) / len(errors), rel_tol=1e-9)
        else:
            assert g["mean_abs_error"] is None
        for b in BANDS:
            if scored:
                want = sum(1 for r in scored if r[b]) / len(scored)
                assert math.isclose(g["share_" + b], want, rel_tol=1e-12)
            else:
                assert g["share_" + b] is None
