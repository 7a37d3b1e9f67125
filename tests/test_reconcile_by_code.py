"""The reconciliation keyed by model code equals the one-model report run for each code."""

import datetime as dt

import pytest

from tests.support import assert_same_rows
from tradeflow.config import ReconcileParams
from tradeflow.plans.codes import code_names
from tradeflow.plans.reconcile import ReconcileByCode, ReconcileParts, reconciliation_summary
from tradeflow.sources import tables as src


def _compare_per_code(ledger, legs, trade_models, p=ReconcileParams()):
    keyed = ReconcileByCode(ledger, legs, trade_models, p).report(sort=False)
    assert keyed.columns[0] == "model_code"
    rows = keyed.collect()
    codes = sorted({r.model_code for r in trade_models.collect() if r.model_code is not None})
    for code in codes:
        single = ReconcileParts(ledger, legs, ReconcileParams(model=str(code))).report(sort=False)
        expected = [tuple(r) for r in single.collect()]
        actual = [tuple(r)[1:] for r in rows if r.model_code == code]
        assert_same_rows(keyed.columns[1:], actual, single.columns, expected)
    assert {r.model_code for r in rows} <= set(codes)
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyed_report_equals_report_per_code(spark, tables, scale):
    root = tables(scale)
    ledger = src.read_ledger(spark, src.table_path(root, "ledger_trades"))
    legs = src.read_legs(spark, src.table_path(root, "screener_legs"))
    models = src.read_trade_models(spark, src.table_path(root, "trade_models"))
    rows = _compare_per_code(ledger, legs, models)
    assert rows, "the screener follows a listed code, so some deals are reconciled"


def _ledger_rows(spark, rows):
    cols = [f.name for f in src.LEDGER_SCHEMA.fields]
    full = []
    for r in rows:
        d = dict.fromkeys(cols)
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, src.LEDGER_SCHEMA)


def test_name_holding_two_codes_reconciles_under_both(spark):
    # Made-up trades: model name "m-12320" holds both codes 1232 and 12320.
    t0 = dt.datetime(2025, 5, 1, 10, 0, 0)
    ledger = _ledger_rows(
        spark,
        [
            dict(id=1, symbol="AAAUSDT", model_name="m-12320", open_time=t0, close_time=t0 + dt.timedelta(hours=1),
                 qty=2.0, avg_price_entry=1.0, avg_price_exit=1.1, realized_pnl=0.2, trades_count=3,
                 orders='[{"side":"SELL","price":"1.05","qty":2,"ts":1}]'),
            dict(id=2, symbol="AAAUSDT", model_name="m-1232", open_time=t0 + dt.timedelta(minutes=30),
                 close_time=t0 + dt.timedelta(hours=2), qty=1.0, avg_price_entry=1.0, avg_price_exit=0.9),
            dict(id=3, symbol="BBBUSDT", model_name=None, open_time=t0, close_time=t0 + dt.timedelta(hours=1)),
        ],
    )
    clock = dt.timedelta(hours=3)
    legs = spark.createDataFrame(
        [
            ("AAAUSDT", t0 + clock + dt.timedelta(seconds=5), t0 + clock + dt.timedelta(minutes=50), "[1.0, 1.01]",
             1.1, 2, 0.5, -1.0, "https://example.invalid/a"),
            ("AAAUSDT", t0 + clock + dt.timedelta(minutes=40), None, "1.02", None, 1, None, None, None),
            ("BBBUSDT", t0 + clock, t0 + clock + dt.timedelta(minutes=10), None, 2.0, 1, 0.1, 0.0, None),
        ],
        src.LEGS_SCHEMA,
    )
    models = spark.createDataFrame([("m-1232", 1232), ("m-12320", 12320), ("m-other", 7)], "model_name string, model_code bigint")
    names = sorted(tuple(r) for r in code_names(ledger, models).collect())
    assert names == [("m-1232", 1232), ("m-12320", 1232), ("m-12320", 12320)]
    rows = _compare_per_code(ledger, legs, models)
    assert {r.model_code for r in rows} == {1232, 12320}


def test_too_many_codes_is_refused(spark):
    models = spark.range(12).selectExpr("concat('m-', id) as model_name", "id as model_code")
    ledger = _ledger_rows(spark, [dict(id=1, model_name="m-1")])
    with pytest.raises(ValueError):
        code_names(ledger, models, max_codes=10)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_counts_the_keyed_report(spark, tables, scale):
    root = tables(scale)
    ledger = src.read_ledger(spark, src.table_path(root, "ledger_trades"))
    legs = src.read_legs(spark, src.table_path(root, "screener_legs"))
    models = src.read_trade_models(spark, src.table_path(root, "trade_models"))
    report = ReconcileByCode(ledger, legs, models).report(sort=False)
    expected = {}
    for r in report.collect():
        e = expected.setdefault((r.model_code, r.symbol), dict(deals=0, matched=0, lonely=0, gaps=[], pnl=[], mpnl=[]))
        if r.scr_start_time is None:
            e["lonely"] += 1
            continue
        e["deals"] += 1
        if r.scr_pnl is not None:
            e["pnl"].append(r.scr_pnl)
        if r.tmm_start_time is not None:
            e["matched"] += 1
            e["gaps"].append(abs((r.tmm_start_time - r.scr_start_time).total_seconds()))
            if r.scr_pnl is not None:
                e["mpnl"].append(r.scr_pnl)
    got = {(r.model_code, r.symbol): r for r in reconciliation_summary(report).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert (g.deals, g.matched, g.unmatched_trades) == (e["deals"], e["matched"], e["lonely"])
        assert g.match_share == (e["matched"] / e["deals"] if e["deals"] else None)
        if e["gaps"]:
            assert g.mean_gap_sec == pytest.approx(sum(e["gaps"]) / len(e["gaps"]))
            assert g.max_gap_sec == pytest.approx(max(e["gaps"]))
        else:
            assert g.mean_gap_sec is None and g.max_gap_sec is None
        for col, vals in (("scr_pnl", e["pnl"]), ("scr_pnl_matched", e["mpnl"])):
            want = sum(vals) if vals else None
            assert (getattr(g, col) is None) == (want is None)
            if want is not None:
                assert getattr(g, col) == pytest.approx(want)
