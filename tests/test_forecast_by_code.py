"""The forecast keyed by model code equals the one-model chart run for each code."""

import datetime as dt

import pytest

from tests.support import assert_same_rows
from tradeflow.config import ForecastParams
from tradeflow.plans.forecast import ForecastByCode, ForecastParts
from tradeflow.sources import tables as src


def _compare_per_code(ledger, trade_models, p=ForecastParams()):
    keyed = ForecastByCode(ledger, trade_models, p).report(sort=False)
    assert keyed.columns[0] == "model_code"
    rows = keyed.collect()
    codes = sorted({r.model_code for r in trade_models.collect() if r.model_code is not None})
    for code in codes:
        single = ForecastParts(ledger, ForecastParams(model=str(code))).report(sort=False)
        expected = [tuple(r) for r in single.collect()]
        actual = [tuple(r)[1:] for r in rows if r.model_code == code]
        assert_same_rows(keyed.columns[1:], actual, single.columns, expected)
    assert {r.model_code for r in rows} <= set(codes)
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyed_chart_equals_chart_per_code(spark, tables, scale):
    root = tables(scale)
    ledger = src.read_ledger(spark, src.table_path(root, "ledger_trades"))
    models = src.read_trade_models(spark, src.table_path(root, "trade_models"))
    rows = _compare_per_code(ledger, models)
    assert any(r.label == "predicted" for r in rows)


def _ledger_rows(spark, rows):
    cols = [f.name for f in src.LEDGER_SCHEMA.fields]
    full = []
    for r in rows:
        d = dict.fromkeys(cols)
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, src.LEDGER_SCHEMA)


def test_edge_codes(spark):
    # Made-up trades. "m-12320" holds codes 1232 and 12320; code 55 has only
    # marker rows; code 66 has one trade with no profit and a bulk close;
    # code 77 is listed but never traded.
    t0 = dt.datetime(2025, 5, 1, 10, 0, 0)
    h = dt.timedelta(hours=1)
    rows = [
        dict(id=1, model_name="m-12320", category_name="ok", close_time=t0, net_profit=1.5),
        dict(id=2, model_name="m-12320", category_name="tp", close_time=t0 + 30 * h, net_profit=-0.5),
        dict(id=3, model_name="m-1232", category_name="sl", close_time=t0 + 30 * h, net_profit=2.0),
        dict(id=4, model_name="m-1232", category_name="predict", close_time=t0 + 50 * h, net_profit=0.25),
        dict(id=5, model_name="m-1232", category_name="БАГ", close_time=t0 + 60 * h, net_profit=9.0),
        dict(id=6, model_name="m-55", category_name="predict", close_time=t0, net_profit=1.0),
        dict(id=7, model_name="m-55", category_name="predict", close_time=t0 + 80 * h, net_profit=3.0),
        dict(id=8, model_name="m-66", category_name="ok", close_time=t0, net_profit=None),
        dict(id=9, model_name="m-66", category_name=None, close_time=t0, net_profit=4.0),
        dict(id=10, model_name="m-1232", category_name="ok", close_time=dt.datetime(2025, 3, 1), net_profit=5.0),
    ]
    ledger = _ledger_rows(spark, rows)
    models = spark.createDataFrame(
        [("m-1232", 1232), ("m-12320", 12320), ("m-55", 55), ("m-66", 66), ("m-77", 77)],
        "model_name string, model_code bigint",
    )
    out = _compare_per_code(ledger, models)
    assert {r.model_code for r in out} == {1232, 12320, 55, 66}


def test_tie_fanout_is_refused(spark):
    ledger = _ledger_rows(spark, [dict(id=1, model_name="m-1")])
    models = spark.createDataFrame([("m-1", 1)], "model_name string, model_code bigint")
    with pytest.raises(ValueError):
        ForecastByCode(ledger, models, ForecastParams(tie_fanout=True))
