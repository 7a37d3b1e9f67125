"""The dashboard refresh writes each listed code's reports and replaces what was there."""

import os
import tempfile

from tests.support import assert_same_rows
from tradeflow.config import ForecastParams, ReconcileParams
from tradeflow.plans import dashboards
from tradeflow.plans.forecast import REPORT_COLUMNS as FORECAST_COLUMNS
from tradeflow.plans.forecast import forecast_report
from tradeflow.plans.reconcile import REPORT_COLUMNS as RECONCILE_COLUMNS
from tradeflow.plans.reconcile import reconciliation_report
from tradeflow.sources import tables as src


def _inputs(spark, root):
    ledger = src.read_ledger(spark, src.table_path(root, "ledger_trades"))
    legs = src.read_legs(spark, src.table_path(root, "screener_legs"))
    models = src.read_trade_models(spark, src.table_path(root, "trade_models"))
    return ledger, legs, models


def _rows(df, cols):
    return cols, [tuple(r) for r in df.select(*cols).collect()]


def test_refresh_writes_every_listed_code_and_drops_unlisted_ones(spark, tables):
    root = tables("sf0.001")
    ledger, legs, models = _inputs(spark, root)
    target = tempfile.mkdtemp(prefix="dashboards-", dir="/tmp")

    two = models.filter(models.model_code.isin(1233, 4410))
    summary = dashboards.refresh_dashboards(ledger, legs, two, target)
    counts = {(r.dashboard, r.model_code): r.rows for r in summary.collect()}
    assert {c for _, c in counts} <= {1233, 4410}

    rec = spark.read.parquet(os.path.join(target, "reconciliation"))
    fc = spark.read.parquet(os.path.join(target, "forecast"))
    for code in (1233, 4410):
        want_rec = reconciliation_report(ledger, legs, ReconcileParams(model=str(code)))
        got_rec = rec.filter(rec.model_code == code)
        assert_same_rows(*_rows(got_rec, RECONCILE_COLUMNS), *_rows(want_rec, RECONCILE_COLUMNS))
        want_fc = forecast_report(ledger, ForecastParams(model=str(code)))
        got_fc = fc.filter(fc.model_code == code)
        assert_same_rows(*_rows(got_fc, FORECAST_COLUMNS), *_rows(want_fc, FORECAST_COLUMNS))
        assert counts.get(("forecast", code), 0) == want_fc.count()

    one = models.filter(models.model_code == 4410)
    after = dashboards.refresh_dashboards(ledger, legs, one, target)
    assert {r.model_code for r in after.collect()} <= {4410}
    assert spark.read.parquet(os.path.join(target, "forecast")).filter("model_code = 1233").count() == 0

    assert dashboards.refresh_dashboards(ledger, legs, models.limit(0), target).collect() == []
    assert dashboards.dashboard_contents(spark, target).collect() == []


def test_listed_codes_are_distinct_and_sorted(spark, tables):
    _, _, models = _inputs(spark, tables("odd"))
    codes = dashboards.listed_codes(models)
    assert codes == sorted(set(codes))
    assert 1232 in codes and 12320 in codes
