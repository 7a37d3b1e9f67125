"""Rebuild the reconciliation and forecast dashboards for every model code.

The dashboards read two Parquet tables under one folder, each partitioned by
``model_code``:

* ``reconciliation``: the 28-column reconciliation report of each code;
* ``forecast``: the 38-column forecast chart of each code.

A refresh replaces each table whole with the reports of every code listed
in ``trade_models``, so a code whose report has become empty, or that is no
longer listed, leaves no stale rows behind. Each table is written by one job
over one plan keyed by ``model_code``
(:class:`tradeflow.plans.reconcile.ReconcileByCode`,
:class:`tradeflow.plans.forecast.ForecastByCode`), so the plan and the number
of passes over the tables stay the same however many codes are listed.

The original chart's join of trade fields by close time
(``ForecastParams.tie_fanout``) is kept as one plan branch per code: codes
are a short reference list, its length checked before it is read to the
driver.
"""

from __future__ import annotations

import dataclasses
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.config import ForecastParams, ReconcileParams
from tradeflow.plans.forecast import ForecastByCode, ForecastParts
from tradeflow.plans.codes import MAX_CODES
from tradeflow.plans.reconcile import ReconcileByCode

# Session setting naming the folder the dashboard tables live in.
TARGET_SETTING = "tradeflow.dashboards.dir"

DASHBOARDS = ("reconciliation", "forecast")


def listed_codes(trade_models: DataFrame, max_codes: int = MAX_CODES) -> list[int]:
    """The distinct model codes of the reference list, ascending."""
    codes = trade_models.select("model_code").where(F.col("model_code").isNotNull()).distinct()
    n = codes.count()
    if n > max_codes:
        raise ValueError(f"{n} model codes listed; at most {max_codes} are refreshed in one run")
    return sorted(r.model_code for r in codes.collect())


def dashboard_folder(spark: SparkSession) -> str:
    """Where the dashboard tables are: the session's ``tradeflow.dashboards.dir``.

    Without it, a ``dashboards`` folder under ``spark.checkpoint.dir``; in a
    local session with neither, a fresh temporary folder.
    """
    target = spark.conf.get(TARGET_SETTING, None)
    if target:
        return target
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return os.path.join(shared, "dashboards")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="tradeflow-dashboards-")
    raise ValueError(f"set {TARGET_SETTING} to the folder of the dashboard tables")


def _tagged(reports: list[DataFrame], codes: list[int]) -> DataFrame:
    tagged = [r.withColumn("model_code", F.lit(c).cast("long")) for r, c in zip(reports, codes)]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def _replace(table: DataFrame, path: str) -> None:
    table.write.mode("overwrite").partitionBy("model_code").parquet(path)


def refresh_dashboards(
    ledger: DataFrame,
    legs: DataFrame,
    trade_models: DataFrame,
    target: str,
    reconcile: ReconcileParams = ReconcileParams(),
    forecast: ForecastParams = ForecastParams(),
) -> DataFrame:
    """Rewrite both dashboards for every listed code and return what they now hold.

    ``reconcile`` and ``forecast`` give every setting but the model, which
    is each listed code in turn. The result has one row per dashboard and
    code present in the tables: ``dashboard``, ``model_code``, ``rows``.
    It is a snapshot taken right after the write (at most two rows per
    listed code), so a later refresh replacing the files does not change
    it. The tables' rows are not sorted; the dashboards order them. With no
    code listed both tables end up empty.
    """
    spark = ledger.sparkSession
    codes = listed_codes(trade_models)
    rec = ReconcileByCode(ledger, legs, trade_models, reconcile).report(sort=False)
    if forecast.tie_fanout and codes:
        fc = _tagged(
            [ForecastParts(ledger, dataclasses.replace(forecast, model=str(c))).report(sort=False) for c in codes],
            codes,
        )
    else:
        fc = ForecastByCode(ledger, trade_models, forecast).report(sort=False)
    _replace(rec, os.path.join(target, "reconciliation"))
    _replace(fc, os.path.join(target, "forecast"))
    written = dashboard_contents(spark, target).collect()
    return spark.createDataFrame(written, "dashboard string, model_code bigint, rows bigint")


def dashboard_contents(spark: SparkSession, target: str) -> DataFrame:
    """Rows per dashboard and model code in the tables under ``target``."""
    parts = []
    for name in DASHBOARDS:
        table = spark.read.schema("model_code bigint").parquet(os.path.join(target, name))
        counts = table.groupBy("model_code").agg(F.count("*").alias("rows"))
        parts.append(counts.select(F.lit(name).alias("dashboard"), "model_code", "rows"))
    return parts[0].unionByName(parts[1])
