"""Running totals, ordinals, peaks and previous-row values over a global order.

``Window.orderBy`` without a partition sends every row to one task. These
operators keep the work spread out instead:

1. The rows are range-partitioned on the full sort key (group columns, then
   the order columns). Spark samples the key to choose the boundaries, so a
   busy group, day or even a single close time holding a third of all rows
   is split across many tasks: the tie-breaking id is part of the key.
2. Inside each range (a *bucket*), one Arrow-batched pass computes the local
   row numbers, sums, peaks and previous values per group.
3. That result is materialised once (a reliable checkpoint when the session
   names ``spark.checkpoint.dir``, otherwise a persisted copy), so every later
   branch of the plan sees the same bucket boundaries even if a task is re-run.
4. Per-bucket totals form a small table (at most buckets + groups rows);
   a window over it gives each bucket the totals of the earlier buckets of
   its group, which are joined back and added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest offsets table that is broadcast to every task; beyond it the
# offsets are joined with a shuffle.
BROADCAST_ROWS = 1_000_000

_BUCKET = "_bucket"
_LRN = "_lrn"


@dataclass(frozen=True)
class OrderKey:
    """One column of a sort order. NULLs sort last by default, as in SQL."""

    column: str
    ascending: bool = True
    nulls_last: bool = True

    def sort(self) -> Column:
        c = F.col(self.column)
        if self.ascending:
            return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()
        return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()


def asc(column: str, nulls_last: bool = True) -> OrderKey:
    return OrderKey(column, True, nulls_last)


def desc(column: str, nulls_last: bool = False) -> OrderKey:
    return OrderKey(column, False, nulls_last)


def materialize(df: DataFrame) -> DataFrame:
    """Fix ``df``'s rows and partitions so later branches reuse them.

    Uses a reliable checkpoint in the session's checkpoint directory when one
    is configured, which also cuts the lineage and survives executor loss.
    Without one, the rows are persisted in memory and on disk; a lost block
    is recomputed from the same shuffle, with the same range boundaries.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        # Writing a checkpoint runs a second job over the rows; with the rows
        # persisted first it reads them back instead of computing them again.
        df.persist(StorageLevel.MEMORY_AND_DISK)
        stored = df.checkpoint(eager=True)
        df.unpersist()
        return stored
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only after counting that it is small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _local_pass(group_cols: list[str], sum_cols: list[str], lag_cols: list[str], peak_cols: list[str]):
    """Per-partition pass: bucket id, row number, sums, previous values and peaks per group."""

    bucket_col, rn_col = _BUCKET, _LRN

    def key_tuple(row) -> tuple:
        out = []
        for v in row:
            try:
                missing = v is None or v != v
            except (TypeError, ValueError):
                missing = False
            out.append(None if missing else v)
        return tuple(out)

    def run(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        bucket = TaskContext.get().partitionId()
        last_key = object()
        carry_rn = 0
        carry_sum = [0.0] * len(sum_cols)
        carry_nn = [0] * len(sum_cols)
        carry_last: list = [None] * len(lag_cols)
        carry_peak = [-np.inf] * len(peak_cols)
        carry_at = [0] * len(peak_cols)
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            if group_cols:
                gid = pdf.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
                first_key = key_tuple(pdf[group_cols].iloc[0])
                end_key = key_tuple(pdf[group_cols].iloc[-1])
            else:
                gid = np.zeros(n, dtype=np.int64)
                first_key = end_key = ()
            continued = first_key == last_key
            in_first = gid == gid[0]
            grouped = pd.Series(np.ones(n, dtype=np.int64)).groupby(gid)
            rn = grouped.cumsum().to_numpy()
            if continued:
                rn = rn + np.where(in_first, carry_rn, 0)
            out = pdf.copy()
            out[bucket_col] = np.int32(bucket)
            out[rn_col] = rn.astype(np.int64)
            for i, c in enumerate(sum_cols):
                v = pd.to_numeric(pdf[c], errors="coerce").to_numpy(dtype="float64", na_value=np.nan)
                present = ~np.isnan(v)
                s = pd.Series(np.where(present, v, 0.0)).groupby(gid).cumsum().to_numpy()
                k = pd.Series(present.astype(np.int64)).groupby(gid).cumsum().to_numpy()
                if continued:
                    s = s + np.where(in_first, carry_sum[i], 0.0)
                    k = k + np.where(in_first, carry_nn[i], 0)
                out[f"_ls{i}"] = s
                out[f"_ln{i}"] = k.astype(np.int64)
                carry_sum[i] = float(s[-1])
                carry_nn[i] = int(k[-1])
            for i, c in enumerate(lag_cols):
                prev = pdf[c].groupby(gid).shift(1)
                if continued:
                    prev.iloc[0] = carry_last[i]
                out[f"_lg{i}"] = prev
                carry_last[i] = pdf[c].iloc[-1]
            for i, c in enumerate(peak_cols):
                v = pd.to_numeric(pdf[c], errors="coerce").fillna(-np.inf).to_numpy(dtype="float64")
                peak = pd.Series(v).groupby(gid).cummax().to_numpy()
                if continued:
                    peak = np.where(in_first, np.maximum(peak, carry_peak[i]), peak)
                at = pd.Series(np.where(v >= peak, rn, 0)).groupby(gid).cummax().to_numpy()
                if continued:
                    at = np.where(in_first, np.maximum(at, carry_at[i]), at)
                out[f"_lp{i}"] = peak
                out[f"_la{i}"] = at.astype(np.int64)
                carry_peak[i], carry_at[i] = float(peak[-1]), int(at[-1])
            carry_rn = int(rn[-1])
            last_key = end_key
            yield out

    return run


def running_totals(
    df: DataFrame,
    order: Sequence[OrderKey],
    *,
    partition_by: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    lags: Mapping[str, str] | None = None,
    peaks: Mapping[str, str] | None = None,
    ordinal: str | None = "ordinal",
    buckets: int | None = None,
    materialized: list[DataFrame] | None = None,
) -> DataFrame:
    """Add running values over ``order`` within each ``partition_by`` group.

    ``order`` must give a total order inside a group (end it with a unique
    column such as ``id``); NULL group values form their own group.

    * ``ordinal``: name of the 1-based row number column (``None`` to skip).
    * ``sums``: ``{output: input}``; the output is the running sum of the
      input from the first row to the current one, NULLs adding nothing, and
      NULL until the first non-NULL value. Integral inputs give a long sum.
    * ``lags``: ``{output: input}``; the output is the input's value on the
      previous row of the group, NULL on the first row.
    * ``peaks``: ``{output: input}``; the output is a struct of the input's
      highest ``value`` so far, as a double, and of ``at``, the row number of
      the latest row that has it. NULLs are passed over; the struct is NULL
      until the first value.

    Pass a narrow ``df``: every column travels through the range shuffle and
    the Arrow pass. Join wide columns back afterwards by a key.

    ``materialized``: when given, the materialised intermediate result is
    appended to it, so a long-running caller (a stream's batch function) can
    ``unpersist()`` it once the output is written.
    """
    sums = dict(sums or {})
    lags = dict(lags or {})
    peaks = dict(peaks or {})
    spark = df.sparkSession
    group_cols = list(partition_by)
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g).asc_nulls_first() for g in group_cols] + [k.sort() for k in order]

    sum_inputs = list(sums.values())
    lag_inputs = list(lags.values())
    schema = df.schema
    extra = [T.StructField(_BUCKET, T.IntegerType()), T.StructField(_LRN, T.LongType())]
    for i, _ in enumerate(sum_inputs):
        extra += [T.StructField(f"_ls{i}", T.DoubleType()), T.StructField(f"_ln{i}", T.LongType())]
    for i, c in enumerate(lag_inputs):
        extra.append(T.StructField(f"_lg{i}", schema[c].dataType))
    for i, _ in enumerate(peaks):
        extra += [T.StructField(f"_lp{i}", T.DoubleType()), T.StructField(f"_la{i}", T.LongType())]
    out_schema = T.StructType(schema.fields + extra)

    local = (
        df.repartitionByRange(n_buckets, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInPandas(_local_pass(group_cols, sum_inputs, lag_inputs, list(peaks.values())), out_schema)
    )
    local = materialize(local)
    if materialized is not None:
        materialized.append(local)

    aggs = [F.max(_LRN).alias("_cnt")]
    for i, _ in enumerate(sum_inputs):
        aggs += [F.max_by(f"_ls{i}", _LRN).alias(f"_ts{i}"), F.max(f"_ln{i}").alias(f"_tn{i}")]
    for i, c in enumerate(lag_inputs):
        aggs.append(F.max_by(c, _LRN).alias(f"_tl{i}"))
    for i, _ in enumerate(peaks):
        aggs.append(F.max_by(F.struct(f"_lp{i}", f"_la{i}"), _LRN).alias(f"_tp{i}"))
    totals = local.groupBy(_BUCKET, *group_cols).agg(*aggs)

    w = Window.partitionBy(*group_cols).orderBy(_BUCKET)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_ocnt")]
    for i, _ in enumerate(sum_inputs):
        offset_cols += [
            F.coalesce(F.sum(f"_ts{i}").over(before), F.lit(0.0)).alias(f"_os{i}"),
            F.coalesce(F.sum(f"_tn{i}").over(before), F.lit(0)).alias(f"_on{i}"),
        ]
    for i, _ in enumerate(lag_inputs):
        offset_cols.append(F.lag(f"_tl{i}").over(w).alias(f"_ol{i}"))
    for i, _ in enumerate(peaks):
        # the latest row at the highest value of all earlier buckets, numbered within the whole group
        so_far = F.coalesce(F.sum("_cnt").over(before), F.lit(0))
        totals = totals.withColumn(f"_tq{i}", F.struct(F.col(f"_tp{i}._lp{i}").alias("value"), (so_far + F.col(f"_tp{i}._la{i}")).alias("at")))
        offset_cols.append(F.max(f"_tq{i}").over(before).alias(f"_op{i}"))
    renamed = [F.col(g).alias(f"_g{j}") for j, g in enumerate(group_cols)]
    offsets = totals.select(F.col(_BUCKET).alias("_ob"), *renamed, *offset_cols)
    offsets = broadcast_if_small(offsets)

    cond = local[_BUCKET] == offsets["_ob"]
    for j, g in enumerate(group_cols):
        cond = cond & local[g].eqNullSafe(offsets[f"_g{j}"])
    joined = local.join(offsets, cond, "left")

    results = []
    if ordinal:
        results.append((F.col("_ocnt") + F.col(_LRN)).alias(ordinal))
    for i, (name, src) in enumerate(sums.items()):
        total = F.col(f"_os{i}") + F.col(f"_ls{i}")
        seen = F.col(f"_on{i}") + F.col(f"_ln{i}")
        if isinstance(schema[src].dataType, T.IntegralType):
            total = F.round(total).cast("long")
        results.append(F.when(seen > 0, total).alias(name))
    for i, name in enumerate(lags):
        results.append(F.when(F.col(_LRN) == 1, F.col(f"_ol{i}")).otherwise(F.col(f"_lg{i}")).alias(name))
    for i, name in enumerate(peaks):
        here = F.struct(F.col(f"_lp{i}").alias("value"), (F.col("_ocnt") + F.col(f"_la{i}")).alias("at"))
        peak = F.greatest(here, F.col(f"_op{i}"))
        results.append(F.when(peak["value"] > float("-inf"), peak).alias(name))
    return joined.select(*[local[c] for c in df.columns], *results)
