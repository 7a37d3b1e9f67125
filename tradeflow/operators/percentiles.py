"""Exact continuous percentiles per group that do not hold a group in one buffer.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which breaks on a group holding a large part of the
data. Groups are therefore split by size:

* groups with at most ``buffer_rows`` values use ``percentile`` (exact, and
  its buffer is bounded by that size);
* larger groups are ranked with :func:`~tradeflow.operators.ordered.running_totals`
  and only the two neighbouring ranks of each requested position are read.

Both paths compute the same interpolation: sort the ``m`` non-NULL values
ascending, take position ``q * (m - 1)`` counted from 0, and interpolate
linearly between its two neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.ordered import asc, broadcast_if_small, running_totals

# Largest group handled by Spark's in-memory ``percentile`` aggregate.
BUFFER_ROWS = 1_000_000


def _interpolate(lo, hi, frac):
    return lo + (hi - lo) * frac


def _ranked_percentiles(
    values: DataFrame, value: str, tiebreak: str | None, quantiles: Sequence[float], groups: list[str], names: list[str]
) -> DataFrame:
    order = [asc(value)] + ([asc(tiebreak)] if tiebreak else [])
    narrow = values.select(*groups, value, *([tiebreak] if tiebreak else []))
    ranked = running_totals(narrow, order, partition_by=groups, ordinal="_rank")
    counts = values.groupBy(*groups).agg(F.count(value).alias("_m"))
    wanted = counts.select(
        *groups,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_q"),
                        (F.lit(q) * (F.col("_m") - 1)).alias("_pos"),
                    )
                    for i, q in enumerate(quantiles)
                ]
            )
        ).alias("_w"),
    ).select(
        *groups,
        F.col("_w._q").alias("_q"),
        (F.floor("_w._pos") + 1).cast("long").alias("_lo"),
        (F.ceil("_w._pos") + 1).cast("long").alias("_hi"),
        (F.col("_w._pos") - F.floor("_w._pos")).alias("_frac"),
    )
    needed = wanted.select(*groups, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank")).distinct()
    needed = broadcast_if_small(needed)
    cond = ranked["_rank"] == needed["_rank"]
    for g in groups:
        cond = cond & ranked[g].eqNullSafe(needed[g])
    picked = ranked.join(needed, cond, "left_semi").select(*groups, "_rank", value)
    lo = picked.select(*[F.col(g).alias(f"_lg_{g}") for g in groups], F.col("_rank").alias("_lr"), F.col(value).alias("_vlo"))
    hi = picked.select(*[F.col(g).alias(f"_hg_{g}") for g in groups], F.col("_rank").alias("_hr"), F.col(value).alias("_vhi"))
    c1 = wanted["_lo"] == lo["_lr"]
    for g in groups:
        c1 = c1 & wanted[g].eqNullSafe(lo[f"_lg_{g}"])
    step = wanted.join(lo, c1, "inner")
    c2 = step["_hi"] == hi["_hr"]
    for g in groups:
        c2 = c2 & step[g].eqNullSafe(hi[f"_hg_{g}"])
    step = step.join(hi, c2, "inner")
    per_q = step.select(*groups, "_q", _interpolate(F.col("_vlo"), F.col("_vhi"), F.col("_frac")).alias("_p"))
    return per_q.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_p"))).alias(n) for i, n in enumerate(names)]
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    *,
    group_by: Sequence[str] = (),
    tiebreak: str | None = None,
    buffer_rows: int = BUFFER_ROWS,
) -> DataFrame:
    """Continuous percentiles of ``value`` for each group with a non-NULL value.

    Returns the group columns and one double column per quantile, named by
    ``names``. Groups whose values are all NULL have no row; join the result
    to the full group list to keep them. ``tiebreak`` (a unique column) only
    makes the ranking of equal values deterministic.
    """
    groups = list(group_by)
    names = list(names)
    values = df.select(*groups, value, *([tiebreak] if tiebreak else [])).filter(F.col(value).isNotNull())
    counts = values.groupBy(*groups).agg(F.count("*").alias("_m"))
    big = counts.filter(F.col("_m") > buffer_rows).select(*groups)
    # Every big group holds more than buffer_rows values, so this list is
    # bounded by the row count divided by buffer_rows.
    n_big = big.count()

    def in_memory(part: DataFrame) -> DataFrame:
        p = F.percentile(F.col(value), F.array(*[F.lit(q) for q in quantiles]))
        agg = part.groupBy(*groups).agg(p.alias("_ps"))
        return agg.select(*groups, *[F.col("_ps")[i].alias(n) for i, n in enumerate(names)])

    if n_big == 0:
        return in_memory(values)
    if not groups:
        return _ranked_percentiles(values, value, tiebreak, quantiles, groups, names)
    big_b = F.broadcast(big)
    cond = None
    for g in groups:
        c = values[g].eqNullSafe(big_b[g])
        cond = c if cond is None else cond & c
    small_part = values.join(big_b, cond, "left_anti")
    big_part = values.join(big_b, cond, "left_semi")
    return in_memory(small_part).unionByName(
        _ranked_percentiles(big_part, value, tiebreak, quantiles, groups, names)
    )
