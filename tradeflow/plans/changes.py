"""When each model's results changed level, to choose from which date its forecast should learn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.config import ForecastParams
from tradeflow.operators.ordered import asc, broadcast_if_small, running_totals
from tradeflow.operators.percentiles import exact_percentiles

DEFAULT = ForecastParams()


def profit_change_by_model(ledger: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """Per model name with two trades or more, the split of its history with the clearest change of profit.

    Every split in (close_time, id) order is valued by Pettitt's statistic:
    pairs of an earlier and a later trade where the later one earned more,
    less those where it earned less. The clearest split has the largest
    absolute value, the earliest one on ties; ``first_id`` is the first trade
    after it. ``p_value`` is how likely chance gives a split as clear.

    Within the earlier trades such pairs cancel out, so a split's value is
    the running total of how many trades of the model earned more than each
    trade, less how many earned less. Two orders, by profit and by time,
    replace comparing all pairs. Totals are exact up to 100 million trades a model.
    """
    trades = ledger.filter(
        F.col("close_time").isNotNull()
        & F.col("net_profit").isNotNull()
        & F.col("category_name").isNotNull()
        & ~F.col("category_name").isin(*p.excluded)
    ).select("model_name", "id", "close_time", "net_profit")
    profits = trades.groupBy("model_name", "net_profit").agg(F.count("*").alias("_equal"))
    totals = profits.groupBy(F.col("model_name").alias("_name")).agg(F.sum("_equal").alias("_n"))
    totals = broadcast_if_small(totals.filter("_n >= 2"))
    profits = running_totals(profits, [asc("net_profit")], partition_by=["model_name"], sums={"_up_to": "_equal"}, ordinal=None)
    profits = profits.join(totals, F.col("model_name").eqNullSafe(F.col("_name"))).select(
        "_name", F.col("net_profit").alias("_profit"), "_n", (F.col("_n") + F.col("_equal") - 2 * F.col("_up_to")).alias("_above")
    )
    valued = trades.join(profits, F.col("model_name").eqNullSafe(F.col("_name")) & (F.col("net_profit") == F.col("_profit")))
    line = running_totals(
        valued.select(*trades.columns, "_n", "_above"),
        [asc("close_time"), asc("id")],
        partition_by=["model_name"],
        sums={"_total": "_above"},
        ordinal="_t",
    )
    before = F.abs(F.col("_total") - F.col("_above"))
    split = F.max(F.struct(before.alias("k"), (1 - F.col("_t")).alias("less"), "id", "close_time", "_n")).alias("_split")
    splits = line.filter("_t > 1").groupBy(F.col("model_name").alias("_name")).agg(split)
    splits = splits.select("_name", "_split.*", (-F.col("_split.less")).alias("trades_before"))

    starts = broadcast_if_small(splits.select("_name", "trades_before"))
    sides = line.join(starts, F.col("model_name").eqNullSafe(F.col("_name"))).select(
        "model_name", "id", "net_profit", (F.col("_t") > F.col("trades_before")).alias("_later")
    )
    medians = exact_percentiles(sides, "net_profit", [0.5], ["_median"], group_by=["model_name", "_later"], tiebreak="id")
    medians = medians.groupBy("model_name").agg(
        F.max(F.when(~F.col("_later"), F.col("_median"))).alias("median_before"),
        F.max(F.when(F.col("_later"), F.col("_median"))).alias("median_after"),
    )
    n, k = F.col("_n").cast("double"), F.col("k").cast("double")
    return medians.join(splits, F.col("model_name").eqNullSafe(F.col("_name"))).select(
        "model_name",
        F.col("_n").alias("trades"),
        "trades_before",
        F.col("id").alias("first_id"),
        F.col("close_time").alias("change_time"),
        "median_before",
        "median_after",
        F.least(F.lit(1.0), 2 * F.exp(-6 * k * k / (n * n * n + n * n))).alias("p_value"),
    )
