"""Data-quality jobs: order parsing, quarantine, repeated rows and reference-list checks.

Repeats are found by grouping on every content column, which Spark
aggregates partially in each task first, so even a group of copies holding
a large part of the table is merged from small partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.prices import order_elements, order_has, order_number, order_text
from tradeflow.functions.timecols import from_epoch_millis
from tradeflow.operators.ordered import broadcast_if_small
from tradeflow.sources.schemas import LEDGER_COLUMNS, LEDGER_CONTENT_COLUMNS, LEGS_COLUMNS

# Reference lists (instruments, model names) are broadcast up to this many rows.
REFERENCE_ROWS = 1_000_000


def explode_orders(ledger: DataFrame) -> DataFrame:
    """One row per order of each trade: position, side, readable price and qty, and time.

    NULL and empty arrays give no rows; text that is not a JSON array stops the job.
    """
    exploded = ledger.select("id", F.posexplode(order_elements("orders")).alias("_pos", "_o"))
    o = F.col("_o")
    return exploded.select(
        "id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        order_text(o, "side").alias("side"),
        order_number(o, "price").alias("price"),
        order_number(o, "qty").alias("qty"),
        from_epoch_millis(F.try_variant_get(o, "$.ts", "long")).alias("order_time"),
    )


def orders_reason(orders: str = "orders") -> F.Column:
    """Why a trade's orders give no price: 'missing', 'empty', 'bad_price', or NULL when clean."""
    elems = order_elements(orders)
    bad = F.exists(elems, lambda e: ~order_has(e, "price") | order_number(e, "price").isNull())
    return (
        F.when(F.col(orders).isNull(), F.lit("missing"))
        .when(F.size(elems) == 0, F.lit("empty"))
        .when(bad, F.lit("bad_price"))
    )


def orders_quarantine(ledger: DataFrame) -> DataFrame:
    """Trades whose orders cannot give a price, with the reason; clean trades are left out."""
    flagged = ledger.select("id", "model_name", orders_reason().alias("reason"))
    return flagged.filter(F.col("reason").isNotNull())


def split_orders_quarantine(ledger: DataFrame, clean_target: str, quarantine_target: str) -> None:
    """Write clean trades and quarantined trades (with their reason) to separate tables.

    The reason follows from the row alone, so no row lands in both or neither.
    """
    flagged = ledger.withColumn("reason", orders_reason())
    flagged.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_target)
    flagged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_target)


def repeated_ledger_trades(ledger: DataFrame) -> DataFrame:
    """Groups of two or more trades equal in all 26 columns but the id (NULL equals NULL).

    ``ids`` lists every id of the group ascending; it is as long as the group.
    """
    groups = ledger.groupBy(*LEDGER_CONTENT_COLUMNS).agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    )
    return groups.filter(F.col("copies") >= 2).select("first_id", "copies", "ids")


def dedup_ledger_trades(ledger: DataFrame) -> DataFrame:
    """The ledger with each repeated trade kept once, under its lowest (earliest) id."""
    kept = ledger.groupBy(*LEDGER_CONTENT_COLUMNS).agg(F.min("id").alias("id"))
    return kept.select(*LEDGER_COLUMNS)


def write_dedup_ledger(ledger: DataFrame, target: str) -> None:
    """Write the deduplicated ledger table as Parquet partitioned by close date."""
    from tradeflow.sources.tables import write_ledger_table

    write_ledger_table(dedup_ledger_trades(ledger), target)


def distinct_screener_legs(legs: DataFrame) -> DataFrame:
    """Distinct legs (all nine columns, NULL equals NULL) with how often each occurs."""
    return legs.groupBy(*LEGS_COLUMNS).agg(F.count("*").alias("copies"))


def _normalised(symbol: F.Column) -> F.Column:
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))


def unknown_ledger_symbols(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    """Ledger symbols (exact text) not in the instrument list, and whether their normalised form is."""
    listed = broadcast_if_small(instruments.select("symbol").distinct(), REFERENCE_ROWS)
    counts = ledger.groupBy("symbol").agg(F.count("*").alias("trades"))
    unknown = counts.join(listed, "symbol", "left_anti")
    norm = listed.select(F.col("symbol").alias("_listed"))
    joined = unknown.join(norm, _normalised(F.col("symbol")) == F.col("_listed"), "left")
    return joined.select("symbol", "trades", F.col("_listed").isNotNull().alias("normalised_listed"))


def instrument_trade_activity(instruments: DataFrame, ledger: DataFrame, legs: DataFrame) -> DataFrame:
    """Per listed instrument: ledger trades, screener legs and traded notional (exact symbol text)."""
    trades = ledger.groupBy("symbol").agg(
        F.count("*").alias("_trades"), F.sum(F.col("qty") * F.col("avg_price_exit")).alias("volume_usd")
    )
    leg_counts = legs.groupBy("symbol").agg(F.count("*").alias("_legs"))
    out = instruments.select("symbol", "status").join(trades, "symbol", "left").join(leg_counts, "symbol", "left")
    return out.select(
        "symbol",
        "status",
        F.coalesce("_trades", F.lit(0)).alias("trades"),
        F.coalesce("_legs", F.lit(0)).alias("legs"),
        "volume_usd",
    )


def trades_by_model_code(ledger: DataFrame, trade_models: DataFrame) -> DataFrame:
    """Per model code: spellings in use, trades, profit, first and last close.

    Ledger rows join the model list on exact ``model_name``; unknown names
    are left out. The ledger is pre-aggregated per name before the join.
    """
    per_name = ledger.groupBy("model_name").agg(
        F.count("*").alias("_trades"),
        F.sum("net_profit").alias("_profit"),
        F.count("net_profit").alias("_np"),
        F.min("close_time").alias("_first"),
        F.max("close_time").alias("_last"),
    )
    models = broadcast_if_small(trade_models.select("model_name", "model_code"), REFERENCE_ROWS)
    joined = per_name.join(models, "model_name", "inner")
    return joined.groupBy("model_code").agg(
        F.count("*").alias("names"),
        F.sum("_trades").alias("trades"),
        F.sum("_profit").alias("net_profit"),
        F.min("_first").alias("first_close"),
        F.max("_last").alias("last_close"),
    )


def open_legs_by_symbol(legs: DataFrame) -> DataFrame:
    """Per symbol with open legs: their count, earliest entry and summed profit."""
    return (
        legs.filter(F.col("close_time").isNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("open_legs"),
            F.min("entry_time").alias("first_entry"),
            F.sum("pnl").alias("pnl"),
        )
    )
