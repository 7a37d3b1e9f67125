"""Fixed schemas of the input tables.

Times are ``timestamp_ntz``: the ledger records the exchange clock and the
screener its local clock, and neither depends on the session time zone.
"""

from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("open_time", T.TimestampNTZType()),
        T.StructField("close_time", T.TimestampNTZType()),
        T.StructField("duration", T.LongType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("avg_price_entry", T.DoubleType()),
        T.StructField("avg_price_exit", T.DoubleType()),
        T.StructField("net_profit", T.DoubleType()),
        T.StructField("realized_pnl", T.DoubleType()),
        T.StructField("commission", T.DoubleType()),
        T.StructField("funding", T.DoubleType()),
        T.StructField("unit_percent", T.DoubleType()),
        T.StructField("trades_count", T.IntegerType()),
        T.StructField("maximum_drawdown", T.DoubleType()),
        T.StructField("profit_deposit", T.DoubleType()),
        T.StructField("orders", T.StringType()),
        T.StructField("percent", T.DoubleType()),
        T.StructField("max_win_percent", T.DoubleType()),
        T.StructField("max_loose_percent", T.DoubleType()),
        T.StructField("peak_qty", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("closed_value", T.DoubleType()),
        T.StructField("open_qty", T.DoubleType()),
        T.StructField("rounded_qty", T.DoubleType()),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Every ledger column but the id: two rows equal on all of these are one
# trade recorded twice.
LEDGER_CONTENT_COLUMNS = [c for c in LEDGER_COLUMNS if c != "id"]

LEGS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("entry_time", T.TimestampNTZType()),
        T.StructField("close_time", T.TimestampNTZType()),
        T.StructField("entry_price", T.StringType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("trades_count", T.IntegerType()),
        T.StructField("pnl", T.DoubleType()),
        T.StructField("maximum_drawdown", T.DoubleType()),
        T.StructField("link", T.StringType()),
    ]
)

LEGS_COLUMNS = [f.name for f in LEGS_SCHEMA.fields]

INSTRUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("quote_asset", T.StringType()),
        T.StructField("price_tick", T.DoubleType()),
        T.StructField("qty_step", T.DoubleType()),
        T.StructField("listed_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

TRADE_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("model_code", T.LongType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)
