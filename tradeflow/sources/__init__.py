"""Readers and writers of the trading tables."""

from tradeflow.sources.schemas import (
    INSTRUMENTS_SCHEMA,
    LEDGER_SCHEMA,
    LEGS_SCHEMA,
    TRADE_MODELS_SCHEMA,
)
from tradeflow.sources.tables import (
    SchemaMismatch,
    load_ledger_trades,
    load_screener_legs,
    read_instruments,
    read_ledger,
    read_legs,
    read_trade_models,
    table_path,
    write_leg_table,
    write_ledger_table,
)

__all__ = [
    "INSTRUMENTS_SCHEMA",
    "LEDGER_SCHEMA",
    "LEGS_SCHEMA",
    "TRADE_MODELS_SCHEMA",
    "SchemaMismatch",
    "load_ledger_trades",
    "load_screener_legs",
    "read_instruments",
    "read_ledger",
    "read_legs",
    "read_trade_models",
    "table_path",
    "write_leg_table",
    "write_ledger_table",
]
