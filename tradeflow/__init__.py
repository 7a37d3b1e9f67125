"""tradeflow: trade reconciliation and profit-and-loss analytics on Apache Spark.

The library turns two trading tables into dashboard reports:

* an account ledger of closed trades (``ledger_trades``), and
* a screener's record of trade legs (``screener_legs``).

Every public function takes and returns Spark DataFrames and stays lazy
wherever a global order does not force a materialisation (see
:mod:`tradeflow.operators.ordered`). Parameters live in
:mod:`tradeflow.config`.
"""

__version__ = "0.1.0"
