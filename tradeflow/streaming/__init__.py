"""Incremental versions of the ledger and screener summaries (Structured Streaming).

* :mod:`~tradeflow.streaming.aggregates`: daily profit per model and deals
  assembled from legs, as streaming aggregations in update mode;
* :mod:`~tradeflow.streaming.curves`: per-model cumulative profit curves,
  revised from the earliest late trade onwards;
* :mod:`~tradeflow.streaming.versioned`: the exactly-once keyed result table
  the streams write to.
"""
