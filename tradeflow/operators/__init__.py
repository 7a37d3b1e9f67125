"""Distributed building blocks that Spark has no single operator for.

* :mod:`~tradeflow.operators.ordered`: running totals over a global order.
* :mod:`~tradeflow.operators.percentiles`: exact continuous percentiles.
* :mod:`~tradeflow.operators.intervals`: range joins of points and intervals.
"""
