"""Entry prices that are not numbers stop the job."""

import pytest
from pyspark.sql import functions as F

from tradeflow.functions.prices import entry_price_values, min_side_price


@pytest.mark.parametrize("text", ["nan", "[1.5, inf]", "-Infinity", "n/a", "[1,,2]"])
def test_what_is_not_a_number_raises(spark, text):
    row = spark.createDataFrame([(text,)], "entry_price string")
    with pytest.raises(Exception, match="entry price is not a number"):
        row.select(entry_price_values(F.col("entry_price"))).collect()


def test_numbers_are_read(spark):
    row = spark.createDataFrame([("[1.5, 2e1]",)], "entry_price string")
    assert row.select(entry_price_values(F.col("entry_price"))).first()[0] == [1.5, 20.0]


def test_last_value_of_a_repeated_key_counts(spark):
    """The orders are made up."""
    orders = '[{"side": "BUY", "side": "SELL", "price": "1", "price": 2.5}, {"side": "SELL", "price": 3, "price": "n/a"}]'
    table = spark.createDataFrame([(1, orders)], "id long, orders string")
    assert table.select(min_side_price("orders", "SELL")).first()[0] == 2.5
