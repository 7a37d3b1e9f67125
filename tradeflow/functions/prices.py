"""Reading prices out of the text columns: screener entry prices and ledger orders.

Both readers are strict. A screener price that is not a number, or an
``orders`` text that is not a JSON array, stops the job with an error
instead of becoming NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A number as the screener writes it: optional sign, decimal digits with an
# optional point, optional exponent; surrounding white space is allowed. The
# words 'nan' and 'infinity' are no prices.
_NUMBER_TEXT = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\z"

# An order price written as text counts only when it is digits with at most
# one point that has digits after it: '1', '1.5' and '.5' count; '1.', '-1',
# '1e3', ' 2.5' and 'n/a' do not.
PLAIN_DECIMAL = r"^[0-9]*\.?[0-9]+\z"

_JSON_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def _strict_double(piece: Column) -> Column:
    return F.when(piece.rlike(_NUMBER_TEXT), piece.try_cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("entry price is not a number: "), piece))
    )


def entry_price_values(text: Column | str) -> Column:
    """The prices written in one ``entry_price`` text, as ``array<double>``.

    Text starting with ``[`` is a list: every ``[`` and ``]`` at either end is
    removed and the rest is split at commas; an empty body gives no prices.
    Any other text is one number. NULL gives an empty array. A piece that is
    not a number raises an error.
    """
    t = F.col(text) if isinstance(text, str) else text
    body = F.btrim(t, F.lit("[]"))
    pieces = (
        F.when(t.startswith("["), F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ",", -1)))
        .otherwise(F.array(t))
    )
    values = F.transform(pieces, _strict_double)
    return F.when(t.isNull(), F.array().cast("array<double>")).otherwise(values)


def order_elements(orders: Column | str) -> Column:
    """The orders of one trade as ``array<variant>``.

    NULL text gives NULL. Text that is not valid JSON, or JSON that is not an
    array, raises an error. Of a key that an order repeats, the last value
    counts; the active session is set to read such text.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    o = F.col(orders) if isinstance(orders, str) else orders
    elems = F.parse_json(o).try_cast("array<variant>")
    return F.when(o.isNull(), F.lit(None).cast("array<variant>")).otherwise(
        F.when(elems.isNull(), F.raise_error(F.concat(F.lit("orders is not a JSON array: "), F.substring(o, 1, 200))))
        .otherwise(elems)
    )


def order_number(elem: Column, key: str) -> Column:
    """Field ``key`` of one order read as a price-like number, else NULL.

    A JSON number counts when it is not negative; a JSON string counts when
    it matches :data:`PLAIN_DECIMAL`. A missing key, JSON null, booleans,
    nested values and every other string give NULL.
    """
    path = f"$.{key}"
    kind = F.schema_of_variant(F.try_variant_get(elem, path, "variant"))
    text = F.try_variant_get(elem, path, "string")
    number = F.try_variant_get(elem, path, "double")
    return (
        F.when((kind == "STRING") & text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
        .when(kind.rlike(_JSON_NUMBER_TYPES) & (number >= 0), number)
    )


def order_text(elem: Column, key: str) -> Column:
    """Field ``key`` of one order as text (NULL when absent)."""
    return F.try_variant_get(elem, f"$.{key}", "string")


def order_has(elem: Column, key: str) -> Column:
    """True when the order has field ``key`` with a non-null value."""
    return F.try_variant_get(elem, f"$.{key}", "variant").isNotNull() & ~F.is_variant_null(
        F.try_variant_get(elem, f"$.{key}", "variant")
    )


def min_side_price(orders: Column | str, side: str) -> Column:
    """Least counted price among the orders of ``side`` (exact text), else NULL."""
    elems = order_elements(orders)
    prices = F.transform(
        F.filter(elems, lambda e: order_text(e, "side") == F.lit(side)),
        lambda e: order_number(e, "price"),
    )
    return F.array_min(F.filter(prices, lambda p: p.isNotNull()))
