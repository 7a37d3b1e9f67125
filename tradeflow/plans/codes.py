"""Which model codes a ledger row belongs to, for reports keyed by ``model_code``.

The single-model reports select trades whose ``model_name`` contains the
model code as text. Reports over every listed code at once tag each ledger
row with every listed code its name contains, through a small table of
(model name, code) pairs, instead of running one plan per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.ordered import broadcast_if_small

# A reference list longer than this is not a list of model codes.
MAX_CODES = 10_000


def code_names(ledger: DataFrame, trade_models: DataFrame, max_codes: int = MAX_CODES) -> DataFrame:
    """``model_name, model_code``: each ledger model name with every listed code it contains.

    A name belongs to every code that is a substring of it (``acct-12320-a``
    to 1232 and to 12320), as with the single-model filter. The names are
    found with a partial aggregate, so a busy name costs no more than a
    quiet one; the codes are counted before they are broadcast.
    """
    codes = trade_models.select("model_code").where(F.col("model_code").isNotNull()).distinct()
    n = codes.count()
    if n > max_codes:
        raise ValueError(f"{n} model codes listed; at most {max_codes} are handled in one plan")
    names = ledger.select("model_name").where(F.col("model_name").isNotNull()).distinct()
    return names.join(
        F.broadcast(codes), F.col("model_name").contains(F.col("model_code").cast("string"))
    ).select("model_name", "model_code")


def tag_codes(ledger: DataFrame, names: DataFrame) -> DataFrame:
    """Ledger rows with ``model_code``, once per code their model name holds.

    ``names`` is :func:`code_names`, best materialised first; it is broadcast
    when its row count is small and joined with a shuffle otherwise.
    """
    return ledger.join(broadcast_if_small(names), "model_name")
