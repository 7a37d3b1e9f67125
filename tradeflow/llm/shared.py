"""Small helpers that the operators of this package share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """Folder that all executors and the driver can reach, for tables between stages.

    It lies under the session's checkpoint folder. A local session without
    one gets a temporary folder; on a cluster the setting is required.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tradeflow-"))
    return f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"


_written: list[str] = []


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later branches read the files instead of recomputing the rows, and a lost
    executor takes nothing with it.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    _written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that :func:`stored` writes within the block, except the last one.

    The last one must hold all that is needed of the others.
    """
    before = len(_written)
    yield
    for path in _written[before:-1]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    del _written[before:-1]


def with_fields(rows: DataFrame, *added: str) -> StructType:
    """Schema of ``rows`` with further columns, each written as ``name type``."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(", ".join(added)).fields])


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by ``key``, for samples that any re-run repeats."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def slices(texts: list[str | None], most: int = 4_000_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of about ``most`` characters, with their start; NULL is empty.

    They bound the arrays built from an Arrow batch, whatever its texts' lengths.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > most:
            yield start, run
            start, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield start, run


def code_points(texts: list[str], pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts as one array of code points, each followed by ``pad`` zeros.

    Also returns where each text begins, with the total length at the end.
    """
    gap = "\0" * pad
    parts = [t.lower().replace("\0", " ") for t in texts]
    joined = gap.join([*parts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(p) + pad for p in parts], dtype=np.int64)
    return codes, np.concatenate([[0], ends])
