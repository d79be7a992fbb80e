"""Broadcast a dimension only when its size is known to be within a bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size in memory shipped to every task; larger sides are joined by
# shuffle (with adaptive skew handling) instead.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# A row in memory may take this many times its compressed size in a file: rules
# of one line cover up to 32 days, and texts and numbers compress well.
MEMORY_PER_FILE_BYTE = 100
ROW_BYTES, FIELD_BYTES = 64, 16  # of a row and of each field in memory, besides texts


def estimated_bytes(df: DataFrame) -> int:
    """The size of a plan's input files, as Spark's statistics have it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measured_bytes(df: DataFrame) -> int:
    """The size of a table's rows in memory, from their number and the lengths of their texts."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.simpleString() == "string"]
    row = F.lit(ROW_BYTES + FIELD_BYTES * len(df.columns))
    for text in texts:
        row = row + text
    return df.agg(F.coalesce(F.sum(row.cast("long")), F.lit(0))).first()[0]


def bounded_broadcast(dim: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast if it takes ``max_bytes`` in memory at most.

    For small inputs the files' sizes prove that without a Spark job; otherwise
    the table is measured.  Catalog-sized tables (codes, code-days) pass;
    should a catalog ever grow past the bound, the same join runs as a shuffle
    join, whose skewed partitions are split, and stays correct.
    """
    small = estimated_bytes(dim) * MEMORY_PER_FILE_BYTE <= max_bytes
    return F.broadcast(dim) if small or measured_bytes(dim) <= max_bytes else dim
