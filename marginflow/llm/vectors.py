"""Vectors of tables as matrices, and how they are dealt to tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for vectors that are not null and hold no null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))),
                      F.lit(False))


def matrix(column: pa.ChunkedArray, wide: int = 0) -> np.ndarray:
    """The vectors as rows of doubles or longs; shorter ones are filled up with zeros to ``wide`` or the longest."""
    column = column.combine_chunks()
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), max(wide, int(lengths.max(initial=0)))), values.dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def tiles(rows: DataFrame, by: str, size: int, name: str) -> DataFrame:
    """Into how many tiles of about ``size`` rows each value of ``by`` is split, as column ``name``."""
    return rows.groupBy(by).agg(F.ceil(F.count("*") / size).cast("int").alias(name))


def tile_of(key: str, count: str) -> Column:
    """The tile of a row among ``count``; rows are spread evenly and alike in every run."""
    return F.pmod(F.xxhash64(key), F.col(count)).cast("int")
