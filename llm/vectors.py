"""Tables of vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Larger components would not leave room for exact 64-bit sums.
MOST = 256


def integer_vectors(rows: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """vec_id, label and the vector ``v`` with each component x as floor(scale * x).

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    return rows.filter(F.coalesce(whole, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("v"))


def matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """The vectors of a column as rows of ``width`` integers; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(flat) and max(-int(flat.min()), int(flat.max())) > MOST * scale:
        raise ValueError(f"vectors with components beyond {MOST} can't be compared exactly; scale them down")
    found = np.zeros((len(column), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = flat
    return found
