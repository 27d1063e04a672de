"""Embedding vectors on a grid of whole numbers, so that their sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Steps between 0 and 1 to which components are rounded down, so that sums over any number of rows are exact.
GRID = 256


def finite(vector: Column) -> Column:
    """Whether a vector is there, is not empty and has only finite components."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    return F.coalesce(whole, F.lit(False))


def on_grid(vector: Column, grid: int = GRID) -> Column:
    """Components as whole numbers of ``1 / grid``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * grid))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
