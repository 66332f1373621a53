"""Vectors as whole numbers, so that distances and means are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole numbers are kept within these bounds, so that a squared distance fits 64 bits.
LARGEST = 2**26


def is_finite(vector: Column) -> Column:
    """Whether ``vector`` is an array without null, infinite or undefined components."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(whole, F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component; beyond ``LARGEST`` the nearest bound."""
    return F.transform(
        vector,
        lambda x: F.floor(
            F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
        ).cast("int"),
    )


def as_matrix(vectors: pa.Array, dtype=np.int64) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)
