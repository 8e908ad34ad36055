"""Embeddings as vectors of whole numbers, on which scores and distances are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_vector(scale: int, column: str = "embedding") -> Column:
    """The array of floor(scale * component) as longs, or null for a vector that can't be used.

    Unusable are null and empty vectors, those with a null or non-finite component, and those with a
    component so large that a squared distance would not fit a long (2^26 after scaling, for 64 components).
    """
    scaled = F.transform(F.col(column).cast("array<double>"), lambda x: x * float(scale))
    limit = F.lit(float(2**29)) / F.sqrt(F.size(scaled))
    usable = (F.size(scaled) > 0) & F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x)))
