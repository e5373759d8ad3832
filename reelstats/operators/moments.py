"""Sufficient statistics for linear models, computed in a single pass over any number of rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode


def compute_cross_products(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> np.ndarray:
    """Return the Gram matrix of an intercept and `columns`, which must be non-null doubles.

    The first row therefore holds the row count and each column's sum. If `weight` is given, each
    input row is weighted by that column.
    """
    values = [lit(1.0), *map(col, columns)]
    factor = col("_value") * col(weight) if weight else col("_value")
    sums = (
        df.select("*", posexplode(array(*values)).alias("_position", "_value"))
        .groupBy("_position")
        .agg(array(*[F.sum(factor * value) for value in values]))
    )
    products = np.zeros((len(values), len(values)))
    for position, row in sums.collect():
        products[position] = row
    return products
