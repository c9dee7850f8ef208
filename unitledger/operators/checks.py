"""Run-time guards that fail a job instead of letting a join fan out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Return ``df`` unchanged, but fail the job if two rows share ``keys``.

    A lookup joined to facts must be unique on its key or the join silently
    multiplies facts. The check is a window count over the key; a lookup built
    by ``groupBy`` on the same key is already partitioned that way, so the guard
    adds a sort but no shuffle.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys)
    message = F.concat(F.lit(f"{what}: repeated key "), F.to_json(F.struct(*keys)))
    guarded = df.withColumn(
        "_unique_guard",
        F.when(F.count(F.lit(1)).over(w) > 1, F.raise_error(message)).otherwise(F.lit(None)),
    )
    return guarded.where(F.col("_unique_guard").isNull()).drop("_unique_guard")
