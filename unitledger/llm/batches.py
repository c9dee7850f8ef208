"""Helpers shared by the corpus operators: batches, kept results, small sides and numbering."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unitledger.session import checkpoint_dir

SLICE_BYTES = 4_000_000
SALTS = 64


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most `most` bytes of text, or one longer row."""
    start, size = 0, 0
    for row, length in enumerate(pc.binary_length(batch[column]).to_pylist()):
        if size and size + (length or 0) > most:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def written(frame: DataFrame) -> DataFrame:
    """Compute a result once and keep it in the session's shared checkpoint folder."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def small(frame: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A narrow table, marked for broadcast if it is counted to have at most `most_rows` rows."""
    return F.broadcast(frame) if frame.count() <= most_rows else frame


def numbered(frame: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps in the long column `name`.

    A hash of the `order` columns, which must tell rows apart, deals a frequent group out to
    SALTS tasks; a small table of counts says where each of them starts.
    """
    salted = frame.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(SALTS)).cast("int"))
    before = Window.partitionBy(group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        salted.groupBy(group, "_salt")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_salt", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    within = Window.partitionBy(group, "_salt").orderBy(*order)
    return (
        salted.withColumn(name, F.row_number().over(within) - 1)
        .join(firsts, [group, "_salt"])
        .withColumn(name, (F.col(name) + F.col("_first")).cast("long"))
        .drop("_salt", "_first")
    )
