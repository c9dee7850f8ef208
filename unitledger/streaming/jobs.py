"""Structured Streaming jobs over document feeds.

The same rules as the batch jobs, applied as documents arrive:

* :func:`gross_profit_by_month_stream` - invoice lines joined to their
  (static) invoice headers and summed per posting month. Late lines are still
  counted: months are few, so their state is kept without a watermark.
* :func:`serial_state_stream` - installation and delivery events kept per serial;
  the serials of each batch are replayed from that state.
* :func:`form_settlement_stream` - submitted purchase invoices and stock entries settling the
  campaign forms that link them, in either order, repeats included.

Every run keeps its progress in a checkpoint under the cluster's shared
checkpoint folder, and every sink write is keyed by the batch id, so a batch
retried after a lost executor overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from unitledger.functions.columns import DEC, is_set
from unitledger.plans.warranty import EVENT_ORDER, serial_state, summarised
from unitledger.session import checkpoint_dir
from unitledger.sources.tables import schema_of


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of an export folder read as a stream of its Parquet files."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source.rstrip('/')}/{name}[.]parquet")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/unitledger-streams/{job}/{uuid.uuid4().hex}"


def versioned_sink(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that writes each batch under ``batch=<id>``.

    Rewriting the same batch id overwrites it, so a retried batch is idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def run_available(stream: DataFrame, folder: str, output_mode: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Process everything available that no earlier run with this folder has processed, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """All batch outputs of a run, with their ``batch`` id; empty when no batch ran."""
    with_batch = StructType([*schema.fields, StructField("batch", LongType())])
    try:
        return spark.read.schema(with_batch).parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], with_batch)


# ---------------------------------------------------------------------------
# Revenue per month


def gross_profit_by_month_stream(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Streaming revenue per posting month: lines of submitted, non-opening
    invoices (a static table) summed by month. Complete output mode."""
    heads = invoices.where((F.col("docstatus") == 1) & (F.col("is_opening") == "No")).select(
        F.col("name").alias("parent"), F.trunc("posting_date", "month").alias("month")
    )
    return (
        lines.select("parent", "base_net_amount")
        .join(heads, "parent")
        .groupBy("month")
        .agg(F.sum("base_net_amount").cast(DEC).alias("base_amount"))
    )


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the newest batch that emitted it."""
    cols = [c for c in batches.columns if c not in keys and c != "batch"]
    newest = batches.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch").alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Serial state



def serial_state_stream(events: DataFrame) -> DataFrame:
    """The state of each serial after all its events so far, whenever new ones arrive.

    Spark's state store keeps a serial's distinct events, a few dozen over a unit's life, and a batch
    touches only the serials it names. An event that comes late or again therefore ends in the same
    state as a batch replay, however old it is. Update output mode.
    """
    history = events.groupBy("serial_no").agg(F.sort_array(F.collect_set(F.struct(*EVENT_ORDER))).alias("_events"))
    outcome = F.get(summarised(F.col("_events"), F.array(F.lit(0)))["outcomes"], F.lit(0))
    return history.select("serial_no", F.size("_events").alias("_n"), outcome.alias("_outcome")).select(
        "serial_no", *serial_state(F.col("_outcome"), F.col("_n"))
    )


def follow_serial_events(stream: DataFrame, folder: str) -> DataFrame:
    """Process all available installation and delivery events; the state of every serial so far.

    A later run with the same folder goes on where this one stopped.
    """
    states = serial_state_stream(stream)
    run_available(states, folder, "update", versioned_sink(f"{folder}/out"))
    return latest_per_key(read_batches(stream.sparkSession, f"{folder}/out", states.schema), ["serial_no"])


# ---------------------------------------------------------------------------
# Form settlement


def form_settlement_stream(purchases: DataFrame, stock_entries: DataFrame, forms: DataFrame) -> DataFrame:
    """Campaign forms settled as their purchase invoices and stock entries are submitted.

    Both kinds of voucher stream in; forms (static) name the ones they wait for. A form is ``settled``
    once all of them have arrived submitted, in either order; a repeated or earlier draft arrival
    changes nothing. The state is one row per form, not the vouchers. Update output mode.
    """
    links = ("purchase_invoice", "material_issue")
    waiting = forms.select(
        F.col("name").alias("form"),
        *[is_set(link).alias(f"needs_{link}") for link in links],
        F.inline(F.array(*[F.struct(F.lit(link).alias("kind"), F.col(link).alias("name")) for link in links])),
    ).where(is_set("name"))
    arrivals = [
        vouchers.select(F.lit(link).alias("kind"), "name", (F.col("docstatus") == 1).alias("submitted"))
        for link, vouchers in zip(links, (purchases, stock_entries))
    ]
    arrived = arrivals[0].unionByName(arrivals[1]).join(waiting, ["kind", "name"]).groupBy("form")
    submitted = {link: F.col("submitted") & (F.col("kind") == link) | ~F.col(f"needs_{link}") for link in links}
    return arrived.agg(*[F.bool_or(done).alias(link) for link, done in submitted.items()]).select(
        "form", (F.col("purchase_invoice") & F.col("material_issue")).alias("settled")
    )
