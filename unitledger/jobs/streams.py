"""Streaming jobs over an export folder.

Each job reads a table of the export as a file stream, runs until everything
available is processed, and returns the final result read back from its
batch-keyed sink. On a cluster the same queries run continuously as new export
files land in the folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.jobs.export import SETTINGS, tables
from unitledger.plans import campaign as cp
from unitledger.plans import service as sv
from unitledger.plans import warranty as wt
from unitledger.streaming import jobs as st


def stream_gross_profit_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Monthly revenue from invoice lines read as a stream of submissions."""
    t = tables(spark, source)
    folder = st.run_folder(spark, "gross_profit_by_month")
    query = st.gross_profit_by_month_stream(st.stream_table(spark, source, "sales_invoice_item"), t.sales_invoice)
    st.run_available(query, folder, "complete", st.versioned_sink(f"{folder}/out"))
    batches = st.read_batches(spark, f"{folder}/out", query.schema)
    return st.latest_per_key(batches, ["month"]).select("month", "base_amount")


def stream_serial_state(spark: SparkSession, source: str) -> DataFrame:
    """Serial state as installation and delivery events stream in.

    The events of the export's notes and deliveries are derived once into the
    run's folder and then consumed as a stream.
    """
    t = tables(spark, source)
    folder = st.run_folder(spark, "serial_state")
    events = wt.serial_events(t.installation_note, t.delivery_note, t.item)
    events.write.mode("overwrite").parquet(f"{folder}/events")
    stream = spark.readStream.schema(events.schema).parquet(f"{folder}/events")
    return st.follow_serial_events(stream, folder)


def stream_form_settlement(spark: SparkSession, source: str) -> DataFrame:
    """Campaign forms settled as purchase invoices and stock entries stream in."""
    t = tables(spark, source)
    folder = st.run_folder(spark, "form_settlement")
    forms = sv.of_type(t.service_doc, sv.CAMPAIGN_FORM)
    vouchers = (st.stream_table(spark, source, name) for name in ("purchase_invoice", "stock_entry"))
    query = st.form_settlement_stream(*vouchers, forms)
    st.run_available(query, folder, "update", st.versioned_sink(f"{folder}/out"))
    batches = st.read_batches(spark, f"{folder}/out", query.schema)
    return st.latest_per_key(batches, ["form"])


def _draft_vouchers(docs: DataFrame, t) -> DataFrame:
    """Every draft voucher line the service documents in ``docs`` give rise to."""
    parts = {
        "claim_invoice": sv.claim_invoices(docs, t.party, t.item, SETTINGS),
        "warranty_part_delivery": sv.warranty_part_deliveries(docs, t.party, SETTINGS),
        "paid_service_delivery": sv.paid_service_deliveries(docs, t.party, t.item, SETTINGS),
        "campaign_invoice": cp.campaign_invoices(docs, t.party),
        "campaign_material_issue": cp.campaign_material_issues(docs, t.item, SETTINGS),
    }
    shaped = [
        df.select(
            F.lit(kind).alias("voucher_kind"), "source", "posting_date", F.col("idx").cast("int").alias("idx"),
            "item_code", F.col("qty").cast("decimal(18,6)").alias("qty"),
            (F.col("rate") if "rate" in df.columns else F.lit(None)).cast("decimal(18,6)").alias("rate"),
        )
        for kind, df in parts.items()
    ]
    return reduce(DataFrame.unionByName, shaped)


def stream_service_documents(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Draft vouchers made from service documents as their submissions stream in.

    Spark's stateful deduplication lets each accepted document through once, so it yields its vouchers
    once, also when it arrives again or a later run goes on with the same ``folder``.
    """
    t = tables(spark, source)
    folder = folder or st.run_folder(spark, "service_documents")
    accepted = sv.accepted_submissions(st.stream_table(spark, source, "service_doc"), t.party).dropDuplicates(["name"])

    def build(batch: DataFrame, batch_id: int) -> None:
        _draft_vouchers(batch, t).write.mode("overwrite").parquet(f"{folder}/out/batch={batch_id}")

    st.run_available(accepted, folder, "append", build)
    return st.read_batches(spark, f"{folder}/out", _draft_vouchers(t.service_doc.limit(0), t).schema).drop("batch")
