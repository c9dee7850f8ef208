"""Jobs of the shared document operators: loading, nesting, change sets,
links, trees, naming series, serial lists and declared-rule checks."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.functions.columns import is_set
from unitledger.functions.serials import serial_tokens
from unitledger.jobs.export import tables
from unitledger.operators import documents as doc
from unitledger.operators.trees import tree_descendants as closure
from unitledger.plans import field_rules
from unitledger.plans import installation as ins
from unitledger.plans import service as sv
from unitledger.plans import warranty as wt
from unitledger.session import checkpoint_dir
from unitledger.sources.sinks import create_versioned, merge_changes, read_versioned
from unitledger.sources.tables import TABLE_NAMES, load_tables as load


def load_tables(spark: SparkSession, source: str) -> DataFrame:
    """Row and column counts of every export table read with its declared types,
    plus the submitted rows read through a pushed-down equality filter."""
    all_tables = load(spark, source)
    submitted = load(
        spark,
        source,
        [n for n in TABLE_NAMES if n != "gl_entry"],
        filters={n: {"docstatus": 1} for n in TABLE_NAMES if n != "gl_entry"},
        columns={n: ["docstatus"] for n in TABLE_NAMES if n != "gl_entry"},
    )
    rows = []
    for name in TABLE_NAMES:
        df = all_tables[name]
        total = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.lit(len(df.columns)).alias("n_columns"), "n_rows"
        )
        if name in submitted:
            sub = submitted[name].agg(F.count(F.lit(1)).alias("n_submitted")).select(F.lit(name).alias("table"), "n_submitted")
            rows.append(total.join(sub, "table", "left"))
        else:
            rows.append(total.withColumn("n_submitted", F.lit(None).cast("long")))
    return reduce(DataFrame.unionByName, rows)


def nest_documents(spark: SparkSession, source: str) -> DataFrame:
    """Invoice headers with their lines attached in idx order."""
    t = tables(spark, source)
    return doc.nest_documents(
        t.sales_invoice.select("name"), t.sales_invoice_item, ["idx", "item_code", "stock_qty", "base_net_amount"]
    )


def apply_changes(spark: SparkSession, source: str) -> DataFrame:
    """Next serial snapshot after the effects of all documents."""
    return doc.apply_changes(tables(spark, source).serial_no, _serial_changes(spark, source))


def versioned_serials(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """The serial table after the same changes, kept as a versioned table whose unchanged parts are not written again."""
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/unitledger-tables/serial_no/{uuid.uuid4().hex}"
    create_versioned(tables(spark, source).serial_no, folder)
    merge_changes(spark, folder, _serial_changes(spark, source), 1)
    return read_versioned(spark, folder)


def _serial_changes(spark: SparkSession, source: str) -> DataFrame:
    """Changes to serials from all documents, in time order:
    bindings of submitted installation notes, clearings of cancelled ones, and
    warranty grants and revokes of deliveries. A serial that deliveries name but
    the table lacks is inserted at its first delivery."""
    t = tables(spark, source)
    bound, _ = ins.bind_installations(t.installation_note, t.serial_no)
    unbound = ins.unbind_installations(t.installation_note)
    events, _ = wt.warranty_events(t.delivery_note, t.item)
    granted, _ = wt.grant_warranties(t.serial_no, wt.standing_grants(events))
    revoked = wt.revoke_warranties(events)
    when = F.coalesce(F.unix_micros(F.col("changed_at").cast("timestamp")), F.lit(0))
    delivered = (
        t.delivery_note.where(F.col("docstatus") == 1)
        .select("creation", F.inline("items"))
        .select("creation", "item_code", F.explode(serial_tokens("serial_no")).alias("name"))
        .groupBy("name")
        .agg(F.min_by("item_code", "creation").alias("item_code"), F.min("creation").alias("changed_at"))
        .join(t.serial_no.select("name"), "name", "left_anti")
    )
    changes = [
        doc.updates_from(delivered, "name", ["item_code"], when).withColumn("op", F.lit("insert")),
        doc.updates_from(bound, "name", ins.BINDING_FIELDS, when),
        doc.updates_from(unbound, "name", ins.BINDING_FIELDS, when),
        doc.updates_from(granted, "name", wt.WARRANTY_FIELDS, when),
        doc.updates_from(revoked, "name", wt.WARRANTY_FIELDS, when),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes)


def fetch_linked_fields(spark: SparkSession, source: str) -> DataFrame:
    """Installation notes with an empty end-customer name filled from the end customer's party."""
    t = tables(spark, source)
    notes = t.installation_note.select("name", "end_customer_cf", F.col("end_customer_name_cf").alias("end_customer_name"))
    filled = doc.fetch_linked_fields(notes, "end_customer_cf", t.party, "name", {"end_customer_name": "party_name"})
    return filled.select("name", "end_customer_name")


def tree_descendants(spark: SparkSession, source: str) -> DataFrame:
    """Ancestor-to-descendant closure of the account and item-group trees."""
    return closure(tables(spark, source).tree_node)


def assign_names(spark: SparkSession, source: str) -> DataFrame:
    """Names for service documents from dated series (``<prefix>-YY-MM-#####``),
    numbered by creation within each prefix."""
    t = tables(spark, source)
    series = {
        "DC Service Record": "DC-SR-.YY.-.MM.-.#####",
        "DC Service Out Of Warranty": "DC-SOW-.YY.-.MM.-.#####",
        "DC Campaign": "DC-CMP-.YY.-.MM.-.#####",
        "DC Campaign Completion Form": "DC-CCF-.YY.-.MM.-.#####",
    }
    parts = [
        doc.assign_names(
            t.service_doc.where(F.col("doctype") == dtype).select("name", "doctype", "creation"),
            pattern, "creation", ["creation", "name"],
        )
        for dtype, pattern in series.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def explode_serials(spark: SparkSession, source: str) -> DataFrame:
    """One row per serial in invoice-line serial text."""
    return doc.explode_serials(tables(spark, source).sales_invoice_item)


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Declared-rule breaks: repeated truck VINs on live installation notes,
    repeated warranty items, and installation lines naming an unknown item."""
    t = tables(spark, source)
    live = t.installation_note.where(F.col("docstatus") < 2)
    vin = doc.duplicate_values(live.select("name", "truck_vin_cf"), "name", "truck_vin_cf").select(
        "name", F.lit(0).alias("idx"), F.lit("duplicate_vin").alias("rule"), F.col("truck_vin_cf").alias("detail")
    )
    plans = t.item.where(F.col("warranty").isNotNull()).select("item_code")
    dup_plan = doc.duplicate_values(plans.withColumn("name", F.col("item_code")), "name", "item_code").select(
        "name", F.lit(0).alias("idx"), F.lit("duplicate_warranty_item").alias("rule"), F.col("item_code").alias("detail")
    )
    lines = t.installation_note.select("name", F.inline("items"))
    unknown = doc.missing_links(lines, "item_code", t.item, "item_code").select(
        "name", "idx", F.lit("unknown_item").alias("rule"), F.col("item_code").alias("detail")
    )
    return doc.violations(vin.unionByName(dup_plan).unionByName(unknown), "Installation Note").withColumn(
        "doctype", F.when(F.col("rule") == "duplicate_warranty_item", F.lit("Item")).otherwise(F.col("doctype"))
    )


def field_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """Missing required values and values outside the declared choices on service documents, campaigns and installation notes."""
    t = tables(spark, source)
    return field_rules.field_rule_violations(t.service_doc, t.service_diagnosis, t.installation_note)


def follow_up_document_counts(spark: SparkSession, source: str) -> DataFrame:
    """Documents made from each service record, paid service and campaign, including none."""
    t = tables(spark, source)
    return sv.follow_up_document_counts(t.service_doc, t.purchase_invoice, t.delivery_note)


def linked_document_counts(spark: SparkSession, source: str) -> DataFrame:
    """Service documents per serial and document type."""
    return doc.linked_document_counts(tables(spark, source).service_doc)


def party_links(spark: SparkSession, source: str) -> DataFrame:
    """City and state of the supplier on each installation note."""
    t = tables(spark, source)
    notes = t.installation_note.where(is_set("installed_by_supplier_cf")).select(
        "name", F.col("installed_by_supplier_cf").alias("party")
    )
    parties = t.party.select(F.col("name").alias("party"), "city", "state")
    return notes.join(parties, "party").select("name", "city", "state")
