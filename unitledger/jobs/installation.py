"""Installation jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.functions.serials import serial_tokens
from unitledger.jobs.export import SETTINGS, tables
from unitledger.operators.documents import apply_changes, updates_from
from unitledger.plans import installation as ins

_EXEMPT = SETTINGS.exempt_customers


def installation_violations(spark: SparkSession, source: str) -> DataFrame:
    """Rule breaks on draft and submitted installation notes."""
    t = tables(spark, source)
    return ins.installation_violations(t.installation_note, t.serial_no)


def bind_installations(spark: SparkSession, source: str) -> DataFrame:
    """Serial snapshot after binding heaters, end customers and notes from
    submitted one-line installation notes."""
    t = tables(spark, source)
    changes, _ = ins.bind_installations(t.installation_note, t.serial_no)
    return apply_changes(t.serial_no, updates_from(changes, "name", ins.BINDING_FIELDS))


def refused_installation_bindings(spark: SparkSession, source: str) -> DataFrame:
    """Submitted notes that can't be bound to their serial, with the reason."""
    t = tables(spark, source)
    _, refused = ins.bind_installations(t.installation_note, t.serial_no)
    return refused


def unbind_installations(spark: SparkSession, source: str) -> DataFrame:
    """Serial snapshot after clearing the bindings of cancelled one-line notes."""
    t = tables(spark, source)
    changes = ins.unbind_installations(t.installation_note)
    return apply_changes(t.serial_no, updates_from(changes, "name", ins.BINDING_FIELDS))


def expand_checklists(spark: SparkSession, source: str) -> DataFrame:
    """Installation checklist activities per note."""
    return ins.expand_checklists(tables(spark, source).installation_note)


def checklist_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Notes blocked by unchecked checklist activities."""
    return ins.checklist_gaps(tables(spark, source).installation_note)


def order_vin_candidates(spark: SparkSession, source: str) -> DataFrame:
    """VINs offered per installation line from its sales order's notes."""
    return ins.order_vin_candidates(tables(spark, source).installation_note)


def delivery_installation_details(spark: SparkSession, source: str) -> DataFrame:
    """Installation detail rows to add to deliveries from their installed serials."""
    t = tables(spark, source)
    return ins.delivery_installation_details(t.delivery_note, t.serial_no, t.installation_note, _EXEMPT)


def delivery_installation_remarks(spark: SparkSession, source: str) -> DataFrame:
    """Installation remark for submitted deliveries that lack one."""
    t = tables(spark, source)
    return ins.delivery_installation_remarks(t.delivery_note, t.serial_no, t.installation_note, t.party, _EXEMPT)


def delivery_installation_audit(spark: SparkSession, source: str) -> DataFrame:
    """Delivered serials not installed or installed for another customer."""
    t = tables(spark, source)
    return ins.delivery_installation_audit(t.delivery_note, t.serial_no, t.installation_note, _EXEMPT)


def prune_invoice_installations(spark: SparkSession, source: str) -> DataFrame:
    """Installation details kept on invoices, renumbered.

    An invoice's installation details are the serials of its lines (as copied
    from its deliveries); the job keeps those on lines that have a delivery
    note and renumbers them.
    """
    t = tables(spark, source)
    lines = t.sales_invoice_item
    details = lines.select(
        F.col("parent").alias("invoice"), "idx", F.posexplode(serial_tokens("serial_no")).alias("pos", "ac_serial_no")
    ).select("invoice", F.struct("idx", "pos").alias("place"), "ac_serial_no")
    return ins.prune_invoice_installations(lines, details, t.sales_invoice, _EXEMPT)


def installation_lead_time(spark: SparkSession, source: str) -> DataFrame:
    """Days from delivery to installation of serials per installing supplier and month."""
    t = tables(spark, source)
    return ins.installation_lead_time(t.installation_note, t.delivery_note)
