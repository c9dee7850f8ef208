"""Warranty jobs over an export folder (classified on the as-of date)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from unitledger.jobs.export import AS_OF, tables
from unitledger.operators.documents import apply_changes, updates_from
from unitledger.plans import warranty as wt


def warranty_status(spark: SparkSession, source: str) -> DataFrame:
    """Parts and labour warranty status of every serial."""
    return wt.warranty_status(tables(spark, source).serial_no, AS_OF)


def serials_in_warranty(spark: SparkSession, source: str) -> DataFrame:
    """Installed serials with at least one live warranty."""
    return wt.serials_in_warranty(tables(spark, source).serial_no, AS_OF, "")


def serials_out_of_warranty(spark: SparkSession, source: str) -> DataFrame:
    """Installed serials whose parts and labour warranties both ended."""
    return wt.serials_out_of_warranty(tables(spark, source).serial_no, AS_OF, "")


def warranty_events(spark: SparkSession, source: str) -> DataFrame:
    """Grant and revoke events from deliveries holding one warranty plan."""
    t = tables(spark, source)
    events, _ = wt.warranty_events(t.delivery_note, t.item)
    return events.select(
        "delivery_note", "idx", "pos", "serial_no", "kind", "plan", "posting_date", "event_time",
        "parts_years", "labor_years", "total_hours", "total_warranty_hours",
    )


def grant_warranties(spark: SparkSession, source: str) -> DataFrame:
    """Serial snapshot after writing the warranties granted by deliveries."""
    t = tables(spark, source)
    events, _ = wt.warranty_events(t.delivery_note, t.item)
    changes, _ = wt.grant_warranties(t.serial_no, events)
    return apply_changes(t.serial_no, updates_from(changes, "name", wt.WARRANTY_FIELDS))


def refused_warranty_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Deliveries whose warranty plan can't be granted, with the serial and the reason."""
    t = tables(spark, source)
    events, several = wt.warranty_events(t.delivery_note, t.item)
    _, refused = wt.grant_warranties(t.serial_no, events)
    return several.unionByName(refused)


def revoke_warranties(spark: SparkSession, source: str) -> DataFrame:
    """Serial snapshot after clearing warranties revoked by returns and cancellations."""
    t = tables(spark, source)
    events, _ = wt.warranty_events(t.delivery_note, t.item)
    changes = wt.revoke_warranties(events)
    return apply_changes(t.serial_no, updates_from(changes, "name", wt.WARRANTY_FIELDS))


def serial_state_asof(spark: SparkSession, source: str) -> DataFrame:
    """Each serial's installation and warranty state replayed to the end of the as-of day."""
    t = tables(spark, source)
    events = wt.serial_events(t.installation_note, t.delivery_note, t.item)
    return wt.serial_state_asof(events, dt.datetime.combine(AS_OF, dt.time(23, 59, 59)))
