"""Installation notes: rule checks, serial binding, checklists and the
installation details copied onto deliveries.

In the ERP these rules run one document at a time when it is saved or
submitted. Here each rule is a job over all documents: a broken rule becomes a
row of a violations table ``(doctype, name, idx, rule, detail)`` instead of an
exception, and a field update becomes a row of a change set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.columns import is_set
from unitledger.functions.serials import serial_tokens
from unitledger.operators.documents import violations
from unitledger.operators.windows import asof_last_value

NOTE = "Installation Note"
DELIVERY = "Delivery Note"

# Serial fields an installation writes, and clears again on cancel.
BINDING_FIELDS = ["heater_serial_no_cf", "end_customer_cf", "end_customer_name_cf", "installation__note_cf"]


def note_lines(notes: DataFrame) -> DataFrame:
    """One row per item line of each note, with the note's header fields."""
    return notes.select(
        F.col("name").alias("note"),
        "docstatus",
        "heater_serial_no_cf",
        "creation",
        F.inline("items"),
    )


def installation_violations(notes: DataFrame, serials: DataFrame) -> DataFrame:
    """Rule breaks on draft and submitted installation notes.

    ``no_supervisor``: no supervisor name. ``unknown_serial``: a line's serial
    text is not a serial. ``other_item``: the serial belongs to another item.
    ``missing_at_submit``: a submitted note lacks the heater serial, truck
    number or VIN (detail names the first missing). With a heater serial:
    ``several_serials`` for a line listing more than one serial, and
    ``line_after_serial`` for every line after the first line with a serial.
    """
    live = notes.where(F.col("docstatus").isin(0, 1))
    head = live.select(
        "name",
        F.when(~is_set("supervisor_name_cf"), F.lit("no_supervisor")).alias("r1"),
        F.when(
            F.col("docstatus") == 1,
            F.when(~is_set("heater_serial_no_cf"), F.lit("heater_serial_no_cf"))
            .when(~is_set("truck_number_cf"), F.lit("truck_number_cf"))
            .when(~is_set("truck_vin_cf"), F.lit("truck_vin_cf")),
        ).alias("missing"),
    )
    head_rows = head.where(F.col("r1").isNotNull()).select(
        "name", F.lit(0).alias("idx"), F.col("r1").alias("rule"), F.lit("").alias("detail")
    ).unionByName(
        head.where(F.col("missing").isNotNull()).select(
            "name", F.lit(0).alias("idx"), F.lit("missing_at_submit").alias("rule"), F.col("missing").alias("detail")
        )
    )
    lines = note_lines(live).withColumn("n_serials", F.size(serial_tokens("serial_no")))
    known = serials.select(F.col("name").alias("serial_no"), F.col("item_code").alias("serial_item"), F.lit(True).alias("known"))
    checked = lines.join(known, "serial_no", "left")
    line_rows = checked.where(is_set("serial_no") & F.col("known").isNull()).select(
        F.col("note").alias("name"), "idx", F.lit("unknown_serial").alias("rule"), F.col("serial_no").alias("detail")
    ).unionByName(
        checked.where(F.col("known") & ~F.col("serial_item").eqNullSafe(F.col("item_code"))).select(
            F.col("note").alias("name"), "idx", F.lit("other_item").alias("rule"), F.col("serial_no").alias("detail")
        )
    )
    heated = lines.where(is_set("heater_serial_no_cf"))
    first_with_serial = heated.where(F.col("n_serials") > 0).groupBy("note").agg(F.min("idx").alias("first_idx"))
    heater_rows = heated.where(F.col("n_serials") > 1).select(
        F.col("note").alias("name"), "idx", F.lit("several_serials").alias("rule"), F.coalesce("serial_no", F.lit("")).alias("detail")
    ).unionByName(
        heated.join(first_with_serial, "note")
        .where(F.col("idx") > F.col("first_idx"))
        .select(
            F.col("note").alias("name"), "idx", F.lit("line_after_serial").alias("rule"), F.coalesce("serial_no", F.lit("")).alias("detail")
        )
    )
    return violations(head_rows.unionByName(line_rows).unionByName(heater_rows), NOTE)


def _single_serial_notes(notes: DataFrame, docstatus: int) -> DataFrame:
    """Notes of a status with exactly one line, and that line's serials."""
    one_line = notes.where((F.col("docstatus") == docstatus) & (F.size("items") == 1))
    return one_line.select(
        F.col("name").alias("note"),
        "heater_serial_no_cf",
        "end_customer_cf",
        "end_customer_name_cf",
        "creation",
        "modified",
        F.col("items")[0]["idx"].alias("idx"),
        F.posexplode(serial_tokens(F.col("items")[0]["serial_no"])).alias("pos", "serial"),
        F.size(serial_tokens(F.col("items")[0]["serial_no"])).alias("n_serials"),
    )


def bind_installations(notes: DataFrame, serials: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Binding changes and refusals from submitted one-line notes with a heater serial.

    A note with exactly one serial on its line writes the heater serial, end
    customer and its own name onto that serial. A serial that already stores this
    note is bound again to the same values. Refused are notes with several serials,
    an unknown serial, or one that stores another note or a heater without a note;
    when several notes claim one free serial the earliest (creation, name) wins. Returns ``(changes, violations)``; ``changes`` has
    ``name`` (the serial) and the four binding fields.
    """
    cand = _single_serial_notes(notes, 1).where(is_set("heater_serial_no_cf") & (F.col("pos") == 0))
    current = serials.select(
        F.col("name").alias("serial"),
        F.lit(True).alias("known"),
        F.col("heater_serial_no_cf").alias("cur_heater"),
        F.col("installation__note_cf").alias("cur_note"),
    )
    j = cand.join(current, "serial", "left")
    own = F.coalesce(F.col("cur_note") == F.col("note"), F.lit(False))
    free = F.col("known") & (F.col("n_serials") == 1) & ~is_set("cur_note") & ~is_set("cur_heater")
    first = j.where(free).groupBy("serial").agg(F.min(F.struct("creation", "note"))["note"].alias("first_note"))
    j = j.join(first, "serial", "left").withColumn(
        "reason",
        F.when(F.col("n_serials") > 1, F.lit("several_serials"))
        .when(F.col("known").isNull(), F.lit("unknown_serial"))
        .when(~own & ~F.coalesce(F.col("first_note") == F.col("note"), F.lit(False)), F.lit("existing_value")),
    )
    changes = j.where(F.col("reason").isNull()).select(
        F.col("serial").alias("name"),
        "heater_serial_no_cf",
        "end_customer_cf",
        "end_customer_name_cf",
        F.col("note").alias("installation__note_cf"),
        F.col("creation").alias("changed_at"),
    )
    rejected = violations(
        j.where(F.col("reason").isNotNull()).select(
            F.col("note").alias("name"), "idx", F.col("reason").alias("rule"),
            F.when(F.col("reason") == "several_serials", "").otherwise(F.col("serial")).alias("detail"),
        ),
        NOTE,
    )
    return changes, rejected


def unbind_installations(notes: DataFrame) -> DataFrame:
    """Changes clearing the binding fields of the serials on cancelled one-line notes,
    whichever note had set them."""
    cancelled = _single_serial_notes(notes, 2)
    cleared = {f: F.lit(None).cast("string") for f in BINDING_FIELDS}
    latest = cancelled.groupBy(F.col("serial").alias("name")).agg(F.max("modified").alias("changed_at"))
    return latest.select("name", *[c.alias(f) for f, c in cleared.items()], "changed_at")


def expand_checklists(notes: DataFrame) -> DataFrame:
    """One row per checklist activity of each note, as stored."""
    return notes.select(F.col("name").alias("note"), F.inline("checklist")).select(
        "note", "idx", "checklist", "activity", "description", "is_checked"
    )


def checklist_gaps(notes: DataFrame, check_all: DataFrame | None = None) -> DataFrame:
    """Notes blocked by unchecked activities: count and lowest unchecked idx.

    Notes listed in ``check_all`` (a ``note`` column) are first fully ticked.
    """
    rows = expand_checklists(notes)
    if check_all is not None:
        ticked = check_all.select("note", F.lit(True).alias("_all"))
        rows = rows.join(ticked, "note", "left").withColumn(
            "is_checked", F.when(F.col("_all"), F.lit(True)).otherwise(F.col("is_checked"))
        )
    unchecked = rows.where(F.col("is_checked") == F.lit(False))
    return unchecked.groupBy("note").agg(
        F.count(F.lit(1)).alias("unchecked"), F.min("idx").cast("int").alias("first_idx")
    )


def delivery_serials(deliveries: DataFrame) -> DataFrame:
    """Serials listed on delivery items: delivery, idx, pos and serial, in order."""
    return deliveries.select(
        F.col("name").alias("delivery_note"),
        "customer",
        "docstatus",
        "installation_remarks_cf",
        F.inline("items"),
    ).select(
        "delivery_note", "customer", "docstatus", "installation_remarks_cf", "idx",
        F.posexplode(serial_tokens("serial_no")).alias("pos", "serial"),
    )


def _eligible_deliveries(deliveries: DataFrame, exempt: tuple[str, ...], docstatus: Column) -> DataFrame:
    d = deliveries.where(docstatus)
    if exempt:
        d = d.where(~F.col("customer").isin(list(exempt)))
    return d


def delivery_installation_details(
    deliveries: DataFrame, serials: DataFrame, notes: DataFrame, exempt: tuple[str, ...] = ()
) -> DataFrame:
    """Installation detail rows for deliveries that have none yet.

    For uncancelled deliveries of non-exempt customers without installation
    remarks: one row per listed serial that has an installation note, with the
    note's VIN, truck number, supervisor, date and remarks ('' when missing),
    numbered in item and serial order.
    """
    d = _eligible_deliveries(deliveries, exempt, F.col("docstatus") != 2).where(F.col("installation_remarks_cf").isNull())
    ds = delivery_serials(d)
    installed = serials.where(is_set("installation__note_cf")).select(
        F.col("name").alias("serial"), F.col("installation__note_cf").alias("note")
    )
    nn = notes.select(
        F.col("name").alias("note"), "truck_vin_cf", "truck_number_cf", "supervisor_name_cf", "inst_date", "remarks"
    )
    rows = ds.join(installed, "serial").join(nn, "note", "left")
    w = Window.partitionBy("delivery_note").orderBy("idx", "pos")
    return rows.select(
        "delivery_note",
        F.row_number().over(w).cast("int").alias("idx"),
        F.col("serial").alias("ac_serial_no"),
        F.coalesce("truck_vin_cf", F.lit("")).alias("truck_vin"),
        F.coalesce("truck_number_cf", F.lit("")).alias("truck_number"),
        F.coalesce("supervisor_name_cf", F.lit("")).alias("installed_by"),
        F.col("inst_date").alias("installation_date"),
        F.coalesce("remarks", F.lit("")).alias("remarks"),
    )


def delivery_installation_remarks(
    deliveries: DataFrame, serials: DataFrame, notes: DataFrame, parties: DataFrame, exempt: tuple[str, ...] = ()
) -> DataFrame:
    """``Installed at {supplier}, {city} {state}`` for submitted deliveries
    without remarks, from the first listed serial that has an installation note;
    missing parts are ''. Deliveries without such a serial are absent."""
    d = _eligible_deliveries(deliveries, exempt, F.col("docstatus") == 1).where(F.col("installation_remarks_cf").isNull())
    ds = delivery_serials(d)
    installed = serials.where(is_set("installation__note_cf")).select(
        F.col("name").alias("serial"), F.col("installation__note_cf").alias("note")
    )
    first = ds.join(installed, "serial").groupBy("delivery_note").agg(
        F.min_by("note", F.struct("idx", "pos")).alias("note")
    )
    nn = notes.select(F.col("name").alias("note"), F.col("installed_by_supplier_cf").alias("supplier"))
    pp = parties.select(F.col("name").alias("supplier"), "party_name", "city", "state")
    j = first.join(nn, "note", "left").join(pp, "supplier", "left")
    remark = F.format_string(
        "Installed at %s, %s %s",
        F.coalesce("party_name", F.lit("")),
        F.coalesce("city", F.lit("")),
        F.coalesce("state", F.lit("")),
    )
    return j.select("delivery_note", remark.alias("remark"))


def delivery_installation_audit(
    deliveries: DataFrame, serials: DataFrame, notes: DataFrame, exempt: tuple[str, ...] = ()
) -> DataFrame:
    """Delivered serials with no installation note (``not_installed``) or
    installed for another customer (``other_customer``). A report only: it never
    blocks a delivery."""
    d = _eligible_deliveries(deliveries, exempt, F.col("docstatus") == 1)
    ds = delivery_serials(d)
    sn = serials.select(F.col("name").alias("serial"), F.col("installation__note_cf").alias("note"))
    nn = notes.select(F.col("name").alias("note"), F.col("customer").alias("note_customer"))
    j = ds.join(sn, "serial", "left").join(nn, "note", "left")
    rule = F.when(~is_set("note"), F.lit("not_installed")).when(
        ~F.col("note_customer").eqNullSafe(F.col("customer")), F.lit("other_customer")
    )
    rows = j.select(
        F.col("delivery_note").alias("name"), "idx", rule.alias("rule"), F.col("serial").alias("detail")
    ).where(F.col("rule").isNotNull())
    return violations(rows, DELIVERY).distinct()


def order_vin_candidates(notes: DataFrame) -> DataFrame:
    """VINs offered for each installation line from its sales order.

    The export carries no sales-order lines, so an order's VINs are read from
    the notes raised against it: the VIN text of the order's other draft or
    submitted notes for the same item, split on newlines, empties dropped, in
    (note, position) order. One row per (note, idx, pos, vin).
    """
    lines = notes.where(is_set("sales_order_cf")).select(
        F.col("name").alias("note"), "sales_order_cf", "docstatus", "truck_vin_cf", F.inline("items")
    )
    offers = (
        lines.where(F.col("docstatus") < 2)
        .select(
            F.col("note").alias("source_note"),
            "sales_order_cf",
            "item_code",
            F.posexplode(F.filter(F.split(F.coalesce("truck_vin_cf", F.lit("")), "\n"), lambda v: v != "")).alias(
                "vin_pos", "vin"
            ),
        )
    )
    cand = lines.select("note", "idx", "sales_order_cf", "item_code").join(offers, ["sales_order_cf", "item_code"])
    cand = cand.where(F.col("source_note") != F.col("note"))
    w = Window.partitionBy("note", "idx").orderBy("source_note", "vin_pos")
    return cand.select("note", "idx", F.row_number().over(w).cast("int").alias("pos"), "vin")


def prune_invoice_installations(
    invoice_lines: DataFrame, details: DataFrame, invoices: DataFrame, exempt: tuple[str, ...] = ()
) -> DataFrame:
    """Installation details kept on invoices, renumbered from 1.

    A detail stays when its serial is on one of the invoice's lines that has a
    delivery note. When the invoice has such serials, the others are removed;
    when none of its details match, all are removed. Invoices of exempt
    customers keep all their details. ``details`` has ``invoice``,
    ``ac_serial_no`` and ``place``, any sortable value that orders them.
    """
    delivered = invoice_lines.where(is_set("delivery_note")).select(
        F.col("parent").alias("invoice"), F.explode(serial_tokens("serial_no")).alias("ac_serial_no")
    ).distinct()
    inv = invoices.select(F.col("name").alias("invoice"), "customer")
    d = details.join(inv, "invoice", "left")
    is_exempt = F.coalesce(F.col("customer").isin(list(exempt)), F.lit(False)) if exempt else F.lit(False)
    kept = d.where(~is_exempt).join(delivered, ["invoice", "ac_serial_no"], "left_semi")
    w = Window.partitionBy("invoice").orderBy("place")
    left = kept.unionByName(d.where(is_exempt))
    return left.select("invoice", "ac_serial_no", F.row_number().over(w).cast("int").alias("idx"))


def installation_lead_time(notes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days from delivery to installation per installing supplier and month.

    Every serial on a submitted installation note is matched, by an as-of join
    keyed by serial, to the latest submitted non-return delivery listing it on
    or before the installation date (ties: greater delivery name). Per
    (installing supplier, installation month start): installed serials, those
    with such a delivery, and the average and longest days between the two.
    """
    installed = notes.where(F.col("docstatus") == 1).select(
        F.col("installed_by_supplier_cf").alias("supplier"), F.col("inst_date").alias("_d"), F.inline("items")
    ).select("supplier", "_d", F.explode(serial_tokens("serial_no")).alias("serial"))
    delivered = (
        deliveries.where((F.col("docstatus") == 1) & ~F.coalesce(F.col("is_return"), F.lit(False)))
        .select(F.col("name").alias("delivery_note"), F.col("posting_date").alias("_d"), F.inline("items"))
        .select("delivery_note", "_d", F.explode(serial_tokens("serial_no")).alias("serial"))
    )
    matched = asof_last_value(
        installed, delivered, keys=["serial"], bucket="_d", time_order=["_d"], event_tiebreak=["delivery_note"],
        value="_d", out="delivered_on",
    )
    days = F.datediff(F.col("_d"), F.col("delivered_on"))
    g = matched.groupBy("supplier", F.trunc("_d", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("installed"),
        F.count("delivered_on").alias("with_delivery"),
        F.avg(days).alias("_avg"),
        F.max(days).alias("max_days"),
    )
    return g.select(
        "supplier", "month", "installed", "with_delivery",
        F.round("_avg", 2).cast("decimal(18,6)").alias("avg_days"), "max_days",
    )
