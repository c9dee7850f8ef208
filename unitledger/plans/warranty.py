"""Warranty of serialised units: status on a date, grants and revokes from
deliveries that carry a warranty plan, and replay of a serial's history.

A warranty plan is an item with a ``warranty`` struct (years of parts and
labour cover, heater hours). A delivery that holds exactly one plan line grants
that plan to the serials on its other lines; a return or a cancellation revokes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.columns import is_set
from unitledger.functions.serials import serial_tokens
from unitledger.operators.documents import violations

UNDER = "Under Warranty"
EXPIRED = "Warranty Expired"
DELIVERY = "Delivery Note"
WARRANTY_FIELDS = [
    "parts_warranty_expiry_date_cf",
    "labor_warranty_expiry_date_cf",
    "total_heater_hours_cf",
    "total_warranty_hours_cf",
]


def _date(value) -> Column:
    return F.lit(value).cast("date")


def status_on(expiry: Column, as_of) -> Column:
    """``Under Warranty`` when the expiry is on or after ``as_of``, ``Warranty
    Expired`` before, NULL without an expiry."""
    return F.when(expiry.isNull(), F.lit(None).cast("string")).when(expiry >= _date(as_of), F.lit(UNDER)).otherwise(
        F.lit(EXPIRED)
    )


def warranty_status(serials: DataFrame, as_of) -> DataFrame:
    """Parts and labour warranty status of every serial on ``as_of``."""
    return serials.select(
        F.col("name").alias("serial_no"),
        status_on(F.col("parts_warranty_expiry_date_cf"), as_of).alias("parts_warranty_status"),
        status_on(F.col("labor_warranty_expiry_date_cf"), as_of).alias("labor_warranty_status"),
    )


def _name_contains(text: str) -> Column:
    return F.lower(F.col("name")).contains(F.lit(text.lower()))


def serials_in_warranty(serials: DataFrame, as_of, text: str = "") -> DataFrame:
    """Delivered or inactive installed serials with at least one live warranty
    whose name contains ``text`` (ignoring case)."""
    live = (F.col("parts_warranty_expiry_date_cf") >= _date(as_of)) | (
        F.col("labor_warranty_expiry_date_cf") >= _date(as_of)
    )
    return serials.where(
        F.col("status").isin("Delivered", "Inactive")
        & F.col("installation__note_cf").isNotNull()
        & F.coalesce(live, F.lit(False))
        & _name_contains(text)
    ).select(F.col("name").alias("serial_no"), "item_code")


def serials_out_of_warranty(serials: DataFrame, as_of, text: str = "") -> DataFrame:
    """Installed serials of any status whose parts and labour warranties both
    ended before ``as_of`` (a missing expiry does not count as ended)."""
    ended = (F.col("parts_warranty_expiry_date_cf") < _date(as_of)) & (
        F.col("labor_warranty_expiry_date_cf") < _date(as_of)
    )
    return serials.where(
        F.col("installation__note_cf").isNotNull() & F.coalesce(ended, F.lit(False)) & _name_contains(text)
    ).select(F.col("name").alias("serial_no"), "item_code")


def warranty_plans(items: DataFrame) -> DataFrame:
    """Items that are warranty plans, with their terms."""
    return items.where(F.col("warranty").isNotNull()).select(
        F.col("item_code").alias("plan"),
        F.col("warranty.parts_warranty_years").alias("parts_years"),
        F.col("warranty.labor_warranty_years").alias("labor_years"),
        F.col("warranty.total_hours").alias("total_hours"),
        F.col("warranty.total_warranty_hours").alias("total_warranty_hours"),
    )


def warranty_events(deliveries: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Grant and revoke events from deliveries, and multi-plan violations.

    Lines holding a warranty plan are counted per delivery. With exactly one,
    every serial on the other lines gets a ``grant`` (a submitted delivery that
    is not a return) or a ``revoke`` (a submitted return, or a cancelled
    delivery). With several, a normal submission is a violation and nothing
    happens. Returns ``(events, violations)``.
    """
    plans = warranty_plans(items)
    d = deliveries.where(F.col("docstatus").isin(1, 2))
    lines = d.select(
        F.col("name").alias("delivery_note"), "docstatus", "is_return", "posting_date", "posting_time",
        "creation", "modified", F.inline("items"),
    )
    flagged = lines.join(plans.select(F.col("plan").alias("item_code"), F.lit(True).alias("is_plan")), "item_code", "left")
    per_note = flagged.groupBy("delivery_note").agg(
        F.count(F.when(F.col("is_plan"), 1)).alias("n_plans"),
        F.max(F.when(F.col("is_plan"), F.col("item_code"))).alias("plan"),
    )
    j = flagged.join(per_note, "delivery_note")
    kind = F.when((F.col("docstatus") == 1) & ~F.coalesce(F.col("is_return"), F.lit(False)), F.lit("grant")).otherwise(
        F.lit("revoke")
    )
    single = j.where((F.col("n_plans") == 1) & F.col("is_plan").isNull())
    events = single.select(
        "delivery_note", "posting_date", "posting_time", "creation", "modified", "plan",
        kind.alias("kind"), "idx", F.posexplode(serial_tokens("serial_no")).alias("pos", "serial_no"),
    ).withColumn("event_time", F.when(F.col("kind") == "grant", F.col("creation")).otherwise(F.col("modified")))
    events = events.join(plans, "plan", "left")
    multi = per_note.where(F.col("n_plans") > 1).join(
        d.where((F.col("docstatus") == 1) & ~F.coalesce(F.col("is_return"), F.lit(False))).select(
            F.col("name").alias("delivery_note")
        ),
        "delivery_note",
    )
    bad = violations(
        multi.select(
            F.col("delivery_note").alias("name"), F.lit(0).alias("idx"), F.lit("several_plans").alias("rule"),
            F.lit("").alias("detail"),
        ),
        DELIVERY,
    )
    return events, bad


def _years_later(date: Column, years: Column) -> Column:
    return F.add_months(date, years * 12)


def grant_warranties(serials: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Warranty fields written by granting deliveries, and refused deliveries.

    For each term above 0 the grant sets parts and labour expiry (posting date
    plus the years) and the two hour totals. A delivery is refused whole when one
    of its serials is unknown or stores another value in a field the grant would
    write (0 hours count as empty), so a warranty that it stored itself is no
    obstacle. Where accepted deliveries meet on a serial, the earliest fills each
    field. Returns ``(changes, violations)``; ``changes`` has ``name``, the
    four fields and ``changed_at``, the time of the latest grant.
    """
    terms = {
        "parts_warranty_expiry_date_cf": F.when(F.col("parts_years") > 0, _years_later(F.col("posting_date"), F.col("parts_years"))),
        "labor_warranty_expiry_date_cf": F.when(F.col("labor_years") > 0, _years_later(F.col("posting_date"), F.col("labor_years"))),
        "total_heater_hours_cf": F.when(F.col("total_hours") > 0, F.col("total_hours")),
        "total_warranty_hours_cf": F.when(F.col("total_warranty_hours") > 0, F.col("total_warranty_hours")),
    }
    stored = serials.select(F.col("name").alias("serial_no"), F.lit(True).alias("known"), *[F.col(f).alias(f"cur_{f}") for f in terms])
    j = events.where(F.col("kind") == "grant").withColumns(terms).join(stored, "serial_no", "left")
    differs = F.lit(False)
    for field in terms:
        current = F.col(f"cur_{field}") if field.endswith("date_cf") else F.nullif(F.col(f"cur_{field}"), F.lit(0))
        differs = differs | F.coalesce(F.col(field) != current, F.lit(False))
    j = j.withColumn("rule", F.when(F.col("known").isNull(), "unknown_serial").when(differs, "existing_value"))
    refused = j.where(F.col("rule").isNotNull())
    order = F.struct("posting_date", "posting_time", "creation", "delivery_note")
    accepted = j.join(refused.select("delivery_note").distinct(), "delivery_note", "left_anti")
    changes = accepted.groupBy(F.col("serial_no").alias("name")).agg(
        *[
            F.coalesce(F.min_by(f, F.when(F.col(f).isNotNull(), order)), F.first(f"cur_{f}")).alias(f)
            for f in terms
        ],
        F.max("event_time").alias("changed_at"),
    )
    rejected = refused.select(F.col("delivery_note").alias("name"), "idx", "rule", F.col("serial_no").alias("detail"))
    return changes, violations(rejected, DELIVERY).distinct()


def revoke_warranties(events: DataFrame) -> DataFrame:
    """Changes clearing the four warranty fields of every revoked serial."""
    r = events.where(F.col("kind") == "revoke").groupBy(F.col("serial_no").alias("name")).agg(F.max("event_time").alias("changed_at"))
    return r.select(
        "name",
        F.lit(None).cast("date").alias("parts_warranty_expiry_date_cf"),
        F.lit(None).cast("date").alias("labor_warranty_expiry_date_cf"),
        F.lit(None).cast("int").alias("total_heater_hours_cf"),
        F.lit(None).cast("int").alias("total_warranty_hours_cf"),
        "changed_at",
    )


def standing_grants(events: DataFrame) -> DataFrame:
    """Grants that no later revoke of their serial has cleared."""
    revoked = revoke_warranties(events).select(F.col("name").alias("serial_no"), F.col("changed_at").alias("_revoked"))
    grants = events.where(F.col("kind") == "grant").join(revoked, "serial_no", "left")
    return grants.where(F.col("_revoked").isNull() | (F.col("event_time") > F.col("_revoked"))).drop("_revoked")


def serial_events(notes: DataFrame, deliveries: DataFrame, items: DataFrame) -> DataFrame:
    """The bind, unbind, grant and revoke events of every serial, timestamped.

    A submitted one-line note with a heater serial binds at its creation; a
    cancelled one binds at creation and unbinds at its last change. Delivery
    events come from :func:`warranty_events`; a cancelled delivery also granted
    before it was cancelled.
    """
    one = notes.where(F.col("docstatus").isin(1, 2) & (F.size("items") == 1) & is_set("heater_serial_no_cf"))
    bind_rows = one.select(
        F.explode(serial_tokens(F.col("items")[0]["serial_no"])).alias("serial_no"),
        F.col("name").alias("voucher_no"), "docstatus", "creation", "modified", "heater_serial_no_cf",
        "end_customer_cf",
    )
    null_d, null_i = F.lit(None).cast("date"), F.lit(None).cast("int")
    binds = bind_rows.select(
        "serial_no", F.col("creation").alias("event_time"), F.lit("bind").alias("kind"), "voucher_no",
        F.col("heater_serial_no_cf").alias("heater"), F.col("end_customer_cf").alias("end_customer"),
        null_d.alias("posting_date"), null_i.alias("parts_years"), null_i.alias("labor_years"),
        null_i.alias("total_hours"), null_i.alias("total_warranty_hours"),
    )
    unbinds = bind_rows.where(F.col("docstatus") == 2).select(
        "serial_no", F.col("modified").alias("event_time"), F.lit("unbind").alias("kind"), "voucher_no",
        F.lit(None).cast("string").alias("heater"), F.lit(None).cast("string").alias("end_customer"),
        null_d.alias("posting_date"), null_i.alias("parts_years"), null_i.alias("labor_years"),
        null_i.alias("total_hours"), null_i.alias("total_warranty_hours"),
    )
    ev, _ = warranty_events(deliveries, items)
    dn = ev.select(
        "serial_no", "event_time", "kind", F.col("delivery_note").alias("voucher_no"),
        F.lit(None).cast("string").alias("heater"), F.lit(None).cast("string").alias("end_customer"),
        "posting_date", "parts_years", "labor_years", "total_hours", "total_warranty_hours",
    )
    cancelled_grants = (
        deliveries.where((F.col("docstatus") == 2) & ~F.coalesce(F.col("is_return"), F.lit(False)))
        .select(F.col("name").alias("voucher_no"), F.col("creation").alias("grant_time"))
    )
    regrants = dn.join(cancelled_grants, "voucher_no").withColumns(
        {"kind": F.lit("grant"), "event_time": F.col("grant_time")}
    ).drop("grant_time")
    return binds.unionByName(unbinds).unionByName(dn).unionByName(regrants).distinct()


# Replay order of a serial's events: time first, then every other field, so the
# order is total over distinct events.
EVENT_ORDER = [
    "event_time", "voucher_no", "kind", "heater", "end_customer", "posting_date",
    "parts_years", "labor_years", "total_hours", "total_warranty_hours",
]

# What a serial can hold and the bit that marks it as taken.
STATE_BITS = {"binding": 16, "parts_expiry": 1, "labor_expiry": 2, "heater_hours": 4, "warranty_hours": 8}
WARRANTY_BITS = 15
ALL_STATES = 32

# A serial with more events than this is replayed in stretches of an hour.
LONG_HISTORY = 1_000


def event_effects(event: Column) -> Column:
    """An event as the bits it needs free, fills and clears, and the values it writes, in replay order.

    ``event`` is a struct of :data:`EVENT_ORDER`. A bind needs the binding free. A grant needs every field
    of a positive term free, but writes an expiry only with a posting date.
    """
    kind = event["kind"]
    granted = {
        "parts_expiry": ("parts_years", F.add_months(event["posting_date"], event["parts_years"] * 12)),
        "labor_expiry": ("labor_years", F.add_months(event["posting_date"], event["labor_years"] * 12)),
        "heater_hours": ("total_hours", event["total_hours"]),
        "warranty_hours": ("total_warranty_hours", event["total_warranty_hours"]),
    }
    needs = fills = F.lit(0)
    values = {}
    for field, (term, value) in granted.items():
        positive = F.coalesce(event[term] > 0, F.lit(False)) & (kind == "grant")
        values[field] = F.when(positive, value)
        needs = needs + F.when(positive, STATE_BITS[field]).otherwise(0)
        fills = fills + F.when(values[field].isNotNull(), STATE_BITS[field]).otherwise(0)
    binding = F.struct(event["heater"].alias("heater"), event["end_customer"].alias("end_customer"), event["voucher_no"].alias("note"))
    bound = F.when(kind == "bind", STATE_BITS["binding"])
    return F.struct(
        F.coalesce(bound, needs).alias("needs"),
        F.coalesce(bound, fills).alias("fills"),
        F.when(kind == "unbind", STATE_BITS["binding"]).when(kind == "revoke", WARRANTY_BITS).otherwise(0).alias("clears"),
        F.when(kind == "bind", binding).alias("binding"),
        *[value.alias(field) for field, value in values.items()],
    )


def _untouched(taken: Column) -> Column:
    """The outcome of no events for a serial whose fields in ``taken`` are full."""
    types = {"binding": "struct<heater:string,end_customer:string,note:string>", "parts_expiry": "date", "labor_expiry": "date"}
    nothing = [F.lit(None).cast(types.get(field, "int")).alias(field) for field in STATE_BITS]
    return F.struct(taken.cast("int").alias("taken"), F.lit(0).alias("rejected"), *nothing)


def summarised(events: Column, starts: Column) -> Column:
    """What a stretch of events in order does to a serial, for each state in ``starts`` it may begin in.

    The summary has the bits that the stretch ``cleared`` and per starting state an outcome: the bits taken
    afterwards, the number of refused events and the values written that still stand.
    """
    empty = F.struct(F.lit(0).alias("cleared"), F.transform(starts, _untouched).alias("outcomes"))

    def apply(summary: Column, event: Column) -> Column:
        effects = event_effects(event)

        def after(outcome: Column) -> Column:
            refused = outcome["taken"].bitwiseAND(effects["needs"]) != 0
            taken = outcome["taken"].bitwiseAND(F.bitwise_not(effects["clears"])).bitwiseOR(effects["fills"])
            values = [
                F.when(effects["fills"].bitwiseAND(bit) != 0, effects[field])
                .when(effects["clears"].bitwiseAND(bit) == 0, outcome[field])
                .alias(field)
                for field, bit in STATE_BITS.items()
            ]
            changed = F.struct(taken.alias("taken"), outcome["rejected"].alias("rejected"), *values)
            kept = F.struct(
                outcome["taken"].alias("taken"), (outcome["rejected"] + 1).alias("rejected"), *[outcome[f].alias(f) for f in STATE_BITS]
            )
            return F.when(refused, kept).otherwise(changed)

        return F.struct(
            summary["cleared"].bitwiseOR(effects["clears"]).alias("cleared"), F.transform(summary["outcomes"], after).alias("outcomes")
        )

    return F.aggregate(events, empty, apply)


def followed_by(first: Column, second: Column) -> Column:
    """The summary of two stretches, one after the other; ``second`` has an outcome for every state."""

    def after(outcome: Column) -> Column:
        then = F.get(second["outcomes"], outcome["taken"])
        values = [
            F.coalesce(then[field], F.when(second["cleared"].bitwiseAND(bit) == 0, outcome[field])).alias(field)
            for field, bit in STATE_BITS.items()
        ]
        return F.struct(then["taken"].alias("taken"), (outcome["rejected"] + then["rejected"]).alias("rejected"), *values)

    return F.struct(
        first["cleared"].bitwiseOR(second["cleared"]).alias("cleared"), F.transform(first["outcomes"], after).alias("outcomes")
    )


def serial_state(outcome: Column, events: Column) -> list[Column]:
    """The columns of a serial's state after ``events`` events that led to ``outcome``."""
    return [
        outcome["binding"]["heater"].alias("heater_serial_no_cf"),
        outcome["binding"]["end_customer"].alias("end_customer_cf"),
        outcome["binding"]["note"].alias("installation__note_cf"),
        outcome["parts_expiry"].alias("parts_warranty_expiry_date_cf"),
        outcome["labor_expiry"].alias("labor_warranty_expiry_date_cf"),
        outcome["heater_hours"].alias("total_heater_hours_cf"),
        outcome["warranty_hours"].alias("total_warranty_hours_cf"),
        (events - outcome["rejected"]).cast("int").alias("applied"),
        outcome["rejected"].cast("int").alias("rejected"),
    ]


def serial_state_asof(events: DataFrame, as_of) -> DataFrame:
    """Replay each serial's events up to ``as_of`` in :data:`EVENT_ORDER`.

    Bind needs a serial with neither heater nor note; grant needs every field of
    a positive term to be empty (0 hours count as empty) and fills the fields it
    has values for; a refused event adds to ``rejected``, any other to
    ``applied``. Unbind and revoke always clear.

    Summaries of stretches can be joined in order, so a serial with a very long history
    is summarised hour by hour in many tasks and only the summaries meet. All other
    serials, empty before their first event, are one stretch with one starting state.
    """
    events = events.where(F.col("event_time") <= F.lit(as_of).cast("timestamp_ntz"))
    long = events.groupBy("serial_no").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LONG_HISTORY)
    hour = F.when(F.col("_n").isNotNull(), F.date_trunc("hour", "event_time").cast("timestamp_ntz"))
    starts = F.when(F.col("_hour").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(ALL_STATES - 1)))
    stretches = (
        events.join(long, "serial_no", "left")
        .groupBy("serial_no", hour.alias("_hour"))
        .agg(F.sort_array(F.collect_list(F.struct(*EVENT_ORDER))).alias("_events"))
        .select("serial_no", "_hour", F.size("_events").alias("_n"), summarised(F.col("_events"), starts).alias("_summary"))
    )
    new = F.struct(F.lit(0).alias("cleared"), F.array(_untouched(F.lit(0))).alias("outcomes"))
    whole = F.aggregate("_stretches", new, lambda done, stretch: followed_by(done, stretch["_summary"]))
    return (
        stretches.groupBy("serial_no")
        .agg(F.sum("_n").alias("_n"), F.sort_array(F.collect_list(F.struct("_hour", "_summary"))).alias("_stretches"))
        .select("serial_no", "_n", F.get(whole["outcomes"], F.lit(0)).alias("_outcome"))
        .select("serial_no", *serial_state(F.col("_outcome"), F.col("_n")))
    )
