"""Streaming jobs agree with their batch counterparts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import rows_of
from unitledger.jobs import streams
from unitledger.jobs.export import tables
from unitledger.plans import campaign as cp
from unitledger.plans import warranty as wt
from unitledger.streaming import jobs as st


def test_serial_state_stream_equals_batch_replay(spark, data_dir):
    source = str(data_dir / "sf0.001")
    t = tables(spark, source)
    streamed = streams.stream_serial_state(spark, source)
    events = wt.serial_events(t.installation_note, t.delivery_note, t.item)
    batch = wt.serial_state_asof(events, dt.datetime(2100, 1, 1))
    assert rows_of(streamed) == rows_of(batch.select(streamed.columns))


def test_late_and_repeated_events_over_several_runs_equal_the_batch_replay(spark, data_dir, tmp_path):
    t = tables(spark, str(data_dir / "odd"))
    events = wt.serial_events(t.installation_note, t.delivery_note, t.item).orderBy(F.desc("event_time"), "serial_no", "voucher_no")
    rows = events.collect()
    third = len(rows) // 3 + 1
    parts = [rows[:third], rows[third : 2 * third], rows[2 * third :] + rows[:5]]
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/events/*")
    for number, part in enumerate(parts):
        spark.createDataFrame(part, events.schema).coalesce(1).write.parquet(f"{tmp_path}/events/{number}")
        if number != 1:
            state = st.follow_serial_events(stream, f"{tmp_path}/run")
    want = wt.serial_state_asof(spark.createDataFrame(rows, events.schema), dt.datetime(2100, 1, 1))
    assert rows_of(state) == rows_of(want.select(state.columns))


def test_form_settlement_stream_equals_batch(spark, data_dir):
    source = str(data_dir / "sf0.01")
    t = tables(spark, source)
    streamed = {r["form"]: r["settled"] for r in streams.stream_form_settlement(spark, source).collect()}
    batch = {r["name"]: r["settled"] for r in cp.form_settlement(t.service_doc, t.purchase_invoice, t.stock_entry).collect()}
    # Forms whose vouchers don't exist never see one arrive.
    assert {f for f, settled in batch.items() if settled} == {f for f, settled in streamed.items() if settled} != set()
    assert set(streamed) <= set(batch)


def test_a_form_is_settled_whichever_voucher_comes_first(spark, tmp_path):
    forms = [("F-1", "PI-1", "SE-1"), ("F-2", "PI-2", "SE-2"), ("F-3", "PI-3", None), ("F-4", None, "SE-4")]
    forms = spark.createDataFrame(forms, "name string, purchase_invoice string, material_issue string")
    arrivals = [
        {"invoices": [("PI-1", 1), ("PI-2", 0), ("PI-3", 1)], "entries": [("SE-2", 1), ("SE-4", 0)]},
        {"invoices": [("PI-2", 1), ("PI-1", 1)], "entries": [("SE-4", 0)]},
        {"invoices": [("PI-9", 1)], "entries": [("SE-1", 1)]},
    ]
    settled = []
    for number, batch in enumerate(arrivals):
        for kind, rows in batch.items():
            spark.createDataFrame(rows, "name string, docstatus int").coalesce(1).write.parquet(f"{tmp_path}/{kind}/{number}")
        feeds = (spark.readStream.schema("name string, docstatus int").parquet(f"{tmp_path}/{kind}/*") for kind in batch)
        query = st.form_settlement_stream(*feeds, forms)
        st.run_available(query, f"{tmp_path}/run", "update", st.versioned_sink(f"{tmp_path}/out"))
        latest = st.latest_per_key(st.read_batches(spark, f"{tmp_path}/out", query.schema), ["form"])
        settled.append({r["form"] for r in latest.collect() if r["settled"]})
    assert settled == [{"F-3"}, {"F-2", "F-3"}, {"F-1", "F-2", "F-3"}]


def test_service_document_stream_makes_each_voucher_once(spark, data_dir):
    source = str(data_dir / "sf0.001")
    t = tables(spark, source)
    drafts = rows_of(streams.stream_service_documents(spark, source))
    assert drafts == rows_of(streams._draft_vouchers(t.service_doc, t)) and len(drafts) > 0


def test_a_later_run_makes_no_voucher_again(spark, data_dir, tmp_path):
    first = streams.stream_service_documents(spark, str(data_dir / "sf0.001"), f"{tmp_path}/run")
    made = first.count()
    again = streams.stream_service_documents(spark, str(data_dir / "sf0.001"), f"{tmp_path}/run")
    assert again.count() == made > 0
