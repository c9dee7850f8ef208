"""Worked examples of document rules, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests.helpers import day, dec, table, ts
from tests.test_examples import CFG, FILTERS, _invoice, _line, _profit_tables, _service_doc, _sle
from unitledger.operators.documents import assign_names
from unitledger.plans import installation as ins
from unitledger.plans import ledger as lg
from unitledger.plans import profit as gp
from unitledger.plans import service as sv
from unitledger.plans import stock as st
from unitledger.plans import trace as tr
from unitledger.plans import warranty as wt
from unitledger.sources.tables import load_tables


def test_numbers_longer_than_the_pattern_stay_whole(spark):
    docs = spark.createDataFrame([(n, dt.date(2024, 1, 1)) for n in range(12)], "id int, on date")
    names = [r["new_name"] for r in assign_names(docs, "DOC-.#", "on", ["id"]).orderBy("id").collect()]
    assert names == [f"DOC-{n}" for n in range(1, 13)]


def test_periods_of_a_year_that_starts_on_the_31st():
    starts = st.period_starts(dt.date(2023, 12, 31), 1, 4)
    assert starts == [dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]


def test_long_lines_keep_the_order_of_their_serials(spark):
    lines = table(spark, "sales_invoice_item", [
        _line(name, "INV-1", 1, 1, idx=idx, delivery_note="DN", serial_no="\n".join(serials))
        for name, idx, serials in [("L1", 1, [f"A{n}" for n in range(1001)]), ("L2", 2, ["B"])]
    ])
    places = [("INV-1", f"A{n}", (1, n)) for n in range(1001)] + [("INV-1", "B", (2, 0)), ("INV-1", "gone", (2, 1))]
    details = spark.createDataFrame(places, "invoice string, ac_serial_no string, place struct<idx:int,pos:int>")
    kept = ins.prune_invoice_installations(lines, details, table(spark, "sales_invoice", [_invoice("INV-1", "2024-01-01", "EC")]))
    order = {r["ac_serial_no"]: r["idx"] for r in kept.collect()}
    assert order == {f"A{n}": n + 1 for n in range(1001)} | {"B": 1002}


def test_an_order_without_delivered_cost_is_priced_by_valuation(spark):
    ledger = [_sle("E1", 10, 1000, "Purchase Receipt", "PR-1", "PR-1-1", "2024-01-01", rate=100)]
    lines = [_line("L1", "INV-1", 2, 300, sales_order="SO-1", so_detail="SO-1-1"), _line("L2", "INV-1", 1, 300, sales_order="SO-2", so_detail="SO-2-1")]
    t = _profit_tables(spark, [_invoice("INV-1", "2024-02-01", "EC", update_stock=False)], lines, ledger)
    t["deliveries"] = table(spark, "delivery_note", [{
        "name": "DN-1", "docstatus": 1, "is_return": False, "packed_items": [], "posting_date": day("2024-01-15"),
        "posting_time": "09:00:00.000000",
        "items": [{"name": "D1", "idx": 1, "item_code": "I1", "warehouse": "W1", "qty": dec(1), "stock_qty": dec(1),
                   "rate": dec(0), "incoming_rate": dec(70), "against_sales_order": "SO-2", "so_detail": "SO-2-1"}],
    }])
    margins = gp.gross_profit_lines(
        t["invoices"], t["lines"], t["items"], t["stock_ledger"], t["deliveries"], t["purchases"], FILTERS
    )
    found = {r["line"]: (r["cost_source"], r["buying_amount"]) for r in margins.collect()}
    assert found == {"L1": ("valuation", dec(200)), "L2": ("order_delivery", dec(70))}


def test_bindings_accept_what_they_stored_and_name_each_refusal(spark):
    def note(name, serial, heater="H", creation="2024-01-01T00:00:00"):
        return {"name": name, "docstatus": 1, "heater_serial_no_cf": heater, "creation": ts(creation), "end_customer_cf": "EC",
                "items": [{"idx": 1, "item_code": "I", "serial_no": serial}], "checklist": []}

    serials = table(spark, "serial_no", [
        {"name": "S1", "installation__note_cf": "N1", "heater_serial_no_cf": "H"}, {"name": "S2"},
        {"name": "S3", "installation__note_cf": "other"},
    ])
    notes = table(spark, "installation_note", [
        note("N1", "S1"), note("N2", "S2", creation="2024-01-03T00:00:00"), note("N3", "S2"), note("N4", "S3"),
        note("N5", "S2\nS3"), note("N6", "S9"), note("N7", ""), note("N8", "S2", heater=None),
    ])
    changes, refused = ins.bind_installations(notes, serials)
    assert {r["name"]: r["installation__note_cf"] for r in changes.collect()} == {"S1": "N1", "S2": "N3"}
    assert {(r["name"], r["rule"], r["detail"]) for r in refused.collect()} == {
        ("N2", "existing_value", "S2"), ("N4", "existing_value", "S3"), ("N5", "several_serials", ""), ("N6", "unknown_serial", "S9"),
    }


def test_a_refused_grant_does_not_stop_a_later_one(spark):
    def plan(code, parts, labour):
        years = {"parts_warranty_years": parts, "labor_warranty_years": labour, "total_hours": 0, "total_warranty_hours": 0}
        return {"item_code": code, "warranty": years, "bundle_items": [], "prices": []}

    def delivery(name, on, plan_code, serials):
        lines = [{"idx": 1, "item_code": plan_code}, {"idx": 2, "item_code": "I", "serial_no": serials}]
        return {"name": name, "docstatus": 1, "is_return": False, "posting_date": day(on), "posting_time": "09:00:00.000000",
                "creation": ts(f"{on}T09:00:00"), "items": lines, "packed_items": []}

    items = table(spark, "item", [plan("PARTS", 1, 0), plan("LABOUR", 0, 2)])
    deliveries = table(spark, "delivery_note", [
        delivery("D1", "2024-01-01", "PARTS", "S1,S9"), delivery("D2", "2024-01-02", "PARTS", "S1"),
        delivery("D3", "2024-01-03", "LABOUR", "S1"), delivery("D4", "2024-01-04", "PARTS", "S2"),
    ])
    serials = table(spark, "serial_no", [{"name": "S1"}, {"name": "S2", "parts_warranty_expiry_date_cf": day("2030-01-01")}])
    events, several = wt.warranty_events(deliveries, items)
    changes, refused = wt.grant_warranties(serials, events)
    (row,) = changes.collect()
    assert (row["name"], row["parts_warranty_expiry_date_cf"], row["labor_warranty_expiry_date_cf"]) == ("S1", day("2025-01-02"), day("2026-01-03"))
    assert {(r["name"], r["rule"], r["detail"]) for r in refused.collect()} == {("D1", "unknown_serial", "S9"), ("D4", "existing_value", "S2")}
    assert several.count() == 0


def test_no_vouchers_from_refused_records(spark):
    parties = table(spark, "party", [{"name": "SUP", "party_type": "Supplier", "per_hour_rate_cf": dec(80)}, {"name": "FREE", "party_type": "Supplier"}])
    items = table(spark, "item", [{"item_code": "P", "bundle_items": [], "prices": []}])
    done = {"completion_date_time": ts("2024-02-01T10:00:00")}
    jobs = {"job_lines": [{"idx": 1, "job_code": "J", "hours": dec(1)}], "part_lines": [{"idx": 1, "item": "P", "qty": dec(1)}]}
    covered = {"labor_warranty_status": "Under Warranty", "parts_warranty_status": "Under Warranty"}
    docs = table(spark, "service_doc", [
        _service_doc("SR-1", sv.SERVICE_RECORD, service_by_supplier="SUP", **covered, **jobs, **done),
        _service_doc("SR-2", sv.SERVICE_RECORD, service_by_supplier="FREE", **covered, **jobs, **done),
        _service_doc("SR-3", sv.SERVICE_RECORD, service_by_supplier="SUP", **covered, **jobs),
        _service_doc("PS-1", sv.PAID_SERVICE, end_customer="C", **jobs, **done),
        _service_doc("PS-2", sv.PAID_SERVICE, **jobs, **done),
        _service_doc("PS-3", sv.PAID_SERVICE, end_customer="C", **jobs),
    ])
    assert {r["source"] for r in sv.warranty_part_deliveries(docs, parties, CFG).collect()} == {"SR-1"}
    assert {r["source"] for r in sv.paid_service_deliveries(docs, parties, items, CFG).collect()} == {"PS-1"}
    assert {r["name"] for r in sv.billable_records(docs, parties).collect()} == {"SR-1"}


def test_serial_mentions_come_from_submitted_vouchers(spark):
    invoices = table(spark, "sales_invoice", [_invoice("INV-1", "2024-01-02", "EC")])
    lines = [_line("L1", "INV-1", 1, 1, serial_no="S1"), _line("L2", "INV-1", 1, 1, serial_no="S1"), _line("L3", "INV-1", 1, 1, serial_no="")]
    lines.append({**_line("L4", "INV-1", 1, 1, serial_no="S2"), "docstatus": 0})
    deliveries = table(spark, "delivery_note", [
        {"name": name, "docstatus": status, "posting_date": day("2024-01-03"), "items": [{"idx": 1, "serial_no": "S1,S3"}]}
        for name, status in [("DN-1", 1), ("DN-2", 2)]
    ])
    found = tr.serial_mentions(invoices, table(spark, "sales_invoice_item", lines), deliveries).collect()
    assert {tuple(r) for r in found} == {
        ("S1", "Sales Invoice", "INV-1", day("2024-01-02")), ("S1,S3", "Delivery Note", "DN-1", day("2024-01-03")),
    }
    assert len(found) == 2


def test_balances_by_unit_and_attribute_and_amounts_by_currency(spark):
    balances = spark.createDataFrame([("A", dec(10)), ("B", dec(4))], "item_code string, bal_qty decimal(18,6)")
    units = spark.createDataFrame([("A", "Box", dec(4)), ("B", "Drum", dec(2))], "item_code string, uom string, conversion_factor decimal(18,6)")
    boxes = {r["item_code"]: r["bal_qty_box"] for r in st.stock_in_uom(balances, units, "Box").collect()}
    assert boxes == {"A": dec("2.5"), "B": None}
    colours = spark.createDataFrame([("A", "Colour", "red")], "item_code string, attribute string, attribute_value string")
    assert {r["item_code"]: r["Colour"] for r in st.stock_variant_attributes(balances, colours, ["Colour"]).collect()} == {"A": "red", "B": None}
    rates = spark.createDataFrame(
        [("USD", "EUR", day("2024-01-01"), dec("0.8")), ("USD", "EUR", day("2024-03-01"), dec("0.9")), ("USD", "EUR", day("2025-01-01"), dec(2))],
        "from_currency string, to_currency string, date date, exchange_rate decimal(18,6)",
    )
    entries = table(spark, "gl_entry", [{"name": "G1", "debit": dec(100), "credit": dec(0), "posting_date": day("2021-01-01")}])
    (row,) = lg.present_in_currency(entries, rates, "EUR", day("2024-12-31"), "USD").collect()
    assert (row["debit_in_currency"], row["credit_in_currency"]) == (dec(90), dec(0))


def test_a_cancelled_note_clears_the_serial_it_was_written_for(spark):
    def note(name, docstatus, *serials):
        return {"name": name, "docstatus": docstatus, "creation": ts("2024-01-01T00:00:00"), "modified": ts("2024-02-01T00:00:00"),
                "items": [{"idx": n, "item_code": "I", "serial_no": s} for n, s in enumerate(serials, 1)], "checklist": []}

    notes = table(spark, "installation_note", [note("N1", 2, "S1"), note("N2", 1, "S2"), note("N3", 2, "S3", "S4"), note("N4", 2, "")])
    (row,) = ins.unbind_installations(notes).collect()
    assert row.asDict() == {"name": "S1", "changed_at": ts("2024-02-01T00:00:00"), **dict.fromkeys(ins.BINDING_FIELDS)}


def test_vins_come_from_other_live_notes_of_the_same_order_and_item(spark):
    def note(name, order, item, vins, docstatus=1):
        return {"name": name, "docstatus": docstatus, "sales_order_cf": order, "truck_vin_cf": vins,
                "items": [{"idx": 1, "item_code": item}], "checklist": []}

    notes = table(spark, "installation_note", [
        note("N1", "SO-1", "A", None), note("N2", "SO-1", "A", "V1\n\nV2"), note("N3", "SO-1", "B", "V3"),
        note("N4", "SO-1", "A", "V4", docstatus=2), note("N5", "SO-2", "A", "V5"), note("N6", None, "A", "V6"),
    ])
    found = [tuple(r) for r in ins.order_vin_candidates(notes).orderBy("note", "pos").collect()]
    assert found == [("N1", 1, 1, "V1"), ("N1", 1, 2, "V2"), ("N4", 1, 1, "V1"), ("N4", 1, 2, "V2")]


def test_returned_and_cancelled_deliveries_revoke_their_warranty(spark):
    def delivery(name, docstatus, is_return, serials):
        lines = [{"idx": 1, "item_code": "PLAN"}, {"idx": 2, "item_code": "I", "serial_no": serials}]
        return {"name": name, "docstatus": docstatus, "is_return": is_return, "items": lines, "packed_items": [],
                "posting_date": day("2024-01-01"), "posting_time": "09:00:00.000000",
                "creation": ts("2024-01-01T09:00:00"), "modified": ts(f"2024-0{docstatus + 1}-05T09:00:00")}

    years = {"parts_warranty_years": 1, "labor_warranty_years": 1, "total_hours": 0, "total_warranty_hours": 0}
    items = table(spark, "item", [{"item_code": "PLAN", "warranty": years, "bundle_items": [], "prices": []}])
    deliveries = table(spark, "delivery_note", [
        delivery("D1", 1, True, "S1,S2"), delivery("D2", 2, False, "S2"), delivery("D3", 1, False, "S3"), delivery("D4", 0, True, "S4"),
    ])
    events, _ = wt.warranty_events(deliveries, items)
    found = {r["name"]: r["changed_at"] for r in wt.revoke_warranties(events).collect()}
    assert found == {"S1": ts("2024-02-05T09:00:00"), "S2": ts("2024-03-05T09:00:00")}


def test_tables_are_read_with_chosen_columns_and_rows(spark, tmp_path):
    serials = table(spark, "serial_no", [{"name": "S1", "docstatus": 1}, {"name": "S2", "docstatus": 0}, {"name": "S3"}])
    serials.write.parquet(f"{tmp_path}/serial_no.parquet")
    every = load_tables(spark, str(tmp_path), ["serial_no"])["serial_no"]
    assert every.count() == 3 and every.columns == serials.columns
    some = load_tables(spark, str(tmp_path), ["serial_no"], {"serial_no": {"docstatus": 1}}, {"serial_no": ["name"]})["serial_no"]
    assert [tuple(r) for r in some.collect()] == [("S1",)]


def test_invoice_tree_nets_returns_and_costs_bundle_components(spark):
    ledger = [_sle("E1", 10, 1000, "Purchase Receipt", "PR-1", "PR-1-1", "2024-01-01", rate=100)]
    invoices = [
        _invoice("INV-1", "2024-02-01", "EC", update_stock=False, base_net_total=dec(1400)),
        _invoice("INV-2", "2024-02-10", "EC", update_stock=False, is_return=True, return_against="INV-1", base_net_total=dec(-200)),
    ]
    lines = [
        _line("L1", "INV-1", 4, 800), _line("L2", "INV-1", 3, 600, item="KIT", idx=2),
        _line("R1", "INV-2", -1, -200),
    ]
    t = _profit_tables(spark, invoices, lines, ledger)
    stored = {"item_group": "G", "disabled": False, "safety_stock": dec(0), "prices": []}
    t["items"] = table(spark, "item", [
        {"item_code": "I1", "item_name": "I1", "is_stock_item": True, "bundle_items": [], **stored},
        {"item_code": "KIT", "item_name": "KIT", "is_stock_item": False, "bundle_items": [{"idx": 1, "item_code": "I1", "qty": dec(2)}], **stored},
    ])
    margins = gp.gross_profit_lines(t["invoices"], t["lines"], t["items"], t["stock_ledger"], t["deliveries"], t["purchases"], FILTERS)
    lookups = gp.cost_lookups(t["stock_ledger"], t["deliveries"], t["purchases"], t["invoices"], t["items"], FILTERS.company, FILTERS.to_date)
    tree = gp.profit_invoice_tree(margins, t["invoices"], t["lines"], t["items"], t["deliveries"], lookups)
    found = [(r["invoice"], r["indent"], r["line"], r["qty"], r["base_amount"], r["buying_amount"]) for r in tree.collect()]
    assert [row for row in found if row[0] == "INV-1"] == [
        ("INV-1", 0, None, None, dec(1400), dec(400)),
        ("INV-1", 1, "L1", dec(3), dec(600), dec(300)),  # one of four returned for 200
        ("INV-1", 1, "L2", dec(3), dec(600), dec(0)),
        ("INV-1", 2, "L2#1", dec(6), dec(0), dec(600)),  # two in each of three kits
    ]
