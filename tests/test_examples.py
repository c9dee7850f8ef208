"""Worked examples on small tables built here, one per rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import dec, table, ts
from unitledger.config import Settings
from unitledger.plans import campaign as cp
from unitledger.plans import installation as ins
from unitledger.plans import ledger as lg
from unitledger.plans import profit as gp
from unitledger.plans import service as sv
from unitledger.plans import stock as st
from unitledger.plans import trace as tr
from unitledger.plans import warranty as wt

COMPANY = "Test Co"
CFG = Settings(company=COMPANY, parts_claim_item="CLAIM", exempt_customers=("EXEMPT",))
FILTERS = gp.ProfitFilters(company=COMPANY, from_date="2024-01-01", to_date="2024-12-31")


def _sle(name, qty, value, voucher_type, voucher_no, detail, day, time="10:00:00.000000", cancelled=False,
         item="I1", warehouse="W1", rate=None):
    return {
        "name": name, "company": COMPANY, "item_code": item, "warehouse": warehouse,
        "posting_date": dt.date.fromisoformat(day), "posting_time": time, "voucher_type": voucher_type,
        "voucher_no": voucher_no, "voucher_detail_no": detail, "actual_qty": dec(qty), "stock_value": dec(value),
        "valuation_rate": dec(rate if rate is not None else 0), "stock_value_difference": dec(0),
        "is_cancelled": cancelled, "docstatus": 1, "creation": ts(f"{day}T{time[:8]}"),
    }


def _invoice(name, day, end_customer, update_stock=True, **extra):
    return {
        "name": name, "company": COMPANY, "posting_date": dt.date.fromisoformat(day), "posting_time": "12:00:00.000000",
        "customer": "C1", "customer_group": "Fleet", "territory": "North", "end_customer_cf": end_customer,
        "end_customer_name_cf": f"{end_customer} name" if end_customer else None, "update_stock": update_stock,
        "is_return": False, "is_opening": "No", "base_net_total": dec(0), "sales_team": [], "packed_items": [],
        "docstatus": 1, "creation": ts(f"{day}T12:00:00"), **extra,
    }


def _line(name, parent, qty, amount, item="I1", warehouse="W1", idx=1, **extra):
    return {
        "name": name, "parent": parent, "idx": idx, "item_code": item, "item_name": item, "item_group": "G",
        "brand": "B", "warehouse": warehouse, "stock_qty": dec(qty), "base_net_rate": dec(0),
        "base_net_amount": dec(amount), "income_account": "Sales", "docstatus": 1, **extra,
    }


def _profit_tables(spark, invoices, lines, ledger):
    items = table(spark, "item", [{"item_code": "I1", "item_name": "I1", "item_group": "G", "is_stock_item": True,
                                   "disabled": False, "safety_stock": dec(0), "bundle_items": [], "prices": []}])
    return dict(
        invoices=table(spark, "sales_invoice", invoices),
        lines=table(spark, "sales_invoice_item", lines),
        items=items,
        stock_ledger=table(spark, "stock_ledger_entry", ledger),
        deliveries=table(spark, "delivery_note", []),
        purchases=table(spark, "purchase_invoice", []),
    )


def test_ledger_cost_margin_and_end_customer_totals(spark):
    ledger = [
        _sle("E1", 10, 1000, "Purchase Receipt", "PR-1", "PR-1-1", "2024-01-01"),
        _sle("E2", -2, 800, "Sales Invoice", "INV-1", "L1", "2024-01-02"),
        _sle("E3", 2, 1100, "Purchase Receipt", "PR-2", "PR-2-1", "2024-01-03"),
        _sle("E4", -3, 770, "Sales Invoice", "INV-2", "L2", "2024-01-04"),
    ]
    invoices = [_invoice("INV-1", "2024-01-02", "EC"), _invoice("INV-2", "2024-01-04", "EC"),
                _invoice("INV-3", "2024-01-05", None)]
    lines = [_line("L1", "INV-1", 2, 300), _line("L2", "INV-2", 3, 400), _line("L3", "INV-3", 1, 50)]
    t = _profit_tables(spark, invoices, lines, ledger)
    margins = gp.gross_profit_lines(t["invoices"], t["lines"], t["items"], t["stock_ledger"], t["deliveries"],
                                    t["purchases"], FILTERS)
    by_line = {r["line"]: r for r in margins.collect()}
    assert by_line["L1"]["buying_amount"] == dec("200") and by_line["L2"]["buying_amount"] == dec("330")
    assert by_line["L1"]["gross_profit"] == dec("100") and by_line["L2"]["gross_profit"] == dec("70")
    assert by_line["L1"]["gross_profit_percent"] == dec("33.333")
    assert by_line["L2"]["gross_profit_percent"] == dec("17.5")
    assert by_line["L1"]["cost_source"] == "ledger_line"
    (row,) = gp.profit_by_end_customer(margins).collect()
    assert row["end_customer"] == "EC" and row["end_customer_name"] == "EC name"
    assert (row["qty"], row["base_amount"], row["buying_amount"]) == (dec(5), dec(700), dec(530))
    assert row["gross_profit"] == dec(170) and row["gross_profit_percent"] == dec("24.286")
    assert (row["selling_rate"], row["buying_rate"]) == (dec(140), dec(106))


def test_stock_line_without_its_ledger_entry_costs_nothing(spark):
    ledger = [_sle("E1", 10, 1000, "Purchase Receipt", "PR-1", "PR-1-1", "2024-01-01", rate=100)]
    t = _profit_tables(spark, [_invoice("INV-1", "2024-01-02", "EC")], [_line("L1", "INV-1", 2, 300)], ledger)
    margins = gp.gross_profit_lines(t["invoices"], t["lines"], t["items"], t["stock_ledger"], t["deliveries"],
                                    t["purchases"], FILTERS)
    (row,) = margins.collect()
    assert row["buying_amount"] == dec(0) and row["cost_source"] == "ledger_line"


def test_valuation_fallback_uses_rate_at_posting_time(spark):
    # No update_stock, no delivery, no order: the valuation rate at posting time.
    ledger = [
        _sle("E1", 10, 1000, "Purchase Receipt", "PR-1", "PR-1-1", "2024-01-01", rate=100),
        _sle("E2", 10, 2400, "Purchase Receipt", "PR-2", "PR-2-1", "2024-03-01", rate=120),
    ]
    invoices = [_invoice("INV-1", "2024-02-01", "EC", update_stock=False),
                _invoice("INV-2", "2024-03-01", "EC", update_stock=False)]
    lines = [_line("L1", "INV-1", 2, 300), _line("L2", "INV-2", 1, 300)]
    t = _profit_tables(spark, invoices, lines, ledger)
    margins = gp.gross_profit_lines(t["invoices"], t["lines"], t["items"], t["stock_ledger"], t["deliveries"],
                                    t["purchases"], FILTERS)
    got = {r["line"]: (r["buying_amount"], r["cost_source"]) for r in margins.collect()}
    assert got == {"L1": (dec(200), "valuation"), "L2": (dec(120), "valuation")}


def test_item_shortage_orders_by_ratio(spark):
    items = table(spark, "item", [
        {"item_code": c, "item_name": c, "item_group": "G", "safety_stock": dec(s), "disabled": False,
         "is_stock_item": True, "bundle_items": [], "prices": []}
        for c, s in [("A", 10), ("B", 10), ("C", 10), ("D", 0)]
    ])
    bins = spark.createDataFrame(
        [("A", "W", dec(4)), ("B", "W", dec(10)), ("C", "W", dec(26)), ("D", "W", dec(7))],
        "item_code string, warehouse string, actual_qty decimal(18,6)",
    )
    got = [(r["item_code"], r["buffer"], r["ratio"]) for r in st.item_shortage(items, bins).collect()]
    assert got == [("A", dec(-6), dec("0.4")), ("B", dec(0), dec(1))]


def test_quarterly_balances_carry_idle_periods(spark):
    def entry(name, day, qty, value):
        return {"name": name, "company": COMPANY, "item_code": "I", "warehouse": "W",
                "posting_date": dt.date.fromisoformat(day), "posting_time": "10:00:00.000000",
                "actual_qty": dec(qty), "stock_value_difference": dec(value), "is_cancelled": False}
    ledger = table(spark, "stock_ledger_entry", [entry("E0", "2023-06-01", 10, 100),
                                                 entry("E1", "2024-02-10", 5, 60),
                                                 entry("E2", "2024-08-10", -3, -32)])
    rows = st.stock_balance_by_period(ledger, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).orderBy("period_start")
    got = [(r["bal_qty"], r["bal_val"]) for r in rows.collect()]
    assert got == [(dec(15), dec(160)), (dec(15), dec(160)), (dec(12), dec(128)), (dec(12), dec(128))]


def test_fifo_ageing(spark):
    as_of = dt.date(2024, 6, 30)

    def entry(name, days_ago, qty):
        day = as_of - dt.timedelta(days=days_ago)
        return {"name": name, "item_code": "I", "warehouse": "W", "posting_date": day,
                "posting_time": "10:00:00.000000", "actual_qty": dec(qty), "is_cancelled": False}
    ledger = table(spark, "stock_ledger_entry", [entry("E1", 30, 10), entry("E2", 10, 5), entry("E3", 5, -5)])
    (row,) = st.stock_ageing(ledger, as_of).collect()
    assert (row["remaining_qty"], row["average_age"], row["oldest_age"], row["newest_age"]) == (dec(10), 20.0, 30, 10)


def test_focused_statement_and_net(spark):
    balances = spark.createDataFrame(
        [("Sales", "Income", dt.date(2024, 1, 1), dec(900)), ("Service", "Income", dt.date(2024, 1, 1), dec(100)),
         ("Goods", "Expense", dt.date(2024, 1, 1), dec(600)), ("Rent", "Expense", dt.date(2024, 1, 1), dec(150))],
        "account string, root_type string, period_start date, amount decimal(18,6)",
    )
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 31)
    parents = {"In": None, "Sales": "In", "Service": "In", "Out": None, "Direct": "Out", "Goods": "Direct", "Rent": "Out"}
    tree = table(spark, "tree_node", [
        {"tree": "Account", "name": n, "parent_node": p, "root_type": "Income" if "In" in (n, p) else "Expense"}
        for n, p in parents.items()
    ])

    def net(*chosen):
        return {r["series"]: r["amount"] for r in lg.revenue_vs_cogs(balances, tree, start, end, *chosen).collect()}["Net"]

    assert (net(), net("Sales", "Goods"), net("In", "Direct")) == (dec(250), dec(300), dec(400))
    wide = lg.statement_wide(lg.account_rollup(balances, tree, start, end), start, end)
    assert {r["account"]: (r["indent"], r["2024_01"], r["total"]) for r in wide.where("parent_node is null or account = 'Direct'").collect()} == {
        "In": (0, dec(1000), dec(1000)), "Out": (0, dec(750), dec(750)), "Direct": (1, dec(600), dec(600)),
    }


def test_a_trace_has_a_row_per_voucher(spark):
    serials = table(spark, "serial_no", [{"name": "SN1", "item_code": "I", "installation__note_cf": "N"}, {"name": "SN2", "item_code": "I"}])
    day = dt.date(2024, 1, 1)
    mentions = spark.createDataFrame([("sn1", "Delivery Note", "DN-1", day), ("SN1\nX", "Sales Invoice", "INV-1", day)],
                                     "search_sn string, voucher_type string, voucher_no string, posting_date date")
    rows = tr.serial_trace(serials, tr.match_serials(serials, mentions), mentions).orderBy("voucher_no").collect()
    assert [(r["serial_no"], r["installation_note"], r["voucher_no"], r["posting_date"]) for r in rows] == [
        ("SN1", "N", "DN-1", day), ("SN1", "N", "INV-1", day)]


def test_contains_and_token_matching(spark):
    serials = table(spark, "serial_no", [{"name": n, "item_code": "I"} for n in ["SN1", "SN10", "SN2"]])
    mentions = spark.createDataFrame([("SN10", "Delivery Note", "DN-1", dt.date(2024, 1, 1))],
                                     "search_sn string, voucher_type string, voucher_no string, posting_date date")
    contains = {r["serial_no"] for r in tr.match_serials(serials, mentions, "contains").collect()}
    token = {r["serial_no"] for r in tr.match_serials(serials, mentions, "token").collect()}
    assert contains == {"SN1", "SN10"} and token == {"SN10"}


def test_heater_note_fails_only_with_a_line_after_the_serial(spark):
    def note(name, lines):
        return {"name": name, "customer": "C", "docstatus": 0, "supervisor_name_cf": "Sam",
                "heater_serial_no_cf": "H-1", "items": lines, "checklist": []}
    notes = table(spark, "installation_note", [
        note("N1", [{"idx": 1, "item_code": "I", "serial_no": "S1"}, {"idx": 2, "item_code": "I", "serial_no": None}]),
        note("N2", [{"idx": 1, "item_code": "I", "serial_no": None}, {"idx": 2, "item_code": "I", "serial_no": "S2"}]),
    ])
    serials = table(spark, "serial_no", [{"name": "S1", "item_code": "I"}, {"name": "S2", "item_code": "I"}])
    rows = ins.installation_violations(notes, serials).collect()
    assert [(r["name"], r["idx"], r["rule"]) for r in rows] == [("N1", 2, "line_after_serial")]


def test_in_and_out_of_warranty_are_disjoint_and_null_fails(spark):
    as_of, past = dt.date(2024, 6, 30), dt.date(2023, 1, 1)
    serials = table(spark, "serial_no", [
        {"name": "A", "item_code": "I", "status": "Delivered", "installation__note_cf": "N",
         "parts_warranty_expiry_date_cf": as_of, "labor_warranty_expiry_date_cf": past},
        {"name": "B", "item_code": "I", "status": "Delivered", "installation__note_cf": "N",
         "parts_warranty_expiry_date_cf": past, "labor_warranty_expiry_date_cf": past},
        {"name": "C", "item_code": "I", "status": "Delivered", "installation__note_cf": "N",
         "parts_warranty_expiry_date_cf": past, "labor_warranty_expiry_date_cf": None},
    ])
    inside = {r["serial_no"] for r in wt.serials_in_warranty(serials, as_of).collect()}
    outside = {r["serial_no"] for r in wt.serials_out_of_warranty(serials, as_of).collect()}
    assert inside == {"A"} and outside == {"B"}


def _service_doc(name, doctype, **fields):
    return {"name": name, "doctype": doctype, "docstatus": 1, "job_lines": [], "part_lines": [], "members": [],
            "creation": ts("2024-01-01T00:00:00"), **fields}


def test_labour_totals_and_claim_invoice(spark):
    parties = table(spark, "party", [{"name": "SUP", "party_type": "Supplier", "party_name": "Sup",
                                      "per_hour_rate_cf": dec(80)}])
    items = table(spark, "item", [
        {"item_code": code, "item_name": code, "item_group": "G", "disabled": False, "is_stock_item": True,
         "safety_stock": dec(0), "bundle_items": [],
         "prices": [{"price_list": "Parts Buy Back", "price_list_rate": dec(price), "modified": ts("2024-01-01T00:00:00")}]}
        for code, price in [("P1", 30), ("P2", 15)]
    ])
    jobs = [{"idx": 1, "job_code": "J1", "hours": dec("1.5")}, {"idx": 2, "job_code": "J2", "hours": dec(2)}]
    parts = [{"idx": 1, "item": "P1", "qty": dec(2)}, {"idx": 2, "item": "P2", "qty": dec(1)}]
    docs = table(spark, "service_doc", [
        _service_doc("SR-1", sv.SERVICE_RECORD, service_by_supplier="SUP", job_lines=jobs, part_lines=parts,
                     parts_warranty_status="Under Warranty", labor_warranty_status="Under Warranty",
                     completion_date_time=ts("2024-02-01T10:00:00"), received_date=ts("2024-01-20T09:00:00")),
        _service_doc("SR-2", sv.SERVICE_RECORD, service_by_supplier="SUP", job_lines=jobs, part_lines=parts,
                     parts_warranty_status="Warranty Expired", labor_warranty_status="Warranty Expired",
                     completion_date_time=ts("2024-02-01T10:00:00")),
    ])
    (tot, _) = sorted(sv.labour_totals(docs, parties).collect(), key=lambda r: r["name"])
    assert (tot["total_hours"], tot["total_cost"]) == (dec("3.5"), dec(280))
    lines = sv.claim_invoices(docs, parties, items, CFG).orderBy("idx").collect()
    assert [r["source"] for r in lines] == ["SR-1"] * 3
    assert [r["amount"] for r in lines] == [dec(75), dec(120), dec(160)]


def test_paid_service_rates(spark):
    def item(code, prices):
        return {"item_code": code, "item_name": code, "item_group": "G", "disabled": False, "is_stock_item": False,
                "safety_stock": dec(0), "bundle_items": [],
                "prices": [{"price_list": pl, "price_list_rate": dec(p), "modified": ts("2024-01-01T00:00:00")}
                           for pl, p in prices]}
    items = table(spark, "item", [item("J1", [("Cust", 90), ("Standard Selling", 100)]),
                                  item("J2", [("Standard Selling", 100)]),
                                  item("J3", [("Cust", 0), ("Standard Selling", 100)])])
    parties = table(spark, "party", [{"name": "EC", "party_type": "Customer", "party_name": "EC",
                                      "default_price_list": "Cust"}])
    jobs = [{"idx": i, "job_code": f"J{i}", "hours": dec(2)} for i in (1, 2, 3)]
    docs = table(spark, "service_doc", [_service_doc("PS-1", sv.PAID_SERVICE, end_customer="EC", job_lines=jobs)])
    (row,) = sv.paid_service_totals(docs, parties, items, CFG).collect()
    assert (row["total_hours"], row["total_cost"]) == (dec(6), dec(380))


def test_form_finished_but_not_settled_on_a_draft_issue(spark):
    docs = table(spark, "service_doc", [_service_doc("F-1", sv.CAMPAIGN_FORM, purchase_invoice="PI-1",
                                                     material_issue="SE-1", status="Finished")])
    purchases = table(spark, "purchase_invoice", [{"name": "PI-1", "docstatus": 1, "supplier": "S", "items": []}])
    issues = spark.createDataFrame([("SE-1", 0)], "name string, docstatus int")
    assert cp.form_status(docs).collect()[0]["status"] == "Finished"
    assert cp.form_settlement(docs, purchases, issues).collect()[0]["settled"] is False


def test_campaign_forms_are_not_made_twice(spark):
    members = [{"idx": 1, "serial_no": "S1"}, {"idx": 2, "serial_no": "S2"},
               {"idx": 3, "serial_no": "S3", "dc_campaign_completion_form": "CMP-S3"}]
    campaign = _service_doc("CMP", sv.CAMPAIGN, members=members,
                            part_lines=[{"idx": 1, "item": "P1", "qty": dec(1)}, {"idx": 2, "item": "P2", "qty": dec(2)}],
                            job_lines=[{"idx": 1, "job_code": "J1", "hours": dec(1)}])
    serials = table(spark, "serial_no", [{"name": s, "item_code": "I"} for s in ["S1", "S2", "S3"]])
    notes = table(spark, "installation_note", [])
    parties = table(spark, "party", [])
    docs = table(spark, "service_doc", [campaign])
    forms = cp.create_campaign_forms(docs, serials, notes, parties, dt.date(2024, 6, 30))
    made = forms.collect()
    assert sorted(r["name"] for r in made) == ["CMP-S1", "CMP-S2"]
    assert sum(len(r["part_lines"]) for r in made) == 4 and sum(len(r["job_lines"]) for r in made) == 2
    again = docs.unionByName(forms, allowMissingColumns=True)
    assert cp.create_campaign_forms(again, serials, notes, parties, dt.date(2024, 6, 30)).count() == 0


def test_members_follow_their_forms_and_go_with_their_drafts(spark):
    def member(idx, serial, form):
        return {"idx": idx, "serial_no": serial, "dc_campaign_completion_form": form, "status": "Open"}

    docs = table(spark, "service_doc", [
        _service_doc("CMP", sv.CAMPAIGN, members=[member(1, "S1", "F-1"), member(2, "S2", "F-2"), member(3, "S3", None)]),
        _service_doc("F-1", sv.CAMPAIGN_FORM, status="Finished", purchase_invoice="PI-1", completion_date_time=ts("2024-02-01T10:00:00"),
                     default_parts_issue_warehouse="W", part_lines=[{"idx": 1, "item": "P1", "qty": dec(2)}]),
        {**_service_doc("F-2", sv.CAMPAIGN_FORM, status="Open", part_lines=[{"idx": 1, "item": "P1", "qty": dec(5)}]), "docstatus": 0},
    ])
    serials = table(spark, "serial_no", [{"name": "S1", "item_code": "I1", "item_name": "Heater"}])
    synced = {r["idx"]: r for r in cp.sync_campaign(docs, serials).collect()}
    assert (synced[1]["status"], synced[1]["purchase_invoice"], synced[1]["item_name"]) == ("Finished", "PI-1", "Heater")
    assert (synced[1]["completion_date"], synced[3]["status"]) == (dt.date(2024, 2, 1), "Open")
    items = table(spark, "item", [{"item_code": "P1", "item_name": "Part", "stock_uom": "Nos", "bundle_items": [], "prices": []}])
    (issue,) = cp.campaign_material_issues(docs, items, CFG).collect()
    assert (issue["source"], issue["from_warehouse"], issue["qty"], issue["uom"]) == ("F-1", "W", dec(2), "Nos")
    removals = spark.createDataFrame([("CMP", 1), ("CMP", 2)], "campaign string, idx int")
    kept, deleted, refused = cp.remove_campaign_members(docs, removals)
    assert sorted(r["idx"] for r in kept.collect()) == [1, 3]
    assert [r["name"] for r in deleted.collect()] == ["F-2"] and [r["detail"] for r in refused.collect()] == ["F-1"]


def test_exempt_customers_get_no_remarks(spark):
    deliveries = table(spark, "delivery_note", [
        {"name": n, "customer": c, "docstatus": 1, "items": [{"idx": 1, "item_code": "I", "serial_no": "S1"}],
         "packed_items": []} for n, c in [("DN-1", "C1"), ("DN-2", "EXEMPT")]
    ])
    serials = table(spark, "serial_no", [{"name": "S1", "item_code": "I", "installation__note_cf": "N1"}])
    notes = table(spark, "installation_note", [{"name": "N1", "customer": "C1", "installed_by_supplier_cf": "SUP",
                                                "items": [], "checklist": []}])
    parties = table(spark, "party", [{"name": "SUP", "party_type": "Supplier", "party_name": "Fitters",
                                      "city": "Leeds", "state": None}])
    rows = ins.delivery_installation_remarks(deliveries, serials, notes, parties, CFG.exempt_customers).collect()
    assert [(r["delivery_note"], r["remark"]) for r in rows] == [("DN-1", "Installed at Fitters, Leeds ")]
