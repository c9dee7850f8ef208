"""Service reports built on the claim lines and document totals, checked against plain recomputations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from unitledger.jobs import service
from unitledger.jobs.export import SETTINGS, tables
from unitledger.plans import service as sv


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_warranty_cost_matches_brute_force(spark, data_dir, folder):
    source = str(data_dir / folder)
    t = tables(spark, source)
    claims = sv.claim_invoices(t.service_doc, t.party, t.item, SETTINGS).collect()
    serial_of = {r["name"]: r["serial_no"] for r in t.service_doc.where("doctype = 'DC Service Record'").collect()}
    item_of = {r["name"]: r["item_code"] for r in t.serial_no.collect()}
    brand_of = {r["item_code"]: r["brand"] for r in t.item.collect()}

    per_record = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for c in claims:
        month = dt.date(c["posting_date"].year, c["posting_date"].month, 1) if c["posting_date"] else None
        slot = 1 if c["item_code"] == SETTINGS.parts_claim_item else 0
        per_record[(c["source"], month)][slot] += c["amount"] or 0
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for (record, month), (labour, parts) in per_record.items():
        item = item_of.get(serial_of.get(record))
        key = (item, brand_of.get(item), month)
        want[key][0] += 1
        want[key][1] += labour
        want[key][2] += parts

    got = {
        (r["item_code"], r["brand"], r["month"]): (r["records"], r["labour_amount"], r["parts_amount"], r["total_amount"])
        for r in service.warranty_cost_by_item(spark, source).collect()
    }
    assert set(got) == set(want)
    for key, (n, labour, parts) in want.items():
        assert got[key][0] == n
        assert abs(got[key][1] - labour) < Decimal("0.0001")
        assert abs(got[key][2] - parts) < Decimal("0.0001")
        assert abs(got[key][3] - labour - parts) < Decimal("0.0001")


def test_warranty_cost_groups_records(spark):
    """Made-up claims: two records of one item in one month, one record whose
    serial is unknown."""
    from tests.helpers import table

    claims = spark.createDataFrame(
        [
            ("SR-1", dt.date(2024, 3, 5), SETTINGS.parts_claim_item, Decimal("40")),
            ("SR-1", dt.date(2024, 3, 5), "JOB-A", Decimal("25")),
            ("SR-2", dt.date(2024, 3, 20), "JOB-B", Decimal("10")),
            ("SR-3", dt.date(2024, 4, 1), "JOB-A", Decimal("7")),
        ],
        "source string, posting_date date, item_code string, amount decimal(18,6)",
    )
    docs = table(spark, "service_doc", [
        {"name": "SR-1", "doctype": "DC Service Record", "serial_no": "SN-1", "job_lines": [], "part_lines": []},
        {"name": "SR-2", "doctype": "DC Service Record", "serial_no": "SN-2", "job_lines": [], "part_lines": []},
        {"name": "SR-3", "doctype": "DC Service Record", "serial_no": "SN-X", "job_lines": [], "part_lines": []},
    ])
    serials = table(spark, "serial_no", [
        {"name": "SN-1", "item_code": "HTR"}, {"name": "SN-2", "item_code": "HTR"},
    ])
    items = table(spark, "item", [{"item_code": "HTR", "brand": "Frost", "bundle_items": [], "prices": []}])
    got = {
        (r["item_code"], r["month"]): (r["records"], r["labour_amount"], r["parts_amount"], r["total_amount"])
        for r in sv.warranty_cost_by_item(claims, docs, serials, items, SETTINGS).collect()
    }
    assert got == {
        ("HTR", dt.date(2024, 3, 1)): (2, Decimal("35"), Decimal("40"), Decimal("75")),
        (None, dt.date(2024, 4, 1)): (1, Decimal("7"), Decimal("0"), Decimal("7")),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_supplier_claim_summary_matches_brute_force(spark, data_dir, folder):
    source = str(data_dir / folder)
    t = tables(spark, source)
    claims = sv.claim_invoices(t.service_doc, t.party, t.item, SETTINGS).collect()
    records = defaultdict(set)
    want = defaultdict(lambda: [Decimal(0), Decimal(0), Decimal(0)])
    for c in claims:
        month = dt.date(c["posting_date"].year, c["posting_date"].month, 1) if c["posting_date"] else None
        key = (c["supplier"], month)
        records[key].add(c["source"])
        if c["item_code"] == SETTINGS.parts_claim_item:
            want[key][2] += c["amount"] or 0
        else:
            want[key][0] += c["qty"] or 0
            want[key][1] += c["amount"] or 0
    got = {
        (r["supplier"], r["month"]): r for r in service.supplier_claim_summary(spark, source).collect()
    }
    assert set(got) == set(want)
    for key, (hours, labour, parts) in want.items():
        r = got[key]
        assert r["records"] == len(records[key])
        assert abs(r["labour_hours"] - hours) < Decimal("0.0001")
        assert abs(r["labour_amount"] - labour) < Decimal("0.0001")
        assert abs(r["parts_amount"] - parts) < Decimal("0.0001")
        assert abs(r["total_amount"] - labour - parts) < Decimal("0.0001")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_serial_service_history_rows_and_totals(spark, data_dir, folder):
    source = str(data_dir / folder)
    t = tables(spark, source)
    types = ("DC Service Record", "DC Service Out Of Warranty", "DC Campaign Completion Form")
    want_names = {
        r["name"]
        for r in t.service_doc.collect()
        if r["doctype"] in types and r["docstatus"] == 1 and r["serial_no"]
    }
    totals = {r["name"]: (r["total_hours"], r["total_cost"]) for r in sv.labour_totals(t.service_doc, t.party).collect()}
    totals.update(
        {r["name"]: (r["total_hours"], r["total_cost"])
         for r in sv.paid_service_totals(t.service_doc, t.party, t.item, SETTINGS).collect()}
    )
    rows = service.serial_service_history(spark, source).collect()
    assert sorted(r["name"] for r in rows) == sorted(want_names)
    for r in rows:
        hours, cost = totals[r["name"]]
        assert r["total_cost"] == cost
        assert (r["total_hours"] is None and hours is None) or abs(r["total_hours"] - hours) < Decimal("0.0001")

    def key(r):
        return tuple((r[c] is not None, r[c]) for c in ("serial_no", "completion_date_time", "received_date", "name"))

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
