"""The distributed serial replay equals a plain event-by-event replay."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from dateutil.relativedelta import relativedelta

from tests.helpers import rows_of
from unitledger.jobs.export import tables
from unitledger.plans import warranty as wt

FIELDS = [
    "heater_serial_no_cf", "end_customer_cf", "installation__note_cf", "parts_warranty_expiry_date_cf",
    "labor_warranty_expiry_date_cf", "total_heater_hours_cf", "total_warranty_hours_cf", "applied", "rejected",
]
SCHEMA = (
    "serial_no string, event_time timestamp_ntz, kind string, voucher_no string, heater string, "
    "end_customer string, posting_date date, parts_years int, labor_years int, total_hours int, "
    "total_warranty_hours int"
)


def _key(row):
    # Ascending with NULL first, field by field.
    return tuple((row[c] is not None, row[c]) for c in wt.EVENT_ORDER)


def _positive(v):
    return v is not None and v > 0


def replay(rows):
    """Brute force: fold every serial's events one at a time."""
    by_serial = defaultdict(list)
    for r in rows:
        by_serial[r["serial_no"]].append(r)
    out = {}
    for serial, evs in by_serial.items():
        s = dict(heater=None, end_customer=None, note=None, parts=None, labor=None, hh=None, wh=None, rej=0, app=0)
        for ev in sorted(evs, key=_key):
            kind = ev["kind"]
            refused = False
            if kind == "bind":
                if s["heater"] is None and s["note"] is None:
                    s.update(heater=ev["heater"], end_customer=ev["end_customer"], note=ev["voucher_no"])
                else:
                    refused = True
            elif kind == "unbind":
                s.update(heater=None, end_customer=None, note=None)
            elif kind == "grant":
                busy = (
                    (_positive(ev["parts_years"]) and s["parts"] is not None)
                    or (_positive(ev["labor_years"]) and s["labor"] is not None)
                    or (_positive(ev["total_hours"]) and s["hh"] not in (None, 0))
                    or (_positive(ev["total_warranty_hours"]) and s["wh"] not in (None, 0))
                )
                if busy:
                    refused = True
                else:
                    day = ev["posting_date"]
                    if _positive(ev["parts_years"]) and day is not None:
                        s["parts"] = day + relativedelta(years=ev["parts_years"])
                    if _positive(ev["labor_years"]) and day is not None:
                        s["labor"] = day + relativedelta(years=ev["labor_years"])
                    if _positive(ev["total_hours"]):
                        s["hh"] = ev["total_hours"]
                    if _positive(ev["total_warranty_hours"]):
                        s["wh"] = ev["total_warranty_hours"]
            elif kind == "revoke":
                s.update(parts=None, labor=None, hh=None, wh=None)
            s["rej" if refused else "app"] += 1
        out[serial] = (
            s["heater"], s["end_customer"], s["note"], s["parts"], s["labor"], s["hh"], s["wh"], s["app"], s["rej"]
        )
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_brute_force_on_exports(spark, data_dir, folder):
    t = tables(spark, str(data_dir / folder))
    events = wt.serial_events(t.installation_note, t.delivery_note, t.item)
    as_of = dt.datetime(2024, 6, 30, 23, 59, 59)
    got = {r["serial_no"]: tuple(r[f] for f in FIELDS) for r in wt.serial_state_asof(events, as_of).collect()}
    want = replay([r for r in events.collect() if r["event_time"] <= as_of])
    assert got == want


def test_replay_chain_of_grants(spark, monkeypatch):
    """Made-up events of one serial: grants that overlap, a revoke, and binds
    around an unbind, some on the same day."""
    d = dt.date(2024, 1, 1)

    def ev(day, hour, kind, voucher, heater=None, parts=None, labor=None, hours=None, whours=None):
        return (
            "SN-1", dt.datetime(2024, 1, day, hour), kind, voucher, heater, "EC" if heater else None,
            d if kind == "grant" else None, parts, labor, hours, whours,
        )

    rows = [
        ev(1, 9, "bind", "IN-1", heater="H1"),
        ev(1, 10, "bind", "IN-2", heater="H2"),
        ev(1, 11, "grant", "DN-1", parts=1),
        ev(1, 12, "grant", "DN-2", parts=2, labor=1),
        ev(2, 9, "grant", "DN-3", labor=3),
        ev(2, 10, "grant", "DN-4", hours=100),
        ev(2, 11, "grant", "DN-5", whours=50, labor=1),
        ev(2, 12, "grant", "DN-6", whours=60),
        ev(3, 9, "grant", "DN-7"),
        ev(3, 10, "unbind", "IN-1"),
        ev(3, 11, "bind", "IN-3", heater="H3"),
        ev(4, 9, "revoke", "DN-8"),
        ev(4, 10, "grant", "DN-9", labor=2),
        ev(5, 9, "grant", "DN-10", labor=4, parts=1),
        ev(5, 10, "grant", "DN-11", parts=5),
    ]
    events = spark.createDataFrame(rows, SCHEMA)
    state = wt.serial_state_asof(events, dt.datetime(2030, 1, 1))
    got = {r["serial_no"]: tuple(r[f] for f in FIELDS) for r in state.collect()}
    assert got == replay(events.collect())
    assert got["SN-1"][2] == "IN-3"
    # The same history in stretches of an hour, whose summaries are joined.
    monkeypatch.setattr(wt, "LONG_HISTORY", 3)
    assert rows_of(wt.serial_state_asof(events, dt.datetime(2030, 1, 1))) == rows_of(state)
    # Refused: IN-2 (already bound), DN-2 and DN-5 (fields taken), DN-10 (labour taken after the revoke).
    assert got["SN-1"][7:] == (11, 4)


def test_long_histories_in_stretches_match_brute_force(spark, monkeypatch):
    """Random events of a few serials, many in the same hour."""
    monkeypatch.setattr(wt, "LONG_HISTORY", 20)
    draw = random.Random(5)
    rows = []
    for n in range(600):
        kind = draw.choice(["bind", "bind", "unbind", "grant", "grant", "grant", "revoke"])
        terms = [draw.choice([None, 0, 1, 2]) if kind == "grant" else None for _ in range(4)]
        heater = f"H{n}" if kind == "bind" else None
        day = draw.choice([dt.date(2024, 2, 29), None]) if kind == "grant" else None
        at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=10 * draw.randrange(400))
        rows.append((f"SN-{n % 40 if n % 3 else 0}", at, kind, f"V{n}", heater, heater and "EC", day, *terms))
    events = spark.createDataFrame(rows, SCHEMA)
    got = {r["serial_no"]: tuple(r[f] for f in FIELDS) for r in wt.serial_state_asof(events, dt.datetime(2030, 1, 1)).collect()}
    assert got == replay(events.collect())
