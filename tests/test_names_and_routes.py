"""Name matching and alternative routes against brute force on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from pyspark.sql import functions as F

from freightlens.operators.names import forwarder_name_match
from tests.rows import T, awb, frame


def plain(name: str) -> str:
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def expected_match(name: str, accounts: list[tuple[str, str]], max_edits: int):
    near = sorted((distance(plain(name), plain(a)), plain(a), i) for i, a in accounts)
    best = [n for n in near if n[0] == near[0][0]]
    return (best[0][2], best[0][0]) if best[0][0] <= max_edits and len({n[1] for n in best}) == 1 else (None, None)


def test_names_match_as_in_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    accounts = ["Harbour Freight", "Harbor Freight", "Tidewell Air", "Tidewell  AIR", "Söder Cargo", "Große Fracht", "AB", "X", "Kestrel Point Global"]
    accounts = [(f"F{9 - i}", a) for i, a in enumerate(accounts)]
    names = ["  HARBOUR   freight ", "harbou freight", "Söder cargo", "GROSSE FRACHT", "", " ", "ABC", "Walk-in 7", "Y", " x\t"]
    for _ in range(300):                                   # misspellings made up for the test
        name = list(rng.choice(accounts)[1])
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(name))
            name[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "r", " ", "ü"])
        names.append("".join(name))
    raw = frame(spark, "awb_raw", [awb(i, forwarder_name=n) for i, n in enumerate([*names, *names[:3], None])])
    asked = frame(spark, "rfq_inbox", [dict(rfq_id="R1", forwarder_name="Tidewel Air"), dict(rfq_id="R2", forwarder_name=None)])
    forwarders = frame(spark, "forwarders", [dict(forwarder_id=i, forwarder_name=n) for i, n in accounts])
    for max_edits in (0, 1, 2, 3):
        got = {r["forwarder_name"]: r for r in forwarder_name_match(raw, [asked], forwarders, max_edits).collect()}
        assert set(got) == {*names, "Tidewel Air"}
        for name, row in got.items():
            assert (row["forwarder_id"], row["edits"]) == expected_match(name, accounts, max_edits), (name, max_edits)
        assert sum(r["awb_messages"] for r in got.values()) == len(names) + 3 and got["Tidewel Air"]["awb_messages"] == 0


def expected_route(rfq: dict, flights: list[dict], hours: int):
    kg = rfq["requested_weight_kg"] or 0
    fit = [f for f in flights if f["cargo_capacity_kg"] is not None and f["cargo_capacity_kg"] >= kg]
    if any(f["flight_id"] == rfq["flight_id"] for f in fit):
        return None
    fit = [f for f in fit if f["scheduled_departure_utc"]]
    start, end = rfq["origin_iata"], rfq["destination_iata"]
    found = [(dt.datetime.max, 0)]
    for a in fit:
        if None in (start, end) or a["origin_iata"] != start or (rfq["ready_date"] and a["flight_date"] < rfq["ready_date"]):
            continue
        if a["destination_iata"] == end:
            found.append((a["scheduled_departure_utc"], 1))
        found += [(b["scheduled_departure_utc"], 2) for b in fit
                  if b["origin_iata"] == a["destination_iata"] not in (start, end, None) and b["destination_iata"] == end
                  and b["scheduled_departure_utc"] >= a["scheduled_departure_utc"] + dt.timedelta(hours=hours)]
    return min(found)
