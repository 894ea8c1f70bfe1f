"""Folders of landed files: pieces, ranges, compression and faults. All files are made up."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import os

import pytest

from tallyrate.plans.landing import ingest_landed_folder
from tallyrate.sources.landed import JsonPieces, document_records, line_records

PRICE = {"negotiated_type": "negotiated", "negotiated_rate": 5.5, "billing_class": "professional", "additional_generic_notes": "é"}


def network_document(items: int, rates: int = 1) -> dict:
    return {
        "reporting_entity_name": "Payer",
        "provider_references": [{"provider_group_id": 7, "npi": [1, 2], "tin": {"type": "ein", "value": "12"}}],
        "in_network": [
            {
                "billing_code": str(i),
                "negotiated_rates": [{"provider_references": [7], "negotiated_prices": [PRICE | {"negotiated_rate": r + 1}]} for r in range(rates)],
                "name": f"item {i}",
            }
            for i in range(items)
        ],
        "version": " ",
        "last_updated_on": "2024-05-01",
    }


def charge_document() -> dict:
    payer = {"payer_name": "acme", "plan_name": "gold", "standard_charge_dollar": "12.5"}
    return {
        "standard_charge_information": [
            {
                "description": f"item {i}",
                "code_information": [{"code": str(i), "type": "CPT"}],
                "standard_charges": [{"setting": "Inpatient", "payers_information": [payer]}] * 3,
            }
            for i in range(4)
        ],
        "hospital_name": "",
    }


def tall_csv(lines: int) -> str:
    head = "hospital_name,last_updated_on,version\r\nGeneral,2024-02-03,2.1\r\ndescription,code|1,code|1|type,payer_name,plan_name,standard_charge|negotiated_dollar,setting\r\n"
    return head + "".join(f'"knee, {i}",{100 + i},CPT,Acme,Gold,{i + 1}.25,outpatient\r\n' for i in range(lines))


class Slow(io.StringIO):
    """Hands out a few characters at a time."""

    def read(self, size=-1):
        return super().read(min(size, 7))


@pytest.mark.parametrize("limit", [1 << 20, 40])
def test_pieces_make_up_the_document(limit):
    document = network_document(6, 3) | {"in_network_": "[{", "x": [1, -2.5e3, True, None, {"é\\\"": "a\n"}]}
    records = list(document_records(Slow("\n" + json.dumps(document, indent=1) + " \n"), limit))
    assert records[-1][0] == "head"
    head = json.loads(records[-1][-1])
    assert head == {k: v for k, v in document.items() if k not in ("in_network", "provider_references")}
    items = {i: json.loads(t) for kind, _, i, _, t in records if kind in ("item", "split")}
    assert {kind for kind, *_ in records} == ({"group", "head", "item"} if limit > 40 else {"group", "head", "split", "entry"})
    for kind, _, i, n, text in records:
        if kind == "entry":
            assert len(items[i].setdefault("negotiated_rates", [])) == n
            items[i]["negotiated_rates"].append(json.loads(text))
    assert list(items.values()) == document["in_network"]


@pytest.mark.parametrize("text", ["{", '{"a":1', '{"a":1}}', '{"a":1} {', "{'a':1}", '{"a":NaN}', '{"a":01}', '{a:1}', '{"a":[1,]}', '{"in_network":[{}', '{"in_network":[{},]}', '{"in_network":[{"b":tru}]}', '{"a":"\n"}'])
def test_broken_documents(text):
    with pytest.raises(ValueError):
        list(document_records(Slow(text)))
    assert "head" not in {r[0] for r in _until_fault(text)}


def _until_fault(text):
    records = document_records(Slow(text))
    while True:
        try:
            yield next(records)
        except ValueError:
            return


def test_memory_stays_bounded():
    """Of a document that never ends, only some pieces are in memory."""

    class Endless(io.StringIO):
        started = False

        def read(self, size=-1):
            if not self.started:
                self.started = True
                return '{"in_network":[{}'
            return (',{"name":"%s"}' % ("y" * 1000)) * 1000

    pieces = JsonPieces(Endless())
    for _ in pieces.keys():
        for n in pieces.entries():
            pieces.value()
            assert len(pieces.text) < 4 << 20
            if n == 100_000:
                return


def test_ranges_share_out_the_lines():
    text = "﻿first\r\n\nsecond, é\r\n\r\n" + "x" * 50 + "\nlast\r"
    want = ["﻿first", "", "second, é", "", "x" * 50, "last\r"]
    data = text.encode()
    for size in (1, 2, 3, 7, 30, 1000):
        found = []
        for start in range(0, len(data), size):
            stream = io.BytesIO(data)
            stream.seek(max(start - 1, 0))
            *lines, end = line_records(stream, start, start + size)
            assert end == ("end", start, 0, len(lines), None)
            found += [text for *_, text in lines]
        assert found == want


@pytest.mark.parametrize("options", [{}, {"rangeBytes": 200, "pieceChars": 50}])
def test_ingest(spark, scratch_dir, options):
    at = dt.datetime(2024, 5, 2)
    contents = {
        "a.json": ("network", json.dumps(network_document(3, 2))),
        "b": ("network", json.dumps(network_document(30))[:-40]),
        "c": ("network", "no document"),
        "d.csv": ("charge", tall_csv(40)),
        "sub/e.csv": ("charge", tall_csv(5)),
        "f": ("charge", "﻿  " + json.dumps(charge_document())),
        "g": ("charge", "one\ntwo\n"),
        "h": ("charge", ""),
        "cut": ("charge", tall_csv(3000)),
        "stranger": ("charge", tall_csv(2)),
    }
    os.makedirs(f"{scratch_dir}/files/sub")
    rows = []
    for n, (name, (source, text)) in enumerate(contents.items()):
        data = text.encode()
        if n % 2 == 0 or name == "cut":
            data = gzip.compress(data)
        with open(f"{scratch_dir}/files/{name}", "wb") as f:
            f.write(data[:-2000] if name == "cut" else data)
        rows.append((source, name, n, "nobody" if name == "stranger" else "h1", f"https://x/{name}", at))
    rows.append(("charge", "absent", 99, "h1", "u", at))
    files = spark.createDataFrame(rows, "source string, file string, file_id long, hospital_id string, location string, landed_at timestamp")
    registry = spark.createDataFrame(
        [("h1", "Registered", "n", "e1", "VA", "json", "u")],
        "hospital_id string, name string, network string, ein string, state_code string, fmt string, url string",
    )
    done = ingest_landed_folder(spark, f"{scratch_dir}/files", files, registry, f"{scratch_dir}/run", **options)
    found = spark.read.parquet(done["rows"]).collect()
    by_file = {}
    for r in found:
        by_file.setdefault(r.file_url.removeprefix("https://x/"), []).append(r)
    assert {k: len(v) for k, v in by_file.items()} == {"a.json": 6, "d.csv": 40, "sub/e.csv": 5, "f": 12}
    payer = sorted(by_file["a.json"], key=lambda r: (r.billing_code, r.negotiated_rate))
    assert [(r.billing_code, r.negotiated_rate, r.name) for r in payer[:3]] == [("0", 1.0, "item 0"), ("0", 2.0, "item 0"), ("1", 1.0, "item 1")]
    assert {(r.schema_version, tuple(r.npi), r.ein, r.additional_generic_notes, r.state_code) for r in payer} == {(" ", ("1", "2"), "12", "é", None)}
    lines = sorted(by_file["d.csv"], key=lambda r: r.negotiated_rate)
    assert [(r.name, r.billing_code, r.negotiated_rate) for r in lines] == [(f"knee, {i}", str(100 + i), i + 1.25) for i in range(40)]
    assert (lines[0].reporting_entity_name, lines[0].state_code, lines[0].service_code) == ("General", "VA", ["outpatient"])
    assert {(r.reporting_entity_name, r.plan_name, r.schema_version, r.billing_class) for r in by_file["f"]} == {("Registered", "Acme — Gold", "2.0.0", "institutional")}
    bad = {r.location.removeprefix("https://x/"): r.reason for r in spark.read.parquet(done["quarantine_files"]).collect()}
    assert bad == {"b": "invalid_json", "c": "invalid_json", "g": "too_short", "h": "too_short", "cut": "invalid_gzip", "u": "missing"}
    assert spark.read.parquet(done["quarantine_rows"]).count() == 2
