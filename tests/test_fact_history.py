"""Quality scores, monthly prices, provider history and schema drift against plain Python,
on made-up rows."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

from tallyrate.plans.drift import schema_drift
from tallyrate.plans.monthly import monthly_prices, refresh_monthly_prices, summarise_runs
from tallyrate.plans.providers import provider_history
from tallyrate.plans.quality import price_quality_scores, score_facts
from tallyrate.tables import read_stored


def middle(values: list) -> Fraction:
    values = sorted(values)
    return (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2


def brute_scores(rates: list[tuple]) -> Counter:
    """(group, rate) to (group, rate, median, spread, score), repeated rows as often."""
    groups = defaultdict(list)
    for group, rate in rates:
        groups[group].append(Fraction(repr(rate)))
    out = Counter()
    for group, values in groups.items():
        median = middle(values)
        spread = middle([abs(v - median) for v in values])
        for v in values:
            away = abs(v - median)
            score = (100 if not away else 0) if not spread else max(0, math.floor(100 - 10 * away / spread + Fraction(1, 2)))
            out[group, float(v), float(median), float(spread), score] += 1
    return out


FACTS = (
    "ingest_id string, file_id string, ingested_at timestamp, reporting_entity_name string, state_code string, plan_name string, billing_code_type string, "
    "billing_code string, billing_class string, negotiated_type string, negotiated_rate double, is_current boolean, data_quality_score smallint"
)


def test_quality_scores(spark):
    draw = random.Random(2)
    rates = [(code, round(draw.choice([5.0, 80.0, 4000.0]) + draw.randrange(200) / 100, 2)) for code in "abcdefgh" for _ in range(draw.randrange(1, 60))]
    rates += [("same", 7.1)] * 5 + [("same", 7.2)] + [("fine", 0.123456789), ("fine", 1e-7), ("fine", 0.2)]
    rows = [("r", "f", None, "e", "VA", None, "CPT", code, "", "negotiated", rate, True, None) for code, rate in rates]
    old = [("r", "f", None, "e", "VA", None, "CPT", "a", "", "negotiated", 1e6, False, 3)]
    facts = spark.createDataFrame(rows + old, FACTS)
    got = price_quality_scores(facts).select("billing_code", "negotiated_rate", "code_median", "spread", "data_quality_score")
    assert Counter(map(tuple, got.collect())) == brute_scores(rates)
    (kept,) = score_facts(facts).where("not is_current").collect()
    assert kept.data_quality_score == 3


def brute_months(facts: list[tuple]) -> dict[tuple, tuple]:
    """(month, code type, code) to (entities, sorted rates); facts are (run, time, entity,
    code type, code, negotiated type, rate)."""
    times = {}
    for run, at, *_ in facts:
        times[run] = max(filter(None, (times.get(run), at)), default=None)
    times = {run: at for run, at in times.items() if at}
    first, last = min(times.values()), max(times.values())
    month, out = dt.date(first.year, first.month, 1), {}
    while month <= last.date():
        end = month + dt.timedelta(calendar.monthrange(month.year, month.month)[1])
        valid = {}
        for run, _, entity, *_ in facts:
            if run in times and times[run].date() < end:
                valid[entity.strip().lower()] = max(valid.get(entity.strip().lower(), (dt.datetime.min, "")), (times[run], run))
        found = defaultdict(lambda: (set(), []))
        for run, _, entity, kind, code, negotiated, rate in facts:
            entity = entity.strip().lower()
            if valid.get(entity, ("", ""))[1] == run and negotiated != "percentage":
                found[month, kind, code][0].add(entity)
                found[month, kind, code][1].append(rate)
        out |= {k: (len(e), sorted(r)) for k, (e, r) in found.items()}
        month = end
    return out


def check_months(got: list, want: dict[tuple, tuple]) -> None:
    assert {(r.month, r.billing_code_type, r.billing_code): (r.entity_count, r.rate_count) for r in got} == {k: (e, len(v)) for k, (e, v) in want.items()}
    for r in got:
        values = want[r.month, r.billing_code_type, r.billing_code][1]
        for q, found in ((0.25, r.p25), (0.5, r.median_rate), (0.75, r.p75)):
            below, upto = (sum(v < found for v in values) / len(values), sum(v <= found for v in values) / len(values))
            assert below <= q + 0.01 and upto >= q - 0.01


def test_monthly_prices(spark, scratch_dir):
    draw = random.Random(4)
    facts = []
    for run in range(14):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(days=draw.randrange(250)) if run else None
        for _ in range(3000 if run == 5 else 40):
            name = draw.choice(["A", "a ", "B"]) if run % 3 else "C"
            facts.append((f"r{run}", draw.choice([at, None]), name, "CPT", draw.choice("12"), draw.choice(["negotiated", "percentage"]), round(draw.uniform(1, 900), 2)))
    facts += [("edge", dt.datetime(2024, 3, 1), "D", "CPT", "1", "negotiated", 5.0), ("edge2", dt.datetime(2024, 3, 31, 23, 59), "D", "CPT", "1", "negotiated", 6.0)]
    schema = "ingest_id string, ingested_at timestamp, reporting_entity_name string, billing_code_type string, billing_code string, negotiated_type string, negotiated_rate double"
    table = spark.createDataFrame(facts, schema)
    path = f"{scratch_dir}/summaries"
    refresh_monthly_prices(spark, table.where("ingest_id < 'r4'"), path)
    seen = spark.read.parquet(path).count()
    got = refresh_monthly_prices(spark, table, path).collect()
    check_months(got, brute_months(facts))
    assert summarise_runs(table, spark.read.parquet(path)).count() == 0 < seen
    at_once = monthly_prices(summarise_runs(table, read_stored(spark, f"{scratch_dir}/none", "ingest_id string")))
    exact = ["month", "billing_code", "entity_count", "rate_count"]
    assert at_once.select(exact).exceptAll(spark.createDataFrame(got).select(exact)).count() == 0


def brute_history(files: list[dict]) -> set[tuple]:
    snapshots = defaultdict(lambda: defaultdict(set))
    for doc in files:
        held = snapshots[doc["reporting_entity_name"].strip().lower()][dt.date.fromisoformat(doc["last_updated_on"])]
        for group in doc["provider_references"]:
            tin = group.get("tin") or {}
            held |= {(str(n), tin.get("type") or "", tin.get("value") or "") for n in group.get("npi") or [] if n not in (None, "")}
    out = set()
    for payer, by_date in snapshots.items():
        dates = sorted(by_date)
        for listing in set().union(*by_date.values()):
            start = None
            for k, date in enumerate([*dates, None]):
                listed = date is not None and listing in by_date[date]
                if listed and start is None:
                    start = k
                if not listed and start is not None:
                    out.add((payer, *listing, dates[start], date, k - start))
                    start = None
    return out


def test_provider_history(spark):
    draw = random.Random(6)
    files = []
    for k in range(40):
        groups = [{"npi": [draw.randrange(6), str(draw.randrange(6)), None, ""], "tin": draw.choice([{"type": "ein", "value": "1"}, {"type": None}, None])} for _ in range(draw.randrange(3))]
        files.append({"reporting_entity_name": draw.choice(["P", " p", "Q"]), "last_updated_on": f"2024-0{draw.randrange(1, 9)}-01", "provider_references": groups})
    texts = [json.dumps(f) for f in files]
    odd = [files[0] | {"reporting_entity_name": " "}, files[0] | {"last_updated_on": "May"}, {k: v for k, v in files[0].items() if k != "provider_references"}]
    texts += [json.dumps(f | {"last_updated_on": f["last_updated_on"].replace("01", "15")}) if f is odd[0] else json.dumps(f) for f in odd] + ["{cut"]
    got = provider_history(spark.createDataFrame([(t,) for t in texts], "content string")).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_history(files)


def test_schema_drift(spark):
    at = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    network = [
        {"version": "1", "a": [{"b": 1, "c": None}, {"b": "x"}], "d": {"e": True}},
        {"version": "1", "a": []},
        {"version": "2", "a": [[1]], "f": 1.5},
        {"a": 1},
    ]
    files = [(k, f"u{k}", at[k], json.dumps(doc)) for k, doc in enumerate(network)] + [(9, "u", at[0], "{cut")]
    csv = "hospital_name,version\nH,{}\ndescription,standard_charge|P|Q|negotiated_dollar,standard_charge|P|R|negotiated_dollar{}\nknee,1,2\n"
    charge = [(1, "h", "u", at[1], csv.format("2.1", ",code|1")), (2, "h", "u", at[0], csv.format("2.0", "")), (3, "h", "u", at[0], '{"hospital_name":"x"}')]
    got = schema_drift(
        spark.createDataFrame(charge, "file_id long, hospital_id string, location string, landed_at timestamp, content string"),
        spark.createDataFrame(files, "file_id long, location string, landed_at timestamp, content string"),
    ).collect()
    found = {(r.source, r.schema_version, r.field): (r.document_count, r.types, r.change) for r in got}
    assert len(found) == len(got)
    assert {k[2]: v for k, v in found.items() if k[:2] == ("network", "1")} == {
        "version": (2, ["string"], "first"), "a": (2, ["list"], "first"), "a[]": (1, ["object"], "first"),
        "a[].b": (1, ["number", "string"], "first"), "d": (1, ["object"], "first"), "d.e": (1, ["boolean"], "first"),
    }
    assert {k[2]: v for k, v in found.items() if k[:2] == ("network", "2")} == {
        "version": (1, ["string"], "same"), "a": (1, ["list"], "same"), "a[]": (1, ["list"], "retyped"), "a[][]": (1, ["number"], "new"),
        "f": (1, ["number"], "new"), "a[].b": (0, [], "missing"), "d": (0, [], "missing"), "d.e": (0, [], "missing"),
    }
    assert found["network", "unknown", "a"] == (1, ["number"], "retyped")
    assert found["json", "2.0.0", "hospital_name"] == (1, ["string"], "first")
    assert found["csv", "2.1", "code|1"] == (1, ["string"], "new")
    assert found["csv", "2.1", "standard_charge|*|*|negotiated_dollar"] == (1, ["string"], "same")
