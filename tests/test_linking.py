"""Codes for procedure terms and hospitals for entity names, against comparing every pair.
All names are made up."""

from __future__ import annotations

import math
import re
from itertools import product

from tallyrate.plans.linking import entity_registry_match, term_code_search


def words(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    letters = set(a + b)
    near = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    return b in near | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}


def score(asked: set[str], known: set[str], weight, agree) -> float:
    a = {x for x, y in product(asked, known) if agree(x, y)}
    k = {y for x, y in product(asked, known) if agree(x, y)}
    whole = sum(map(weight, asked)) + sum(map(weight, known))
    return round((sum(map(weight, a)) + sum(map(weight, k))) / whole, 6) if whole else 0.0


def weights(texts: dict) -> tuple:
    """Weight function and holders by word of texts given as {id: words}."""
    holders = {}
    for held in texts.values():
        for w in held:
            holders[w] = holders.get(w, 0) + 1
    return (lambda w: math.log(1 + len(texts) / holders[w]) if w in holders else 1.0), holders


def brute_terms(terms: list[str], facts: list[tuple], top: int = 5) -> list[tuple]:
    names = {}
    for kind, code, name in facts:
        names.setdefault((kind, code), set()).add(name)
    weight, holders = weights({c: set().union(*map(words, n)) for c, n in names.items()})
    agree = lambda x, y: x == y or (x not in holders and min(len(x), len(y)) >= 5 and one_edit(x, y))
    out = []
    for term in {t.strip().lower() for t in terms}:
        exact = {c: 1.0 for c in names if c[1].lower() == term}
        found = exact or {c: max(score(words(term), words(n), weight, agree) for n in ns) for c, ns in names.items()}
        best = sorted(((-s, *c) for c, s in found.items() if s > 0))[:top]
        out += [(term, k + 1, kind, code, -s) for k, (s, kind, code) in enumerate(best)]
    return sorted(out)


def brute_entities(entities: list[tuple], registry: list[tuple]) -> list[tuple]:
    weight, holders = weights({h: words(name) for h, name, *_ in registry})
    agree = lambda x, y: x == y or (x not in holders and x[0] == y[0] and re.search(".*".join(x), y) is not None)
    out = []
    for entity, state in set(entities):
        found = sorted(((score(words(entity), words(n), weight, agree), h, net) for h, n, net, s in registry if s == state), reverse=True)
        lead = round(found[0][0] - (found[1][0] if len(found) > 1 else 0), 6) if found else 0
        s, hospital, network = found[0] if found and found[0][0] >= 0.85 and lead >= 0.05 else (None, None, None)
        out.append((entity, state, hospital, network, s))
    return sorted(out, key=repr)


def test_terms(spark):
    facts = [
        ("CPT", "1", "Knee arthroscopy, left"), ("CPT", "1", "KNEE ARTHROSCOPY"), ("CPT", "2", "Hip replacement"), ("HCPCS", "A10", "Knee brace"),
        ("CPT", "3", None), ("CPT", "4", ""), ("CPT", "5", "Brain MRI without contrast"), ("CPT", "6", "Brain MRI with contrast"), ("CPT", "2", "Hip replacement"),
    ]
    terms = ["knee arthrsocopy", "Artroscopy knee ", "a10", "hip", "hipp replacemant", "mri brain", "", "unheard of", "contrast", "3"]
    got = term_code_search(
        spark.createDataFrame([(t, 1) for t in [*terms, terms[0]]], "term string, name int"),
        spark.createDataFrame(facts, "billing_code_type string, billing_code string, name string"),
    )
    got = sorted(map(tuple, got.collect()))
    assert got == brute_terms(terms, facts)
    first = {r[0]: r[3] for r in got if r[1] == 1}
    assert (first["knee arthrsocopy"], first["artroscopy knee"], first["a10"], first["hipp replacemant"]) == ("1", "1", "A10", "2")


def test_entities(spark):
    registry = [
        ("h1", "Ridgeway Memorial Hospital", "ridgeway", "VA"), ("h2", "Ridgeway Regional Hospital", "ridgeway", "VA"), ("h3", "Saint Anne Medical Center", "x", "VA"),
        ("h4", "Saint Anne Medical Center", "x", "MD"), ("h5", "Twin Hospital", "x", "DC"), ("h6", "Hospital, Twin", "x", "DC"),
    ]
    entities = [
        ("RIDGEWAY MEMORIAL HOSP", "VA"), ("Hospital Memorial Ridgeway ", "VA"), ("Ridgeway Hospital", "VA"), ("St Anne Med Ctr", "VA"), ("St Anne Med Ctr", "MD"),
        ("Twin Hospital", "DC"), ("Saint Anne Medical Center", "NC"), ("", "VA"), ("Keystone Payer", "VA"), ("Ridgeway Memorial Hospital", "MD"),
    ]
    got = entity_registry_match(
        spark.createDataFrame(entities * 2, "reporting_entity_name string, state_code string"),
        spark.createDataFrame(registry, "hospital_id string, name string, network string, state_code string"),
    )
    got = sorted(map(tuple, got.collect()), key=repr)
    assert got == brute_entities(entities, registry)
    found = {(r[0], r[1]): r[2] for r in got}
    assert found["RIDGEWAY MEMORIAL HOSP", "VA"] == found["Hospital Memorial Ridgeway ", "VA"] == "h1"
    assert found["St Anne Med Ctr", "VA"] == "h3" and found["Twin Hospital", "DC"] is None
