"""Corpus jobs on small tables, against plain Python. All texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tallyrate.llm.archives import read_archives, write_archives
from tallyrate.llm.inner_product import largest_products
from tallyrate.llm.languages import identify_languages, learn_languages
from tallyrate.llm.licenses import license_notices
from tallyrate.llm.near_copies import MAX_BITS, _ties, near_copy_groups, without_near_copies
from tallyrate.llm.packing import _best_fit, pack, pack_documents
from tallyrate.llm.personal_data import personal_data, without_personal_data
from tallyrate.llm.quality import quality_verdicts
from tallyrate.llm.repeated_text import remove_repeated_text
from tallyrate.llm.subwords import decode_subwords, encode_subwords

COLUMNS = "doc_id long, text string, lang string, source string, key int, node string, row int, n_words string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=4)) for _ in range(n))


def texts() -> list[tuple]:
    base, passage = words(1, 120), words(2, 60)
    edited = base.replace(base.split()[50], "changed", 1)
    out = [
        (1, base), (2, base), (3, edited), (4, base.upper()), (5, words(3, 80) + "\n" + passage), (6, passage + " " + words(4, 90)),
        (7, None), (8, ""), (9, " \n\t "), (10, "one"), (11, "one"), (12, "é 漢字 " * 30), (13, words(5, 6000)), (14, words(6, 35)),
        (None, words(7, 50)), (10, "one"), (15, "a " * 300),
    ]
    return [(i, t, "xx", None if i == 5 else "host", 1, "n", 2, "w") for i, t in out]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), COLUMNS)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_text_equals_brute_force(docs):
    read = [(r[0], split(r[1])) for r in texts()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in read for i in range(len(w) - 34))
    want = []
    for doc, w in read:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = remove_repeated_text(docs, sketch_bits=12).select("row.doc_id", "n_words", "n_removed", "text").collect()
    assert sorted([(a, b, c, " ".join(split(t))) for a, b, c, t in got], key=repr) == sorted(want, key=repr)


def test_near_copies_equal_brute_force(docs):
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_copy_groups(docs).drop("key").collect()}
    groups = {i: c for i, _, c, _ in found if i}
    assert [groups[i] for i in range(1, 16)] == [1, 1, 1, 1, 5, 6, 7, 8, 9, 10, 10, 12, 13, 14, 15]
    assert {i for i, _, _, kept in found if kept} == {None, 1, 5, 6, 7, 8, 9, 10, 12, 13, 14, 15}


def test_one_row_of_each_group_stays(spark):
    base = words(20, 120)
    edited = base.replace(base.split()[50], "changed", 1)
    repeated = [(1, base, "a"), (1, base, "a"), (1, edited, "b"), (2, base, "a"), (None, words(21, 50), "a"), (None, words(21, 50), "a"), (3, words(22, 50), "a")]
    kept = without_near_copies(spark.createDataFrame(repeated, "doc_id long, text string, source string"))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]
    assert remove_repeated_text(kept).where("n_removed > 0").count() == 0


def linked(pairs: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest member of each one's group."""
    root = {x: x for pair in pairs for x in pair}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("large", [False, True])
def test_no_near_copy_is_left_without_a_tie(spark, large):
    """Fingerprints at all distances, many with a third one between them."""
    draw = random.Random(12)
    members = []
    for family in range(6):
        base = draw.getrandbits(126)
        for k in range(60):
            # Each differs from the one before in some bits, so the family is a chain.
            base ^= sum(1 << b for b in draw.sample(range(126), 10 if large else draw.choice([1, 12, MAX_BITS])))
            half = [base & (1 << 63) - 1, base >> 63]
            members.append((7 + family % 2, 100 * family + k, *half))
    table = spark.createDataFrame(members, "band long, node long, bits1 long, bits2 long")
    bands = spark.createDataFrame([(7,), (8,)], "band long")
    root = linked(rows(_ties(table, bands if large else bands.where("false"))))
    for (band, a, *x), (other, b, *y) in zip(members, members[1:]):
        if band == other and a // 100 == b // 100:
            assert root[a] == root[b], sum((u ^ v).bit_count() for u, v in zip(x, y))


def test_one_large_band_of_dissimilar_documents(spark):
    draw = random.Random(13)
    members = [(1, k, draw.getrandbits(63), draw.getrandbits(63)) for k in range(30_000)]
    members += [(1, 40_000 + k, a ^ 5, b) for k, (_, _, a, b) in enumerate(members[:50])]
    table = spark.createDataFrame(members, "band long, node long, bits1 long, bits2 long")
    ties = set(rows(_ties(table, spark.createDataFrame([(1,)], "band long"))))
    assert {(40_000 + k, k) for k in range(50)} <= {(max(t), min(t)) for t in ties} and len(ties) < 200


def test_large_families_are_joined_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("tallyrate.llm.near_copies.BLOCK_DOCS", 16)
    base = words(8, 200).split()
    chain = [(i, " ".join([*base[i:], *(f"new{k}" for k in range(i))])) for i in range(60)]
    got = near_copy_groups(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 60


def test_quality_rules(docs, spark):
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert [got[i].kept for i in (1, 5, 7, 8, 9, 10, 15)] == [True, True, False, False, False, False, False]
    assert got[15].n_repeat_words == 300 and got[12].word_chars == 90
    notice = "all of this is shown on every page of the host " * 3
    pages = [(i, f"{notice}\n{words(100 + i, 12)}", "h") for i in range(60)]
    kept = quality_verdicts(spark.createDataFrame(pages, "doc_id long, text string, source string")).select("furniture_words", "kept")
    assert {tuple(r) for r in kept.collect()} == {(33, False)}


def test_furniture_of_many_lines(spark):
    menu, footer = ("\n".join(f"{part} entry number {k}" for k in "abcde") for part in ("menu", "footer"))
    pages = [(i, f"{menu}\n{words(100 + i, 12)}\n{footer}", "h") for i in range(60)]
    # Near copies, each with another word changed.
    lines = [words(300 + k, 12) for k in range(10)]
    copies = [(100 + i, "\n".join(lines).replace(lines[i % 10].split()[i // 10], f"new{i}", 1), "copies") for i in range(60)]
    got = quality_verdicts(spark.createDataFrame(pages + copies, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id < 100, r.furniture_words, r.kept) for r in got} == {(True, 40, False), (False, 0, True)}


def test_personal_data(spark):
    made_up = [(1, "write to jo@ex.org or +1 (555) 010-9999, 10.0.0.256 10.0.0.1 card 4111 1111 1111 1111"), (2, None), (3, "")]
    named = [(10 + i, f"{words(i, 12)} Quillfeather jo.q@ex.org {words(50 + i, 12)}") for i in range(8)]
    plain = [(30 + i, words(200 + i, 20)) for i in range(40)]
    docs = spark.createDataFrame(made_up + named + plain, "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in personal_data(docs).collect()}
    assert [k for k, _, _ in got[1]] == [0, 1, 2, 3] and got[2] == got[3] == [] and not any(got[30 + i] for i in range(40))
    masked = {r.row.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert all("<term> <email>" in masked[10 + i] for i in range(8)) and masked[2] is None


def test_names_on_copied_pages(spark):
    # Names and addresses are made up.
    signed = [f"{words(i, 40)} Quillfeather jo.q@ex.org {words(50 + i, 40)}" for i in range(10)]
    footed = [f"{words(70 + i, 40)} kind regards from Harrowgate h@ex.org sent from my desk" for i in range(5)]
    once = f"{words(90, 60)} Winterbourne w@ex.org {words(91, 60)}"
    edited = [once.replace(once.split()[i], f"new{i}", 1) for i in range(50)]
    texts = [*signed, *footed, *signed[:1] * 100, *edited, *(words(300 + i, 40) for i in range(40))]
    masked = without_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    masked = {r.row.doc_id: r.text for r in masked}
    assert all("<term> <email>" in masked[i] for i in range(115))
    assert all("Winterbourne <email>" in masked[i] for i in range(115, 165))


def test_names_far_from_their_address(spark):
    # Names and addresses are made up.
    apart = [f"{words(i, 20)} Quillfeather{' .' * 300} jo.q@ex.org {words(50 + i, 20)}" for i in range(8)]
    listed = [f"{words(100 + i, 20)} Winterbourne a.bcd@one{i}.org, e.fgh@two{i}.org, w@ex.org {words(150 + i, 20)}" for i in range(8)]
    beside = [f"{words(200 + i, 20)} Harrowgate h@ex.org {words(250 + i, 20)}" for i in range(8)]
    twice = f"Harrowgate {words(290, 60)} h@ex.org {words(291, 60)} HARROWGATE"
    texts = [*apart, *listed, *beside, twice, *(words(300 + i, 20) for i in range(40))]
    masked = without_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    masked = {r.row.doc_id: r.text for r in masked}
    assert not any(name in masked[i].lower() for i in range(25) for name in ("quillfeather", "winterbourne", "harrowgate"))


def test_names_with_capitals_outside_ascii(spark):
    # Names and addresses are made up.
    names = ["Émilienne", "Ждановская", "ΘΕΟΔΟΣ"]
    named = [(10 * k + i, f"{words(10 * k + i, 12)} {name} n{k}@ex.org {words(500 + 10 * k + i, 12)}") for k, name in enumerate(names) for i in range(8)]
    plain = [(100 + i, words(200 + i, 20)) for i in range(40)]
    masked = without_personal_data(spark.createDataFrame(named + plain, "doc_id long, text string")).where("row.doc_id < 100").collect()
    assert len(masked) == 24 and all("<term> <email>" in r.text for r in masked)


def test_packing(docs):
    lengths = random.Random(1).choices(range(1, 100), k=500)
    bins = pack(lengths, 100)
    assert sorted(n for b in bins for n in b) == sorted(lengths) and max(map(sum, bins)) <= 100
    got = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    fill = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 2048 and len({r.doc_id for r in got}) == len({r[0] for r in texts()})


def test_subwords_round_trip_in_chunks(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = encode_subwords(docs, model)
    parts = encode_subwords(docs, model, chunk_chars=50)
    want = sorted(((r[0], r[1] or "") for r in texts()), key=repr)
    for encoded in (whole, parts):
        assert rows(decode_subwords(encoded, model).select("row.doc_id", "text")) == want


def test_subwords_are_those_of_the_model(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = ["under der Brücke", "  two  spaces\n\nand   lines ", "漢字かな交じり文 " * 9, "a" * 300, words(9, 80), "reading unhappily, 1234 times"]
    docs = spark.createDataFrame(list(enumerate(plain)), "doc_id long, text string")
    want = dict(enumerate(SentencePieceProcessor(model_file=model).encode(plain)))
    for size in (20_000, 7, 40):
        assert {r.doc_id: r.ids for r in encode_subwords(docs, model, chunk_chars=size).collect()} == want


def test_one_letter_repeated_is_encoded_in_chunks(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "a" * 100_001
    (got,) = encode_subwords(spark.createDataFrame([(1, text)], "doc_id long, text string"), model, chunk_chars=9_999).collect()
    assert got.ids == SentencePieceProcessor(model_file=model).encode(text)


def test_packing_makes_exchanges():
    lengths = random.Random(2).choices(range(600, 760), k=400)
    # Three to a sequence is the best there is; longest first leaves many with two.
    assert len(pack(lengths, 2048)) < 0.95 * len(_best_fit(lengths, 2048))


def test_archives_round_trip(spark, scratch_dir):
    page = "<p>" + "ö\r\n\r\nWARC/1.1\r\n" * 3000
    pages = [(1, "http://a.example/ x", page), (2, None, page), (3, "u", None), (4, "u", "short"), (5, "u", "short")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    got = {r.page_id: r for r in read_archives(spark, f"{scratch_dir}/warc").collect()}
    assert got[1].refers_to == 2 and got[1].payload is None and got[1].digest == got[2].digest
    assert [bytes(got[i].payload).decode() for i in (2, 3, 4, 5)] == [page, "", "short", "short"]


def test_inner_products(spark):
    draw = random.Random(4)
    vectors = [(i, [draw.choice([0.0, 0.5, -0.25, 1.0]) for _ in range(5)]) for i in range(60)]
    odd = [(60, None), (61, [1.0, None]), (62, [float("nan")]), (63, [float("inf")])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    want = []
    for q, v in vectors[::20]:
        scores = sorted((-sum(int(64 * a) * int(64 * b) for a, b in zip(v, w)), i) for i, w in vectors if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:20])]
    assert rows(largest_products(df, "vec_id % 20 = 0")) == sorted(want, key=repr)


def test_languages(spark):
    made_up = {"xx": "the and with of ", "yy": "der und mit von ", "zz": "это и не на "}
    labelled = [(i, made_up[k] * 9, k) for i, k in enumerate([*made_up] * 5)]
    model = learn_languages(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    mixed = made_up["xx"] * 10 + made_up["yy"] * 20
    asked = [(1, "с тем и не", "zz"), (2, mixed, "yy"), (3, None, "und"), (4, "12 !", "und"), (5, "", "und")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(asked, "doc_id long, text string, x string"), model).collect()}
    assert {i: got[i].lang_pred for i, _, _ in asked} == {i: lang for i, _, lang in asked}
    assert [s.lang for s in got[2].spans] == ["xx", "yy"]


def test_licenses(spark):
    notices = [
        (1, "Licensed under the Apache License, Version 2.0. All rights reserved", ["apache", "apache-2.0", "reserved"]),
        (2, "CC-BY cc by 4.0", ["cc-by", "cc-by-4.0"]),
        (3, None, []),
        (4, "plain words", []),
    ]
    got = {r.doc_id: r for r in license_notices(spark.createDataFrame([n[:2] for n in notices], "doc_id long, text string")).collect()}
    assert {i: got[i].labels for i, _, _ in notices} == {i: labels for i, _, labels in notices}
    assert [(p.start, p.stop) for p in got[2].phrases] == [(0, 1), (2, 3)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], COLUMNS)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    jobs = [remove_repeated_text, near_copy_groups, quality_verdicts, personal_data, license_notices, lambda d: pack_documents(d, vocabulary)]
    assert [job(empty).count() for job in jobs] == [0] * len(jobs)
    assert identify_languages(empty, learn_languages(empty)).count() == 0
