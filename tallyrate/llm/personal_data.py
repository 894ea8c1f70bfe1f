"""Personal data: patterns, and terms that give protected entities away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form. Each one is a protected entity. A word that keeps standing next to an entity
reveals it even where the entity itself is removed, as the name beside an address
does. How much a term reveals is read from the corpus: the pointwise mutual
information of term and entity, as a share of the entity's own information content.
It is 1 if the term occurs only where the entity does, and 0 if the two are
independent. Terms from a threshold on are personal data too,
wherever they stand in a text that holds the entity.

All of this counts different documents: near copies of a document count as one, however
many there are. They are told by keys from a similarity sketch; a document that shares a
key with an earlier one is a copy.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.tables import read_table

from .near_copies import SHINGLE_WORDS, shingle_sets, sketch_sets
from .stage import list_column, per_batch, roughly_in, staged, text_with_key, text_with_row, with_row
from .words import LOWER_ASCII, mix, split_words, text_blocks

KINDS = ("email", "ip", "card", "phone", "term")
# Words on either side of an entity that may reveal it.
CONTEXT_WORDS = 3
# Different documents in which term and entity must meet; copies count once.
MIN_DOCS = 3
# Share of an entity's information content that a term may disclose.
MAX_DISCLOSURE = 0.8
# Bits of the filter that tells tasks which terms to count.
FILTER_BITS = 24
# 12 keys of 5 sketch values: of two documents at 80 % similarity, 99 in 100 share one, at
# 30 % similarity 3 in 100.
COPY_KEYS, KEY_VALUES = 12, 5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[A-Za-z\x80-\U0010ffff]{3,}")
_TERM_BYTE = np.zeros(256, dtype=bool)
_TERM_BYTE[0x41:0x5B] = _TERM_BYTE[0x61:0x7B] = _TERM_BYTE[0x80:] = True


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in _DOMAIN.finditer(text):
        before = text[free : m.start()]
        start = free + len(before.rstrip(_LOCAL))
        if start < m.start():
            yield start, m.end()
            free = m.end()
        else:
            free = max(free, m.start())


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what has the form of personal data, in code points.
    Kinds count from 0 in the order of ``KINDS``; spans are sorted by kind, start."""
    found = []
    if "@" in text:
        found += [(0, a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split(".")):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    found.append((2, *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                    found.append((3, *m.span()))
    return found


def _terms(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """(start, end) of the terms of a text outside its entities."""
    found, free = [], 0
    for start, end in [*sorted((a, b) for _, a, b in spans), (len(text), len(text))]:
        if free < start:
            found += [m.span() for m in _TERM.finditer(text, free, start)]
        free = max(free, end)
    return found


def _neighbours(text: str, spans: list[tuple[int, int, int]], words: int) -> set[tuple[str, str]]:
    """(entity, term) for the ``words`` terms nearest to each entity on either side, however
    far away they are."""
    if not spans:
        return set()
    terms = _terms(text, spans)
    starts = [a for a, _ in terms]
    near = set()
    for _, start, end in spans:
        left, right = bisect_left(starts, start), bisect_left(starts, end)
        near |= {(text[start:end], text[a:b].lower()) for a, b in terms[max(0, left - words) : left] + terms[right : right + words]}
    return near


_SPAN = "struct<kind:int,start:int,stop:int>"
_FOUND = (
    f"doc_id long, key long, spans array<{_SPAN}>, "
    "near array<struct<entity:string,term:string>>, copy_keys array<long>"
)


def _copy_keys(texts: pa.Array) -> pa.Array:
    """Keys of each text, at least one of which it shares with its near copies; none for
    texts without words."""
    values, count = shingle_sets(split_words(texts), SHINGLE_WORDS)
    sketch = sketch_sets(values, count, COPY_KEYS * KEY_VALUES)
    keys = np.zeros((len(texts), COPY_KEYS), np.uint64)
    for k in range(KEY_VALUES):
        keys = mix(keys + sketch[:, k::KEY_VALUES] + np.arange(COPY_KEYS, dtype=np.uint64))
    return list_column(pa.array(keys[count > 0].ravel().view(np.int64)), np.where(count > 0, COPY_KEYS, 0))


def _scan(words: int, has_copies: bool):
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
    near = pa.struct([("entity", pa.string()), ("term", pa.string())])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, texts in text_blocks(batch.column("text")):
            own = batch.slice(row, len(texts))
            found, around = [], []
            for text in texts.to_pylist():
                spans = find_personal_data(text)
                found.append([dict(zip(("kind", "start", "stop"), x)) for x in spans])
                around.append([dict(zip(("entity", "term"), x)) for x in _neighbours(text, spans, words)])
            keys = _copy_keys(texts) if has_copies else pa.array([[]] * len(texts), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("key"), pa.array(found, pa.list_(span)), pa.array(around, pa.list_(near)), keys],
                names=["doc_id", "key", "spans", "near", "copy_keys"],
            )

    return run


def _cells(texts: pa.Array) -> tuple:
    """The words of some texts, and the place in the filter of each in lower case."""
    block = split_words(texts, _TERM_BYTE)
    hashes = block.hashes(LOWER_ASCII)
    beyond = np.concatenate([[0], np.cumsum(block.data >= 0x80)])
    wide = np.flatnonzero(beyond[block.ends] > beyond[block.starts])
    if len(wide):
        # Letters outside ASCII are lowered word by word, as they are in terms.
        _, first, which = np.unique(hashes[wide], return_index=True, return_inverse=True)
        spans = zip(block.starts[wide[first]].tolist(), block.ends[wide[first]].tolist())
        lower = [block.data[a:b].tobytes().decode().lower() for a, b in spans]
        hashes[wide] = split_words(pa.array(lower, pa.large_string()), _TERM_BYTE).hashes(LOWER_ASCII)[which]
    return block, (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _term_filter(terms: DataFrame) -> bytes:
    """Bits that are set for every term: a table of fixed size, however many there are."""

    def bits(rows) -> Iterator[bytes]:
        flags = np.zeros(1 << FILTER_BITS, bool)
        for r in rows:
            flags[_cells(pa.array([r[0]], pa.large_string()))[1]] = True
        yield np.packbits(flags).tobytes()

    either = lambda a, b: (np.frombuffer(a, np.uint8) | np.frombuffer(b, np.uint8)).tobytes()
    return terms.rdd.mapPartitions(bits).treeAggregate(bytes(1 << FILTER_BITS >> 3), either, either)


def _count_terms(shared):
    """For each term that passes the filter, the summed ``times`` of the texts with it."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(np.frombuffer(shared.value, np.uint8)).view(bool)
        counts: dict[str, int] = {}
        for row, texts in text_blocks(batch.column("text")):
            times = batch.column("times").slice(row, len(texts)).to_pylist()
            block, cells = _cells(texts)
            hit = np.flatnonzero(flags[cells])
            doc, raw = block.doc_of_word()[hit].tolist(), block.data.tobytes()
            for d, term in {(d, raw[a:b].decode().lower()) for d, a, b in zip(doc, block.starts[hit], block.ends[hit])}:
                counts[term] = counts.get(term, 0) + times[d]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["term", "times"]
        )

    return run


def _places(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Where the ``terms`` of each text stand in it."""
    found = []
    for text, terms in zip(batch.column("text").to_pylist(), map(set, batch.column("terms").to_pylist())):
        places = [x for x in _terms(text, find_personal_data(text)) if text[slice(*x)].lower() in terms]
        found.append([{"kind": KINDS.index("term"), "start": a, "stop": b} for a, b in places])
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
    yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.list_(span))], names=["key", "terms"])


def _copies(base: DataFrame) -> DataFrame:
    """row and key of the documents that share a copy key with an earlier row. The others
    are the first with each of their keys."""
    keyed = base.where("size(copy_keys) > 0")
    firsts = keyed.select("row", F.explode("copy_keys").alias("copy_key")).groupBy("copy_key").agg(F.min("row").alias("row"))
    originals = firsts.groupBy("row").agg(F.count("*").alias("n")).where(F.col("n") == COPY_KEYS)
    return keyed.select("row", "key").join(originals, "row", "left_anti")


def personal_data(
    docs: DataFrame,
    context_words: int = CONTEXT_WORDS,
    min_docs: int = MIN_DOCS,
    max_disclosure: float = MAX_DISCLOSURE,
    has_copies: bool = True,
) -> DataFrame:
    """Find personal data in ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, ``key`` (hash of doc_id and text) and
    ``spans``, an array of (kind, start, stop) sorted by kind and start. Kinds index
    ``KINDS``; positions count code points, ``stop`` is exclusive. Spans of different
    kinds may overlap.

    Each group of near copies counts once; where ``docs`` are known to hold none,
    ``has_copies=False`` saves looking for them.

    Null and empty texts have no spans. Repeated rows get equal answers and count once. An
    empty table gives an empty result; other columns are ignored.
    """
    read = text_with_key(docs)
    scanned = read.mapInArrow(per_batch(_scan(context_words, has_copies)), _FOUND)
    base = staged(scanned.withColumn("row", F.monotonically_increasing_id()), "personal")
    only_spans = base.select("doc_id", "key", "spans")
    near = base.select("row", "key", F.inline("near"))
    if near.isEmpty():
        return only_spans
    copies = staged(_copies(base), "copies")
    total = base.count() - copies.count()

    def reveals(with_term: str) -> F.Column:
        """Whether a term in so many documents discloses too much of its entity."""
        shared = F.log(F.col("together") * total / (F.col(with_term) * F.col("with_entity")))
        return (shared >= max_disclosure * F.log(total / F.col("with_entity"))) & (F.col("with_entity") < total)

    met = near.join(copies, "row", "left_anti").select("row", "entity", "term").distinct()
    pairs = met.groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= min_docs)
    entities = met.select("row", "entity").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    # A term is in at least as many documents as it has beside entities, which rules out
    # most terms before any text is read again.
    beside = met.select("row", "term").distinct().groupBy("term").agg(F.count("*").alias("beside"))
    pairs = staged(pairs.join(entities, "entity").join(beside, "term").where(reveals("beside")), "pairs")
    if pairs.isEmpty():
        return only_spans
    shared = docs.sparkSession.sparkContext.broadcast(_term_filter(pairs.select("term").distinct()))
    # Terms are counted in all texts, and those of copies are taken off again.
    again = copies.groupBy("key").agg((-F.count("*")).alias("times"))
    copied = roughly_in(read.select("key", "text"), again, "key").join(again, "key").dropDuplicates(["key"])
    texts = read.select("text", F.lit(1).cast("long").alias("times")).union(copied.select("text", "times"))
    terms = texts.mapInArrow(per_batch(_count_terms(shared)), "term string, times long")
    terms = terms.groupBy("term").agg(F.sum("times").alias("with_term"))
    flagged = pairs.join(terms, "term").where(reveals("with_term")).select("entity", "term")
    # A term that gives an entity away does so wherever it stands in a text with the entity.
    wanted = near.select("key", "entity").distinct().join(flagged, "entity").groupBy("key").agg(F.collect_set("term").alias("terms"))
    wanted = staged(wanted, "revealing")
    where = roughly_in(read.select("key", "text"), wanted, "key").join(wanted, "key").dropDuplicates(["key"])
    added = where.mapInArrow(per_batch(_places), f"key long, terms array<{_SPAN}>")
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms"))
    return base.join(added, "key", "left").select("doc_id", "key", spans.alias("spans"))


def _mask(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    out = []
    for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
        parts, done = [], 0
        for s in sorted(spans or (), key=lambda s: (s["start"], -s["stop"])):
            if s["start"] >= done:
                parts += [text[done : s["start"]], f"<{KINDS[s['kind']]}>"]
            done = max(done, s["stop"])
        out.append(text if text is None or not done else "".join(parts) + text[done:])
    yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.string())], names=["row", "text"])


def without_personal_data(docs: DataFrame, **parameters) -> DataFrame:
    """``docs`` (doc_id, text) with each span of personal data replaced by its kind, as
    in ``<email>``: ``row`` (the other columns) and text.

    Of overlapping spans the one that starts first names the kind. Null texts stay
    null. For parameters and odd input see :func:`personal_data`."""
    found = personal_data(docs, **parameters).where("size(spans) > 0").select("key", "spans").dropDuplicates(["key"])
    return text_with_row(docs).join(found, "key", "left").mapInArrow(per_batch(_mask), with_row(docs, "text string"))


def _listed(spans: str) -> F.Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document of the folder's ``documents``: counts by kind, a
    digest of what has its form, and all spans."""
    found = personal_data(read_table(spark, folder, "documents"))
    found = found.withColumn("formed", F.filter("spans", lambda s: s["kind"] < KINDS.index("term")))
    counts = [
        F.expr(f"cast(size(filter(spans, s -> s.kind = {k})) as long)").alias(f"n_{name}")
        for k, name in enumerate(KINDS[:-1])
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_listed("formed"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )
