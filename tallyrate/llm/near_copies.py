"""Near-duplicate documents by similarity of their word shingles.

1. Each document's set of shingles is sketched with *fast similarity sketching*: in
   every round each shingle falls into one random bin, and a bin keeps the smallest
   value of the first round that reaches it. After as many rounds as there are bins,
   each further round fills one bin from all shingles, so that none stays empty. The
   share of equal bins estimates the similarity of two sets.
2. Groups of bins make band keys. Documents that share one are candidates. They aren't
   all paired with each other: in turns, one of them is compared with the rest by
   fingerprint, those that resemble it are tied to it, and it leaves with those that are
   almost the same. A document that resembles one of the latter has been tied as well, so
   none loses a near copy.
3. Candidates connected by ties form a family. A family's texts meet in a task, where
   links are confirmed on the full sets. Large families are dealt out in blocks.

Documents with equal sets stand for each other from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.tables import read_table

from .components import components
from .stage import list_column, per_batch, roughly_in, row_key, staged, text_with_key, without
from .words import LOWER_ASCII, gram_hashes, gram_rows, mix, word_blocks

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# 40 keys of 6 bins: two sets at 80 % similarity share no key once in 190,000 pairs.
BANDS, BAND_BINS = 40, 6
BINS = BANDS * BAND_BINS
# Bits of 128 that may differ between the fingerprints of tied candidates: at 80 %
# similarity 12 are expected, and over 34 once in a billion.
MAX_BITS = 34
# Bits within which a document stands for another while ties are made.
SAME_BITS = 6
# Documents with one key that a task ties on its own.
TASK_ROWS = 100_000
# Texts of one family that a task compares with each other.
BLOCK_DOCS = 400
# Texts that every block of a large family is compared with first.
PIVOTS = 8

_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _bit_samples(count: int, bits: int) -> list[tuple[int, int]]:
    """Masks that pick ``bits`` of a fingerprint's two halves."""
    draw = np.random.default_rng(0)
    chosen = [sum(1 << int(b) for b in draw.permutation(126)[:bits]) for _ in range(count)]
    return [(c & (1 << 63) - 1, c >> 63) for c in chosen]


_SAMPLES = _bit_samples(40, 8)


def shingle_sets(block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document, sorted, and how many there are. A text
    of fewer than ``size`` words is one shingle."""
    hashes = block.hashes(LOWER_ASCII)
    rows, count = gram_rows(block.first, size)
    doc = np.repeat(np.arange(block.n_docs), count)
    values = gram_hashes(hashes, size)[rows] if len(rows) else np.zeros(0, np.uint64)
    words = np.diff(block.first)
    for n in range(1, size):
        short = np.flatnonzero(words == n)
        if len(short):
            doc = np.concatenate([doc, short])
            values = np.concatenate([values, gram_hashes(hashes, n)[block.first[short]]])
    order = np.argsort(values)
    order = order[np.argsort(doc[order].astype(np.uint32), kind="stable")]
    doc, values = doc[order], values[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (values[1:] != values[:-1])
    return values[new], np.bincount(doc[new], minlength=block.n_docs)


def sketch_sets(values: np.ndarray, count: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values per set; equal sets have equal rows."""
    sketch = np.full(len(count) * bins, _EMPTY)
    doc = np.repeat(np.arange(len(count)), count)
    for turn in range(2 * bins):
        if not len(values):
            break
        drawn = mix(values + np.uint64((turn + 1) * int(_STEP) % (1 << 64)))
        place = (drawn % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(sketch, doc * bins + place, (np.uint64(turn) << np.uint64(54)) | (drawn >> np.uint64(10)))
        open_sets = (sketch.reshape(-1, bins) == _EMPTY).any(axis=1)
        if not open_sets.all():
            stay = open_sets[doc]
            doc, values = doc[stay], values[stay]
    return sketch.reshape(-1, bins)


def _set_keys(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """64-bit hash of each set; 0 for empty sets."""
    out = np.zeros(len(count), np.uint64)
    full = np.flatnonzero(count)
    if len(full):
        begin = np.concatenate([[0], np.cumsum(count)[:-1]])[full]
        first = np.add.reduceat(mix(values), begin)
        second = np.bitwise_xor.reduceat(mix(values + _STEP), begin)
        out[full] = mix(first ^ mix(second + count[full].astype(np.uint64)))
    return out


def _sketches(size: int):
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, block in word_blocks(batch.column("text")):
            values, count = shingle_sets(block, size)
            sketch = sketch_sets(values, count)
            bands = np.zeros((block.n_docs, BANDS), np.uint64)
            for k in range(BAND_BINS):
                bands = mix(bands * _STEP + sketch[:, k::BAND_BINS] + np.arange(BANDS, dtype=np.uint64))
            bits = np.packbits((mix(sketch[:, :128]) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            full = np.where(count > 0, BANDS, 0)
            own = batch.slice(row, block.n_docs)
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("doc_id"),
                    own.column("key"),
                    pa.array(count),
                    pa.array(np.where(count > 0, _set_keys(values, count).view(np.int64), own.column("key").to_numpy())),
                    list_column(pa.array(bands[count > 0].ravel().view(np.int64)), full),
                    pa.array(np.ascontiguousarray(bits[:, 0])),
                    pa.array(np.ascontiguousarray(bits[:, 1])),
                ],
                names=["doc_id", "key", "n_shingles", "node", "bands", "bits1", "bits2"],
            )

    return run


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties (node, root) among the documents of each band. Rows come sorted by band."""

    def tie(band, node, bits1, bits2) -> Iterator[pa.RecordBatch]:
        # What ties connect so far: only ties between two groups are needed.
        group = np.arange(len(band))
        renamed = group.copy()
        while len(band):
            new = np.concatenate([[True], band[1:] != band[:-1]])
            starts, own = np.flatnonzero(new), np.cumsum(new) - 1
            first = starts[own]
            differ = np.bitwise_count((bits1 ^ bits1[first]).view(np.uint64)).astype(np.int64)
            differ += np.bitwise_count((bits2 ^ bits2[first]).view(np.uint64))
            # What resembles a leaving document is at most this much further from the first.
            further = np.maximum.reduceat(np.where(differ <= SAME_BITS, differ, 0), starts)[own]
            tied = (differ <= MAX_BITS + further) & (group != group[first])
            if tied.any():
                yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[first[tied]])], names=["node", "root"])
                renamed[group[tied]] = group[first[tied]]
                group = renamed[group]
            band, node, bits1, bits2, group = (x[differ > SAME_BITS] for x in (band, node, bits1, bits2, group))

    held = [np.zeros(0, np.int64)] * 4
    for batch in batches:
        held = [np.concatenate([x, batch.column(c).to_numpy()]) for x, c in zip(held, ("band", "node", "bits1", "bits2"))]
        # The last band may go on in the next batch.
        whole = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
        yield from tie(*(x[:whole] for x in held))
        held = [x[whole:] for x in held]
    yield from tie(*held)


def _ties(members: DataFrame, large: DataFrame) -> DataFrame:
    """Tie the ``members`` (band, node, bits1, bits2) of each band: (node, root).

    ``large`` lists the bands with too many members for one task. These are split by parts
    of the fingerprint first: 40 samples of 8 bits, of which near copies at 80 %
    similarity share one but for 1 pair in 100,000. What has a sample of bits in common
    goes to one task, each set of equal fingerprints as one row."""
    columns = ["node", "bits1", "bits2"]
    members = members.select("band", *columns)
    if large.isEmpty():
        return _dealt(members)
    members = staged(members, "members")
    in_large = members.join(large.select("band"), "band", "left_semi")
    same = staged(in_large.groupBy("band", "bits1", "bits2").agg(F.min("node").alias("root")), "fingerprints")
    equal = in_large.join(same, ["band", "bits1", "bits2"]).where("node != root").select("node", "root")
    samples = F.array(*[F.struct(F.lit(k), F.expr(f"bits1 & {a}L"), F.expr(f"bits2 & {b}L")) for k, (a, b) in enumerate(_SAMPLES)])
    split = same.select("band", F.col("root").alias("node"), "bits1", "bits2", F.explode(samples).alias("sample"))
    split = split.select(F.xxhash64("band", "sample").alias("band"), *columns)
    return _dealt(members.join(large.select("band"), "band", "left_anti").union(split)).union(equal)


def _dealt(members: DataFrame) -> DataFrame:
    dealt = members.repartition("band").sortWithinPartitions("band", "node")
    return dealt.mapInArrow(_tie, "node long, root long")


def _groups(nodes, values, count, old, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect what similarity connects among some sets: each set that isn't the
    smallest node of its group, with that node. Sets marked ``old`` are compared with
    the others only."""
    at = np.concatenate([[0], np.cumsum(count)])
    _, codes = np.unique(values, return_inverse=True)
    mark = np.zeros(len(codes) + 1, np.int64)
    root = nodes.copy()
    rest = np.arange(len(nodes))
    while len(rest):
        group, line, rest = [rest[0]], [rest[0]], rest[1:]
        while line and len(rest):
            x = line.pop()
            others = rest[~old[rest]] if old[x] else rest
            if not len(others):
                continue
            mine = codes[at[x] : at[x + 1]]
            mark[mine] = 1
            size = count[others]
            begin = np.concatenate([[0], np.cumsum(size)[:-1]])
            both = np.add.reduceat(mark[codes[np.arange(size.sum()) + np.repeat(at[others] - begin, size)]], begin)
            mark[mine] = 0
            near = others[100 * both >= percent * (size + count[x] - both)]
            group.extend(near)
            line.extend(near)
            rest = np.setdiff1d(rest, near, assume_unique=True)
        root[group] = nodes[group].min()
    apart = root != nodes
    return nodes[apart], root[apart]


def _confirm(size: int, percent: int):
    """Rows come sorted by (family, unit); each unit is compared on its own."""

    def compare(family: int, parts: list[tuple]) -> pa.RecordBatch:
        nodes, old, count, values = (np.concatenate(x) for x in zip(*parts))
        a, b = _groups(nodes, values, count, old, percent)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(a), family)), pa.array(a), pa.array(b)], names=["family", "node", "root"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            family, unit, node, old = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("family", "unit", "node", "old"))
            sets = [shingle_sets(block, size) for _, block in word_blocks(batch.column("text"))]
            values, count = (np.concatenate(x) for x in zip(*sets))
            ends = np.concatenate([[0], np.cumsum(count)])
            cuts = np.flatnonzero((family[1:] != family[:-1]) | (unit[1:] != unit[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if held and (family[a], unit[a]) != now:
                    yield compare(now[0], held)
                    held = []
                now = family[a], unit[a]
                held.append((node[a:b], old[a:b], count[a:b], values[ends[a] : ends[b]]))
        if held:
            yield compare(now[0], held)

    return run


def _compared(texts: DataFrame, units: DataFrame, size: int, percent: int) -> DataFrame:
    """What full sets connect within each unit: (family, node, root)."""
    rows = roughly_in(texts, units, "key").join(units, "key").select("family", "unit", "node", "old", "text")
    dealt = rows.repartition("family", "unit").sortWithinPartitions("family", "unit")
    return staged(dealt.mapInArrow(_confirm(size, percent), "family long, node long, root long"), "groups")


def _stragglers(large: DataFrame, roots: DataFrame) -> DataFrame:
    """Units that compare what isn't in a large family's largest group yet with the
    whole family."""
    now = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = now.groupBy("family", "root").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("family").agg(F.max(F.struct("n", "root")).alias("most")).select("family", "most.root")
    outside = now.join(largest, ["family", "root"], "left_anti")
    lots = outside.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("lots"))
    outside = (
        outside.join(lots, "family")
        .withColumn("lot", F.expr("pmod(xxhash64(node, 3), lots)"))
        .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .withColumn("old", F.lit(False))
    )
    whole = large.join(lots, "family").withColumn("lot", F.explode(F.expr("sequence(0L, lots - 1)")))
    whole = whole.withColumn("old", F.lit(True))
    unit = (F.col("lot") * F.col("blocks") + F.col("block")).alias("unit")
    columns = ["key", "node", "family", unit, "old"]
    return outside.select(columns).union(whole.select(columns))


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that links connect: two are
    linked if their sets of ``shingle_words``-word shingles, in ASCII lower case,
    share ``percent`` % of what either holds.

    Returns one row per input row: doc_id, ``key`` (hash of doc_id and text), ``group``
    (a number that its members share), n_shingles, component_id (smallest doc_id of its
    group) and kept (it is the one).

    Shorter texts are one shingle. Null texts and texts without words are linked with
    nothing and kept. Repeated rows get the same answer. Rows without doc_id take part
    but never name a group; a group of only such rows has no component_id and is kept.
    An empty table gives an empty result; other columns are ignored.
    """
    read = text_with_key(docs)
    sketches = read.mapInArrow(
        per_batch(_sketches(shingle_words)),
        "doc_id long, key long, n_shingles long, node long, bands array<long>, bits1 long, bits2 long",
    )
    base = staged(sketches, "sketches")
    members = base.select(F.explode("bands").alias("band"), "node", "bits1", "bits2")
    # Few keys are shared: find those first, so that the rest stays where it is.
    shared = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"))
    shared = staged(shared.where("low != high").select("band", "n"), "bands")
    stars = components(_ties(roughly_in(members, shared, "band"), shared.where(F.col("n") > TASK_ROWS)))
    families = stars.select("node", F.col("root").alias("family")).union(stars.select("root", "root").distinct())

    # Of documents with equal sets, one is compared and the smallest doc_id counts.
    sets = base.groupBy("node").agg(F.min("key").alias("key"), F.min("doc_id").alias("doc_id"))
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
    placed = staged(
        sets.join(families, "node").join(blocks, "family").withColumn("block", F.expr("pmod(xxhash64(node, 1), blocks)")),
        "families",
    )
    large = placed.where("blocks > 1")
    shown = (
        large.where(F.expr(f"pmod(xxhash64(node, 2), blocks * {BLOCK_DOCS // PIVOTS}) = 0"))
        .withColumn("unit", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .where("unit != block")
        .select("key", "node", "family", "unit", F.lit(True).alias("old"))
    )
    units = placed.select("key", "node", "family", F.col("block").alias("unit"), F.lit(False).alias("old")).union(shown)
    texts = read.select("key", "text")
    found = _compared(texts, units, shingle_words, percent)
    roots = found.select("node", "root")
    if not large.isEmpty():
        # The blocks of a large family are joined up, and what is left is compared again.
        split = large.select("family").distinct()
        joined = components(found.join(split, "family").select("node", "root"))
        more = _compared(texts, _stragglers(large, joined), shingle_words, percent).select("node", "root")
        roots = found.join(split, "family", "left_anti").select("node", "root").union(components(joined.union(more)))

    groups = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    answers = groups.join(named, "root").select("node", F.col("root").alias("group"), "component_id")
    return (
        base.select("doc_id", "key", "n_shingles", "node")
        .join(answers, "node")
        .select("doc_id", "key", "group", "n_shingles", "component_id")
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def without_near_copies(docs: DataFrame, **parameters) -> DataFrame:
    """Exactly one row of ``docs`` (doc_id, text) from each group of near copies: one with
    the smallest doc_id, or any if none has one. Of repeated rows one stays.

    For parameters and odd input see :func:`near_copy_groups`."""
    groups = staged(near_copy_groups(docs, **parameters).select("group", "doc_id", "key"), "near-copies")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    chosen = groups.groupBy("group").agg(F.min(order).alias("first")).select("first.key")
    kept = without(docs, groups.join(chosen, "key", "left_anti").select("key").distinct())
    repeated = groups.groupBy("key").count().where("count > 1").select("key")
    rows = kept.select(F.struct("*").alias("row"), row_key())
    once = rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return rows.join(repeated, "key", "left_anti").union(once).select("row.*")


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of the folder's ``documents`` on 4-word shingles."""
    return near_copy_groups(read_table(spark, folder, "documents"), shingle_words=4).drop("key", "group")
