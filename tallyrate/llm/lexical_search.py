"""Ranked lexical search: the best documents for each of many texts.

A document's score for an item is the sum, over the item's terms that it holds, of a
weight by rarity times a share that grows with the term's frequency and falls with the
document's length. All documents are ranked, but few are scored:

1. One pass over the texts keeps, per document, the terms that any item asks for.
2. For an item, each of its terms sets a bit in the mask of every document that holds
   it. Documents with equal masks form a group, and a group can't score higher than the
   sum of the largest shares that its terms have anywhere in the batch.
3. Groups are scored by falling bound, until the next bound is below the lowest score
   among the best found so far. What is left can't change the result.

Items are sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrate.tables import read_table

from .stage import list_column, per_batch, staged, sum_by_doc
from .words import LOWER_ASCII, split_words, text_blocks

TOP = 10
# Terms of items that a task holds at a time, counted once for each item.
BLOCK_TERMS = 1 << 20
# Groups of documents that are scored before the next look at their bounds.
GROUPS_AT_ONCE = 64
# Bits of the filter that tells tasks which terms some item asks for.
FILTER_BITS = 24

# Terms are runs of ASCII letters, digits and bytes of characters beyond ASCII.
_IN_TERM = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _IN_TERM[_low : _high + 1] = True


def _term_lists(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text as hashes, how often each occurs, how many
    distinct ones there are per text and how many with repeats."""
    block = split_words(texts, _IN_TERM)
    terms, doc = block.hashes(LOWER_ASCII), block.doc_of_word()
    order = np.lexsort((terms, doc))
    terms, doc = terms[order], doc[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(terms)))
    return terms[at], times, np.bincount(doc[at], minlength=block.n_docs), np.diff(block.first)


def _cells(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _item_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, texts in text_blocks(batch.column("text")):
        terms, _, distinct, _ = _term_lists(texts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").slice(row, len(texts)), list_column(pa.array(terms.view(np.int64)), distinct)],
            names=["item_id", "terms"],
        )


def _asked_terms(shared):
    """Each document's length, and those of its terms that pass the filter."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        asked = np.unpackbits(np.frombuffer(shared.value, np.uint8)).view(bool)
        for row, texts in text_blocks(batch.column("text")):
            terms, times, distinct, length = _term_lists(texts)
            hit = asked[_cells(terms)]
            count = sum_by_doc(hit, np.concatenate([[0], np.cumsum(distinct)]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, len(texts)),
                    pa.array(length, pa.int64()),
                    list_column(pa.array(terms[hit].view(np.int64)), count),
                    list_column(pa.array(times[hit], pa.int64()), count),
                ],
                names=["doc_id", "n", "terms", "times"],
            )

    return run


def _holders(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch hold each term."""
    terms, count = np.unique(batch.column("terms").flatten().to_numpy(), return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(count)], names=["term", "df"])


def _filter_of(terms: DataFrame) -> bytes:
    """Bits that are set for every term: a table of fixed size."""

    def bits(rows) -> Iterator[bytes]:
        flags = np.zeros(1 << FILTER_BITS, bool)
        for r in rows:
            flags[_cells(np.array([r[0]], np.int64).view(np.uint64))] = True
        yield np.packbits(flags).tobytes()

    either = lambda a, b: (np.frombuffer(a, np.uint8) | np.frombuffer(b, np.uint8)).tobytes()
    return terms.rdd.mapPartitions(bits).treeAggregate(bytes(1 << FILTER_BITS >> 3), either, either)


def _masks(rows: list[np.ndarray], n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Group documents by the terms they hold: the number of each document's group, and
    which group holds which term. ``rows`` lists, per term, the documents with it."""
    group, held = np.zeros(n_docs, np.int64), []
    for low in range(0, len(rows), 64):
        mask = np.zeros(n_docs, np.uint64)
        for bit, docs in enumerate(rows[low : low + 64]):
            mask[docs] |= np.uint64(1 << bit)
        held.append(mask)
        _, mask = np.unique(mask, return_inverse=True)
        _, first, group = np.unique(group * (mask.max() + 1) + mask, return_index=True, return_inverse=True)
    held = [m[first] >> np.uint64(bit) & np.uint64(1) for m in held for bit in range(64)]
    return group, np.array(held[: len(rows)], bool)


class _Batch:
    """Documents of one batch, with a posting list for each term."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch.column("doc_id").to_numpy()
        lists = batch.column("terms")
        size = np.diff(lists.offsets.to_numpy())
        terms, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
        doc = np.repeat(np.arange(len(self.ids)), size)
        order = np.argsort(terms, kind="stable")
        terms, times, self.doc = terms[order], times[order], doc[order]
        self.share = (1_000_000_000 * times) // (1000 * times + 8 * batch.column("m").to_numpy()[self.doc])
        self.terms, self.begin = np.unique(terms, return_index=True)
        self.end = np.append(self.begin[1:], len(terms))
        self.most = np.maximum.reduceat(self.share, self.begin) if len(terms) else np.zeros(0, np.int64)

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` documents for some terms; what scores below
        ``least`` may be missing."""
        at = np.searchsorted(self.terms, terms)
        here = np.flatnonzero((at < len(self.terms)) & (weights > 0))
        here = here[self.terms[at[here]] == terms[here]]
        at, weights = at[here], weights[here]
        ids, scores = self.ids[:0], self.ids[:0]
        if not len(at):
            return ids, scores
        lists = [slice(self.begin[k], self.end[k]) for k in at]
        group, held = _masks([self.doc[x] for x in lists], len(self.ids))
        bound = (weights * self.most[at]) @ held
        order = np.argsort(-bound)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        place = place[group]
        done, step = 0, GROUPS_AT_ONCE
        while done < len(order) and bound[order[done]] >= max(least, 1):
            chosen = (place >= done) & (place < done + step)
            score = np.zeros(len(self.ids), np.int64)
            for x, weight in zip(lists, weights):
                rows = np.flatnonzero(chosen[self.doc[x]]) + x.start
                score[self.doc[rows]] += weight * self.share[rows]
            found = np.flatnonzero(score)
            ids, scores = _first(np.append(ids, self.ids[found]), np.append(scores, score[found]), top)
            if len(ids) == top:
                least = max(least, int(scores[-1]))
            done, step = done + step, 2 * step
        return ids, scores


def _first(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _search(shared, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            if not batch.num_rows:
                continue
            docs = _Batch(batch)
            for k, (_, terms, weights) in enumerate(items):
                ids, scores = best[k]
                more = docs.best(terms, weights, top, int(scores[-1]) if len(ids) == top else 0)
                best[k] = _first(np.append(ids, more[0]), np.append(scores, more[1]), top)
        for (item, _, _), (ids, scores) in zip(items, best):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)],
                    names=["item_id", "doc_id", "score"],
                )

    return run


def _blocks(items: DataFrame, block_terms: int) -> Iterator[list[tuple]]:
    """Items with their terms and weights, in lots of about ``block_terms`` terms."""
    lot, size = [], 0
    for r in items.toLocalIterator():
        lot.append((r.item_id, np.array(r.terms, np.int64), np.array(r.weights, np.int64)))
        size += len(r.terms)
        if size >= block_terms:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` best documents of ``docs`` (doc_id, text) for each of ``items``
    (item_id, text): item_id, rank (from 1), doc_id and score.

    A term in df of N documents weighs floor(1000 ln((2N + 2) / (2 df + 1))). In a
    document of n terms it adds its weight times 10^9 tf div (1000 tf + 8m), where m is
    10 + 90 n N div (terms of all documents). Only scores above 0 are listed; equal ones
    rank by doc_id.

    Null and empty texts have no terms and match nothing; they don't count towards N.
    Repeated documents are ranked as often as they occur. Rows of ``items`` that share an
    item_id are one item with the terms of all of them. Rows without id are left out.
    Empty tables give an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    schema = "item_id long, rank int, doc_id long, score long"
    text = F.col("text").cast("string").alias("text")
    asked = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), text)
    asked = asked.mapInArrow(per_batch(_item_terms), "item_id long, terms array<long>")
    asked = staged(asked.select("item_id", F.explode("terms").alias("term")).distinct(), "item-terms")
    shared = spark.sparkContext.broadcast(_filter_of(asked.select("term").distinct()))

    read = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), text)
    held = read.mapInArrow(per_batch(_asked_terms(shared)), "doc_id long, n long, terms array<long>, times array<long>")
    held = staged(held.where("n > 0"), "asked-terms")
    count, total = held.agg(F.count("*"), F.sum("n")).first()
    if not count:
        return spark.createDataFrame([], schema)

    holders = held.select("terms").mapInArrow(per_batch(_holders), "term long, df long")
    holders = holders.groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * count + 2) / (2 * F.col("df") + 1)))
    weighted = (
        asked.join(holders, "term")
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("pairs"))
        .select("item_id", F.col("pairs.term").alias("terms"), F.col("pairs.weight").alias("weights"))
    )
    length = F.expr(f"10 + (90BD * cast(n as decimal(19,0)) * {count}BD) div {total}BD").alias("m")
    measured = held.where("size(terms) > 0").select("doc_id", "terms", "times", length)
    found = None
    for lot in _blocks(weighted, block_terms):
        block = spark.sparkContext.broadcast(lot)
        best = measured.mapInArrow(_search(block, top), "item_id long, doc_id long, score long")
        found = found.union(best) if found else best
    if found is None:
        return spark.createDataFrame([], schema)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def run_lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best of the folder's ``documents`` for each ``benchmark`` item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
