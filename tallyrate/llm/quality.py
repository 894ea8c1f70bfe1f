"""Quality rules: text statistics and cross-document line frequency per host.

A line that stands in many different documents of one host is page furniture
(menus, notices, footers). Its words don't count as content, and a document that
has too little content left is rejected, like one that is too short or repeats
itself.

Copies of a document repeat all of its lines, which makes none of them furniture.
So besides the documents with a line, its surroundings are counted: a line counts
as furniture only if most of those documents differ in the line after it or in the
one before. Menus and footers have many lines, of which only the outer ones border on
something different. So furniture lines are passed over and the rest is judged again,
until nothing is added: a block is taken from its ends inwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrate.tables import read_table

from .stage import covered, list_column, per_batch, row_key, staged, sum_by_doc
from .words import IS_WORD, LOWER_ASCII, gram_hashes, gram_rows, mix, word_blocks

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# A line is furniture from this many documents of a host on, if at least the given
# share of them differ in what comes next to it on one side.
LINE_DOCS = 50
LINE_CONTEXT_SHARE = 0.5
# Share of its words that a document must keep without furniture lines.
MIN_CONTENT_SHARE = 0.3

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
# Lines are compared in lower case with every digit as 0.
_LINE_FOLD = LOWER_ASCII.copy()
_LINE_FOLD[0x30:0x3A] = 0x30

_FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SCHEMA = f"doc_id long, host string, key long, {_FIGURES}, lines array<struct<line:long,before:long,after:long,words:int>>"
_LINE = pa.struct([("line", pa.int64()), ("before", pa.int64()), ("after", pa.int64()), ("words", pa.int32())])


def _repeated_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    full = [x for x in lines if x.strip(b" \t\v\f\r")]
    return len(full) - len(set(full))


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words per document in windows that the document holds twice or more."""
    rows, count = gram_rows(first, REPEAT_WINDOW)
    if not len(rows):
        return np.zeros(len(first) - 1, np.int64)
    doc = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    keys = mix(gram_hashes(hashes, REPEAT_WINDOW)[rows] + doc)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    return sum_by_doc(covered(rows[order[twice]], REPEAT_WINDOW, len(hashes)), first)


def _lines(block, hashes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Each document's distinct lines with a word, in order: hash, hashes of the lines
    before and after (0 at the ends), and number of words."""
    breaks = np.flatnonzero(block.data == 0x0A)
    doc = block.doc_of_word()
    line = np.searchsorted(breaks, block.starts) + doc
    new = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if len(line) else np.zeros(0, np.int64)
    size = np.diff(np.concatenate([new, [len(line)]]))
    place = (np.arange(len(line)) - np.repeat(new, size)).astype(np.uint64)
    value = mix(np.add.reduceat(mix(hashes + place * np.uint64(0x9E3779B97F4A7C15)), new)) if len(new) else np.zeros(0, np.uint64)
    owner = doc[new]
    order = np.lexsort((np.arange(len(new)), value, owner))
    o, v = owner[order], value[order]
    once = np.flatnonzero(np.concatenate([[True], (o[1:] != o[:-1]) | (v[1:] != v[:-1])])) if len(order) else order
    words = np.add.reduceat(size[order], once) if len(once) else np.zeros(0, np.int64)
    pick = order[once]
    back = np.argsort(pick)
    pick, words = pick[back], words[back]
    found = value[pick].view(np.int64)
    before, after = np.zeros_like(found), np.zeros_like(found)
    together = owner[pick][1:] == owner[pick][:-1]
    before[1:][together] = found[:-1][together]
    after[:-1][together] = found[1:][together]
    rows = pa.StructArray.from_arrays(
        [pa.array(found), pa.array(before), pa.array(after), pa.array(words.astype(np.int32))], fields=list(_LINE)
    )
    return rows, np.bincount(owner[pick], minlength=block.n_docs)


def _figures(batch: pa.RecordBatch):
    for row, block in word_blocks(batch.column("text")):
        data, offsets = block.data, block.offsets
        raw = data.tobytes()
        letters = IS_WORD[data] & ((data & 0xC0) != 0x80)
        lines, count = _lines(block, block.hashes(_LINE_FOLD))
        own = batch.slice(row, block.n_docs)
        yield pa.RecordBatch.from_arrays(
            [
                own.column("doc_id"),
                own.column("host"),
                own.column("key"),
                pa.array(np.diff(block.first)),
                pa.array(sum_by_doc(letters, offsets)),
                pa.array(sum_by_doc(_SYMBOL[data], offsets)),
                pa.array([_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64()),
                pa.array(_repeated_words(block.hashes(), block.first)),
                list_column(lines, count),
            ],
            names=["doc_id", "host", "key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"],
        )


def _varied(lines: DataFrame, share: float) -> DataFrame:
    """(host, line) of ``lines`` that have different neighbours on one side in at least
    ``share`` of their documents. At the end of a text the other side counts."""
    ahead = F.when(F.col("after") != 0, F.col("after")).otherwise(F.col("before"))
    behind = F.when(F.col("before") != 0, F.col("before")).otherwise(F.col("after"))
    sides = [F.struct(F.lit(k).alias("side"), c.alias("context")) for k, c in enumerate((ahead, behind))]
    return (
        lines.select("host", "line", "docs", F.inline(F.array(*sides)))
        .groupBy("host", "line", "docs", "side")
        .agg(F.countDistinct("context").alias("contexts"))
        .where(F.col("contexts") >= share * F.col("docs"))
        .select("host", "line")
        .distinct()
    )


def _past(lines: DataFrame, furniture: DataFrame) -> DataFrame:
    """The ``lines`` that aren't ``furniture``, with the nearest others as neighbours."""
    marked = lines.join(furniture.withColumn("known", F.lit(True)), ["host", "line"], "left")
    for side, step, order in (("after", 1, F.desc("place")), ("before", -1, F.asc("place"))):
        way = Window.partitionBy("row").orderBy(order)
        beside = (F.lag("place").over(way) == F.col("place") + step) & F.lag("known").over(way)
        marked = marked.withColumn("stop", F.when(~F.coalesce(beside, F.lit(False)), F.col(side)))
        marked = marked.withColumn(side, F.last("stop", ignorenulls=True).over(way.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.where("known is null").drop("known", "stop")


def _furniture(lines: DataFrame, share: float) -> DataFrame:
    """(host, line) of the furniture among ``lines``, which all are frequent. There are
    half as many turns as the longest block has lines."""
    found = staged(_varied(lines, share), "furniture")
    more = found
    while not more.isEmpty():
        more = staged(_varied(_past(lines, found), share), "furniture")
        found = found.union(more)
    return found


def quality_verdicts(
    docs: DataFrame,
    line_docs: int = LINE_DOCS,
    context_share: float = LINE_CONTEXT_SHARE,
    content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Judge each document of ``docs`` (doc_id, text, source as its host).

    Returns one row per input row: doc_id, ``key`` (hash of doc_id and text), the text
    figures, ``furniture_words`` (words in lines that are furniture on the host),
    ``base_failed`` (under 10 words, or over 20 % of the words in repeated 5-word
    windows) and ``kept``.

    Null and empty texts have no words, so they fail. A null source is a host of
    its own. Repeated rows are separate documents that continue alike, so they
    don't turn their lines into furniture. An empty table gives an empty result;
    other columns are ignored.
    """
    read = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        row_key(),
        F.col("text").cast("string").alias("text"),
    )
    base = staged(
        read.mapInArrow(per_batch(_figures), _SCHEMA).withColumn("row", F.monotonically_increasing_id()), "quality"
    )
    lines = base.select("row", "host", F.posexplode("lines").alias("place", "l")).select("row", "host", "place", "l.*")
    often = lines.groupBy("host", "line").agg(F.count("*").alias("docs")).where(F.col("docs") >= line_docs)
    lines = staged(lines.join(often, ["host", "line"]), "frequent-lines")
    furniture = _furniture(lines, context_share)
    lost = lines.join(furniture, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("furniture_words"))
    left = F.col("n_words") - F.col("furniture_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        base.drop("lines")
        .join(lost, "row", "left")
        .withColumn("furniture_words", F.coalesce("furniture_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= MIN_WORDS) & (left >= content_share * F.col("n_words")))
        .drop("row", "host")
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text figures and verdict of every document in the folder's ``documents``."""
    return quality_verdicts(read_table(spark, folder, "documents")).drop("key")
