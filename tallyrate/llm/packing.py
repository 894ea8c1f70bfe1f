"""Packing tokenised documents into training sequences of fixed length.

Texts are tokenised, ended with a separator and, where longer than a sequence, cut.
Full pieces are sequences of their own. The others are dealt at random into groups of
bounded size, which tasks pack on their own: best fit in order of falling length
first, then a local search. It moves a piece, or exchanges one piece for one or for
two others, between sequences that aren't full, whenever this makes the fuller one
fuller; the emptier ones run dry and disappear. A group wastes about one sequence in
some thousands, so the result hardly depends on the number of groups.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyrate.tables import read_table

from .parts import PartCache, cut_texts, in_a_row, text_bytes
from .stage import per_batch, staged
from .words import WordBlock, text_blocks

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
GROUP_PIECES = 4000
# Parts that the tokeniser encodes at a time: it returns some hundred bytes for each token.
LOOK_UP_PARTS = 4096

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _sure(*ranges: tuple[int, int]) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


# First bytes of characters that can't be white space.
_SOLID = _sure((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))
_LETTER = _sure((0x41, 0x5A), (0x61, 0x7A))
_STOP = _sure((0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))


def _parts(texts: pa.Array) -> WordBlock:
    """Cut texts where the tokeniser always cuts: before a space with something after
    it, on either side of a line feed, and between a letter and a punctuation mark."""
    data = text_bytes(texts)
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        before, after = data[:-1], data[1:]
        cut[:-2] |= (before == 0x20) & _SOLID[after]
        cut[1:-1] |= ((before == 0x0A) & _SOLID[after]) | ((after == 0x0A) & _SOLID[before] & (before < 0x80))
        cut[1:-1] |= _LETTER[before] & _STOP[after]
    return cut_texts(texts, cut)


class _Encoder(PartCache):
    """Token ids of texts, with the tokeniser kept from task to task."""

    now: _Encoder | None = None

    def __init__(self, model: str):
        super().__init__()
        # A task has one core; threads of the tokeniser's own would only hold memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = model
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True

    @classmethod
    def of(cls, model: str) -> _Encoder:
        """The one of this worker process."""
        if cls.now is None or cls.now.model != model:
            cls.now = cls(model)
        return cls.now

    def look_up(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lots = [parts[k : k + LOOK_UP_PARTS] for k in range(0, len(parts), LOOK_UP_PARTS)]
        found = [in_a_row([e.ids for e in self.tokenizer.encode_batch_fast(x, add_special_tokens=False)]) for x in lots]
        ids, size = zip(*found)
        return np.concatenate(ids), np.concatenate(size)


def _tokenised(shared, size: int):
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder.of(shared.value)
        end = SEPARATOR.to_bytes(4, "little")
        for row, texts in text_blocks(batch.column("text")):
            docs = batch.column("doc_id").slice(row, len(texts)).to_pylist()
            ids, first = encoder.encode(_parts(texts))
            data, out = memoryview(ids.astype("<u4").tobytes()), []
            for doc, low, high in zip(docs, first[:-1].tolist(), first[1:].tolist()):
                n = high - low + 1
                cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    check = zlib.crc32(data[4 * (low + a) : 4 * min(low + b, high)])
                    out.append((doc, k, a, b - a, zlib.crc32(end, check) if b == n else check))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def _best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Each length, longest first, into the fullest bin that still takes it."""
    by_room: list[list[list[int]]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r: some bin has room r
    bins = []
    for n in sorted(lengths, reverse=True):
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = size, []
            bins.append(chosen)
        chosen.append(n)
        by_room[room - n].append(chosen)
        rooms |= 1 << (room - n)
    return bins


def _give(bins: list[list[int]], fill: list[int], a: int, size: int, stock: list[tuple[int, int]]) -> bool:
    """Make bin ``a`` fuller with one or two pieces of emptier bins, for nothing or for
    one of its own. Of the exchanges that raise the sum of squared fills, take the one
    that fills ``a`` most. ``stock`` lists the pieces of emptier bins as (length, bin)."""

    def largest(limit: int, skip: tuple[int, int] | None = None) -> tuple[int, int] | None:
        at = bisect_right(stock, (limit, len(bins)))
        while at and (stock[at - 1] == skip or fill[stock[at - 1][1]] > fill[a]):
            at -= 1
        return stock[at - 1] if at else None

    best, change = 0, None
    for out in {0, *bins[a]}:
        limit = out + size - fill[a]
        half = largest(limit // 2)
        for taken in ([largest(limit)], [half, half and largest(limit - half[0], half)]):
            if None in taken or sum(n for n, _ in taken) - out <= best:
                continue
            gain = sum(n for n, _ in taken) - out
            after = {a: fill[a] + gain}
            for n, b in taken:
                after[b] = after.get(b, fill[b]) - n
            after[taken[-1][1]] += out
            if sum(v * v - fill[b] ** 2 for b, v in after.items()) > 0 and max(after.values()) <= size:
                best, change = gain, (out, taken, after)
    if change is None:
        return False
    out, taken, after = change
    for n, b in taken:
        stock.pop(bisect_right(stock, (n, b)) - 1)
        bins[b].remove(n)
        bins[a].append(n)
    if out:
        bins[a].remove(out)
        bins[taken[-1][1]].append(out)
        insort(stock, (out, taken[-1][1]))
    for b, v in after.items():
        fill[b] = v
    return True


def pack(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of at most ``size`` that hold all ``lengths`` (each from 1 to ``size``). The
    search ends when no exchange is left, or when fewer bins can't hold them."""
    bins = _best_fit(lengths, size)
    least = max(-(-sum(lengths) // size), sum(2 * n > size for n in lengths))
    moved = True
    while moved and len(bins) > least:
        fill = [sum(b) for b in bins]
        part = sorted((k for k in range(len(bins)) if fill[k] < size), key=lambda k: -fill[k])
        stock = sorted((n, k) for k in part for n in bins[k])
        moved = False
        for k in part:
            # Fuller bins have had their turn; from here on they only keep what they have.
            for n in bins[k]:
                stock.pop(bisect_right(stock, (n, k)) - 1)
            while bins[k] and fill[k] < size and _give(bins, fill, k, size, stock):
                moved = True
        bins = [b for b in bins if b]
    return bins


def _packed(size: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        by_length: dict[int, list[int]] = {}
        lengths = table.column("length").to_pylist()
        for row, n in enumerate(lengths):
            by_length.setdefault(n, []).append(row)
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        for k, lot in enumerate(pack(lengths, size)):
            at = 0
            for n in lot:
                row = by_length[n].pop()
                sequence[row], offset[row] = (key[0].as_py() << 20) + 2 * k, at
                at += n
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence, pa.int64())).append_column(
            "offset", pa.array(offset, pa.int64())
        )

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (tokens of its document
    before it), length, ids_crc32 (of its token ids as little-endian 32-bit numbers),
    sequence_id and offset (its place there; pieces follow each other without gaps).
    Only documents longer than ``size`` are cut; their first piece takes what doesn't
    fill a sequence. ``tokenizer_file`` is read on the driver and sent to the tasks.

    Null and empty texts are a separator alone. Strings that name special tokens are
    ordinary text. Repeated rows are packed as often as they occur. An empty table
    gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = read.mapInArrow(per_batch(_tokenised(shared, size)), _PIECES)
    pieces = staged(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    part = pieces.where(F.col("length") < size)
    groups = part.count() // GROUP_PIECES + 1
    part = part.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).drop("row")
    full = pieces.where(F.col("length") == size)
    return (
        part.groupBy("group")
        .applyInArrow(_packed(size), f"{_PIECES}, sequence_id long, offset long")
        .union(full.select(*full.columns[:-1], (2 * F.col("row") + 1).alias("sequence_id"), F.lit(0).cast("long")))
    )


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``documents`` packed into sequences of 2,048 tokens, with the
    byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), vocabulary)
