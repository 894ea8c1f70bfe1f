"""Encoding texts into the subword pieces of a SentencePiece BPE model, and decoding them.

A text starts as single characters. Of all neighbours that make a piece together, those
whose piece the model ranks first are merged, the leftmost of equals, until no two make
a piece. Characters without a piece are spelled in bytes.

Texts of usual length are encoded word by word, each distinct word once.

Giant texts are cut into chunks of equal length, wherever that is, and solved as a path
problem. Two pieces may follow each other if the merges make just these two of their
joined text; this scores 0, and anything else minus infinity. Of all ways to cut a text
into pieces only the one that the merges give has score 0. The piece that lies at a border
of chunks is the state there, so a chunk is a small matrix of best scores from each state
at its start to each state at its end. Max-plus products of the matrices from the left and
from the right leave one state at every border, and between its two states each chunk is
traced on its own. No piece reaches from one word into the next, so all paths meet there,
and only the broken words at a chunk's ends have to be searched.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyrate.tables import read_table

from .parts import PartCache, cut_texts, in_a_row, text_bytes
from .stage import list_column, per_batch, staged, with_row
from .words import text_blocks

CHUNK_CHARS = 20_000
DECODE_ROWS = 100
# Pairs of pieces of which a worker remembers whether they may follow each other.
PAIRS_KNOWN = 1_000_000

# A word begins with the first of its spaces.
_WORD_START = re.compile("[^ ](?= )")


@dataclass
class Pieces:
    """Vocabulary: rank (lowest first) and id of each piece, ids of single bytes, all
    texts, and the length of the longest piece."""

    known: dict[str, tuple[float, int]]
    byte_ids: list[int]
    texts: list[bytes]
    longest: int

    def ids_of(self, part: str) -> list[int]:
        """The id of a piece; a character without one is spelled in bytes."""
        found = self.known.get(part)
        return [found[1]] if found else [self.byte_ids[x] for x in part.encode()]


def read_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with byte fallback. Its space mark becomes a space."""
    model = SentencePieceProcessor(model_file=model_file)
    known, byte_ids, texts = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            piece = piece.replace("▁", " ")
            known[piece] = (-model.get_score(i), i)
            texts.append(piece.encode())
    return Pieces(known, byte_ids, texts, max(map(len, known), default=1))


def merge_pieces(text: str, pieces: Pieces) -> list[str]:
    """The pieces that the model's merges make of ``text``."""
    find, n = pieces.known.get, len(text)
    parts, before, after = list(text), list(range(-1, n - 1)), list(range(1, n + 1))
    # Possible merges: rank, place of the left part, of the right part, merged length.
    merges = [(found[0], k, k + 1, 2) for k in range(n - 1) if (found := find(text[k : k + 2]))]
    heapify(merges)
    while merges:
        _, a, b, size = heappop(merges)
        # A part that was merged since is empty or longer.
        if not parts[a] or not parts[b] or len(parts[a]) + len(parts[b]) != size:
            continue
        parts[a] += parts[b]
        parts[b] = ""
        left, right = before[a], after[b]
        after[a] = right
        if right < n:
            before[right] = a
            if found := find(parts[a] + parts[right]):
                heappush(merges, (found[0], a, right, size + len(parts[right])))
        if left >= 0 and (found := find(parts[left] + parts[a])):
            heappush(merges, (found[0], left, a, size + len(parts[left])))
    return [part for part in parts if part]


class _Words(PartCache):
    """Pieces of texts, word by word: no piece has a space after another character.
    Line feeds stand alone where no piece has them."""

    now: _Words | None = None

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces
        self.lines_apart = not any("\n" in p for p in pieces.known)

    @classmethod
    def of(cls, shared) -> _Words:
        if cls.now is None or cls.now.pieces is not shared.value:
            cls.now = cls(shared.value)
        return cls.now

    def look_up(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return in_a_row([[i for x in merge_pieces(p, self.pieces) for i in self.pieces.ids_of(x)] for p in parts])

    def segment(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        if self.lines_apart:
            feed = data == 0x0A
            cut[:-1] |= feed
            cut[1:] |= feed
        return self.encode(cut_texts(texts, cut))


class Chunk:
    """A stretch of a longer text, from ``start`` to ``end`` of its ``length`` characters.

    ``text`` is the stretch with as much around it as a piece can reach. Pieces are given by
    their place in the whole text: (first character, character after the last)."""

    follows: dict[tuple[str, str], bool] = {}

    def __init__(self, start: int, end: int, length: int, text: str, pieces: Pieces):
        self.start, self.end, self.length, self.text, self.pieces = start, end, length, text, pieces
        self.offset = max(0, start - pieces.longest)

    def _piece(self, start: int, end: int) -> str:
        return self.text[start - self.offset : end - self.offset]

    def _from(self, start: int) -> list[tuple[int, int]]:
        """All pieces that begin at a place; any single character is one."""
        ends = range(start + 2, min(start + self.pieces.longest, self.length) + 1)
        return [(start, start + 1), *((start, end) for end in ends if self._piece(start, end) in self.pieces.known)]

    def _may_follow(self, before: tuple[int, int], after: tuple[int, int]) -> bool:
        if before[0] == before[1]:
            return True  # the start of the text or of a word
        pair = self._piece(*before), self._piece(*after)
        known = Chunk.follows.get(pair)
        if known is None:
            if len(Chunk.follows) > PAIRS_KNOWN:
                Chunk.follows.clear()
            known = Chunk.follows[pair] = merge_pieces("".join(pair), self.pieces) == list(pair)
        return known

    def states(self) -> list[tuple[int, int]]:
        """The pieces that may lie at the chunk's start: they begin before it and don't end
        before it."""
        if self.start == 0:
            return [(0, 0)]
        first = range(max(0, self.start - self.pieces.longest), self.start)
        return [p for k in first for p in self._from(k) if p[1] >= self.start]

    def _walk(self, ending: dict[int, dict], start: int, end: int) -> dict:
        """Continue paths of score 0 with pieces that begin from ``start`` on and before
        ``end``. ``ending`` holds their last pieces by where they end, each with its sources
        as bits, and is brought up to date. Returns the piece before each new one."""
        back = {}
        for place in range(start, end):
            before = ending.pop(place, None)
            if not before:
                continue
            for piece in self._from(place):
                sources = 0
                for other, bits in before.items():
                    if self._may_follow(other, piece):
                        sources |= bits
                        back[piece] = other
                if sources:
                    ending.setdefault(piece[1], {})[piece] = sources
        return back

    def _borders(self) -> tuple[int, int] | None:
        """Where the first and the last word begin in the chunk, if any does."""
        found = [m.start() + 1 for m in _WORD_START.finditer(self._piece(max(self.start - 1, self.offset), self.end))]
        shift = max(self.start - 1, self.offset)
        return (found[0] + shift, found[-1] + shift) if found else None

    def reach(self, states: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """The states at the end that paths of score 0 lead to from ``states`` at the start,
        each with the places of these as bits."""
        ending: dict[int, dict[tuple[int, int], int]] = {}
        for k, piece in enumerate(states):
            ending.setdefault(piece[1], {})[piece] = 1 << k
        start = self.start
        if borders := self._borders():
            first, start = borders
            self._walk(ending, self.start, first)
            sources = 0
            for bits in ending.get(first, {}).values():
                sources |= bits
            ending = {start: {(start, start): sources}}
        self._walk(ending, start, self.end)
        last = {piece: bits for group in ending.values() for piece, bits in group.items()}
        return {p: bits for p, bits in last.items() if self.end < self.length or p[1] == self.length}

    def _path(self, state: tuple[int, int], end: int, last: tuple[int, int] | None = None) -> list[int]:
        """Ids of the pieces from ``state`` up to ``last``, or up to the one that ends at
        ``end``."""
        ending = {state[1]: {state: 1}}
        back = self._walk(ending, state[1], end)
        if last is None:
            (last,) = ending[end]
        found = []
        while last != state:
            found.append(last)
            last = back[last]
        return [i for piece in reversed(found) for i in self.pieces.ids_of(self._piece(*piece))]

    def trace(self, state: tuple[int, int], last: tuple[int, int], words: _Words) -> list[int]:
        """Ids of the pieces that begin in the chunk, between its states at both ends."""
        borders = self._borders()
        if not borders:
            return self._path(state, self.end, last)
        first, start = borders
        middle, _ = words.segment(pa.array([self._piece(first, start)], pa.large_string()))
        return [*self._path(state, first), *middle.tolist(), *self._path((start, start), self.end, last)]


def _cut(size: int, around: int):
    """Chunks of ``size`` characters, with what lies ``around`` them."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
            text = " " + text.as_py()
            for start in range(0, len(text), size):
                end = min(start + size, len(text))
                part = text[max(0, start - around) : end + around]
                values = [row, start, end, len(text), part]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=["row", "start", "end", "length", "text"])

    return run


_CHUNK = "row long, start long, end long, length long, text string"
_STATE = "struct<first:long,last:long>"


def _chunks_of(batch: pa.RecordBatch, shared) -> Iterator[tuple[dict, Chunk]]:
    for r in batch.to_pylist():
        yield r, Chunk(r["start"], r["end"], r["length"], r["text"], shared.value)


def _matrices(shared):
    """For each chunk, from which state to which a path of score 0 leads."""
    kind = pa.list_(pa.list_(pa.int64()))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for r, chunk in _chunks_of(batch, shared):
            states = chunk.states()
            moves = [[*states[k], *piece] for piece, bits in chunk.reach(states).items() for k in range(len(states)) if bits >> k & 1]
            columns = [pa.array([r["row"]]), pa.array([r["start"]]), pa.array([moves], kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "start", "moves"])

    return run


def _states(table: pa.Table) -> pa.Table:
    """The states at both ends of each chunk of a text: those that products of the matrices
    from the left and from the right both reach."""
    table = table.sort_by("start")
    moves = [[((a, b), (c, d)) for a, b, c, d in m] for m in table.column("moves").to_pylist()]
    reached, after = {(0, 0)}, []
    for matrix in moves:
        reached = {y for x, y in matrix if x in reached}
        after.append(reached)
    ends, leading = [], after[-1]
    for matrix, reached in zip(reversed(moves), reversed(after)):
        (state,) = reached & leading
        ends.append(state)
        leading = {x for x, y in matrix if y == state}
    ends.reverse()
    columns = {"row": table.column("row"), "start": table.column("start")}
    for name, states in (("enter", [(0, 0), *ends[:-1]]), ("leave", ends)):
        columns[name] = pa.array([{"first": a, "last": b} for a, b in states], pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    return pa.table(columns)


def _traced(shared):
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for r, chunk in _chunks_of(batch, shared):
            enter, leave = ((r[s]["first"], r[s]["last"]) for s in ("enter", "leave"))
            ids = chunk.trace(enter, leave, _Words.of(shared))
            columns = [pa.array([r["row"]]), pa.array([r["start"]]), pa.array([ids], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "start", "ids"])

    return run


def _encoded(shared, *others: str):
    """The columns ``others`` and the ids of ``text``."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _Words.of(shared)
        for row, texts in text_blocks(batch.column("text")):
            ids, first = words.segment(texts)
            own = batch.slice(row, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*(own.column(c) for c in others), list_column(pa.array(ids.view(np.int32)), np.diff(first))], names=[*others, "ids"]
            )

    return run


def encode_subwords(docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Segment ``docs`` (doc_id, text) into pieces of the SentencePiece BPE model in
    ``model_file``, which is read on the driver and sent to the tasks.

    Returns one row per input row: doc_id, ``key`` (hash of the text) and ``ids``. Texts
    get a space in front, as the model's pieces expect. Characters without a piece are
    spelled in bytes, so that decoding gives back any text.

    Null and empty texts have no pieces. Repeated rows get equal answers. An empty table
    gives an empty result; other columns are ignored.
    """
    pieces = read_pieces(model_file)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("key"), text.alias("text"))
    usual = read.where(F.length("text") < chunk_chars).withColumn("text", F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise(""))
    whole = usual.mapInArrow(per_batch(_encoded(shared, "doc_id", "key")), "doc_id long, key long, ids array<int>")
    giant = staged(read.where(F.length("text") >= chunk_chars).withColumn("row", F.monotonically_increasing_id()), "giant")
    cut = giant.select("row", "text").mapInArrow(per_batch(_cut(chunk_chars, pieces.longest)), _CHUNK)
    chunks = staged(cut.repartition("row", "start"), "chunks")
    matrices = chunks.mapInArrow(per_batch(_matrices(shared)), "row long, start long, moves array<array<long>>")
    states = matrices.groupBy("row").applyInArrow(_states, f"row long, start long, enter {_STATE}, leave {_STATE}")
    traced = chunks.join(states, ["row", "start"]).mapInArrow(per_batch(_traced(shared)), "row long, start long, ids array<int>")
    joined = traced.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "ids"))).alias("parts"))
    long = giant.select("row", "doc_id", "key").join(joined, "row").select("doc_id", "key", F.flatten("parts.ids").alias("ids"))
    return whole.union(long)


def _texts(shared):
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value.texts, pa.large_binary())
        for start in range(0, batch.num_rows, DECODE_ROWS):
            own = batch.slice(start, DECODE_ROWS)
            lists = own.column("ids")
            spelled = pieces.take(lists.flatten())
            size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ends = np.frombuffer(spelled.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(size)])].tolist()
            data = memoryview(spelled.buffers()[2] or b"")
            texts = [str(data[a + 1 : b], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([own.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    return run


def decode_subwords(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts of what :func:`encode_subwords` returned: ``row`` (all columns but
    ``ids``) and text. Null or empty ``ids`` give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_pieces(model_file))
    others = encoded.drop("ids")
    row = F.struct(*[F.col(f"`{c}`") for c in others.columns]).alias("row")
    return encoded.select(row, "ids").mapInArrow(per_batch(_texts(shared)), with_row(others, "text string"))


def run_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document in the folder's ``documents``: their number, a digest,
    and whether decoding gives the text back. The model lies in the folder that
    TOKENIZER_DIR names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_subwords(read_table(spark, folder, "documents"), model_file)
    measured = encoded.withColumns({"n_pieces": F.size("ids").cast("long"), "ids_hash": F.xxhash64("ids")})
    exact = (F.xxhash64("text") == F.col("row.key")).alias("decoded_exactly")
    return decode_subwords(measured, model_file).select("row.doc_id", "row.n_pieces", "row.ids_hash", exact)
