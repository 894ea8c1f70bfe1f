"""Reading folders of landed files of any size, plain or gzip.

A data source turns the files into records small enough to handle:

* Text files come line by line. Large ones are cut into byte ranges that tasks read in
  parallel; a line belongs to the range it begins in. Line numbers follow from the line
  counts of the ranges before.
* JSON documents come piece by piece: an entry of a long list is a record, and an entry
  that is itself too long is cut once more. A decoder holds no more of a document than
  one such piece.

What a file is shows in its first bytes, not in its name. A document's ``head`` and a
text range's ``end`` are written last, so a file without them is broken, and whatever
came before the fault is left out by joining with them.

Files are opened with pyarrow, which reads local and mounted folders, S3, GCS, Azure and
HDFS.
"""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Bytes of plain text that a task reads, and of small files that it reads together.
RANGE_BYTES = 64 << 20
# Characters of a list entry above which it is cut.
PIECE_CHARS = 16 << 20
_CHUNK = 1 << 20
_BATCH_CHARS, _BATCH_ROWS = 4 << 20, 10_000

# file: path below the folder. kind: line, end (of a range of lines), head, item, group,
# split (an item without its longest list), entry (of that list) or fault. part: first
# byte of a range. item, pos: place in the list, the item's list or the range, from 0; for
# ``end`` pos counts the range's lines.
RECORDS = "file string, kind string, part long, item long, pos long, text string"
_ARROW = pa.schema(
    [("file", pa.string()), ("kind", pa.string()), ("part", pa.int64()), ("item", pa.int64()), ("pos", pa.int64()), ("text", pa.string())]
)

# Long lists at the top of a document: the kind of their entries, and the entries' own
# long list.
LONG_LISTS = {
    "in_network": ("item", "negotiated_rates"),
    "standard_charge_information": ("item", "standard_charges"),
    "provider_references": ("group", None),
}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant)


class JsonPieces:
    """One JSON document, read value by value from a text stream."""

    def __init__(self, stream: io.TextIOBase):
        self.stream, self.text, self.at, self.ended = stream, "", 0, False

    def _more(self) -> None:
        held = self.text[self.at :]
        added = self.stream.read(max(_CHUNK, len(held)))
        self.text, self.at, self.ended = held + added, 0, not added

    def peek(self) -> str:
        """The next character that isn't white space; empty at the end."""
        while True:
            while self.at < len(self.text) and self.text[self.at] in " \t\r\n":
                self.at += 1
            if self.at < len(self.text) or self.ended:
                return self.text[self.at : self.at + 1]
            self._more()

    def take(self, expected: str) -> str:
        found = self.peek()
        if not found or found not in expected:
            raise ValueError(f"{found!r} instead of one of {expected!r}")
        self.at += 1
        return found

    def value(self, limit: int | None = None) -> str | None:
        """The text of the next value; None if it is longer than ``limit`` characters,
        and then it is still to be read."""
        self.peek()
        while True:
            try:
                _, end = _DECODER.raw_decode(self.text, self.at)
                if end < len(self.text) or self.ended:
                    text, self.at = self.text[self.at : end], end
                    return text
            except json.JSONDecodeError as fault:
                # A fault close to the end of what has been read may be a cut value.
                cut = fault.msg.startswith("Unterminated string") or len(self.text[fault.pos :].strip()) < 12
                if self.ended or not cut:
                    raise
            if limit and len(self.text) - self.at > limit:
                return None
            self._more()

    def keys(self) -> Iterator[str]:
        """The keys of an object; each value must be read before the next key."""
        self.take("{")
        if self.peek() == "}":
            self.at += 1
            return
        while True:
            if self.peek() != '"':
                raise ValueError("a key must be text")
            key = json.loads(self.value())
            self.take(":")
            yield key
            if self.take(",}") == "}":
                return

    def entries(self) -> Iterator[int]:
        """The places of a list's entries, each of which must be read before the next."""
        self.take("[")
        if self.peek() == "]":
            self.at += 1
            return
        n = 0
        while True:
            yield n
            n += 1
            if self.take(",]") == "]":
                return


def _object(fields: list[tuple[str, str]]) -> str:
    return "{" + ",".join(f"{json.dumps(key)}:{text}" for key, text in fields) + "}"


def _split_item(pieces: JsonPieces, item: int, long_list: str) -> Iterator[tuple]:
    fields = []
    for key in pieces.keys():
        if key == long_list and pieces.peek() == "[":
            for n in pieces.entries():
                yield "entry", 0, item, n, pieces.value()
        else:
            fields.append((key, pieces.value()))
    yield "split", 0, item, 0, _object(fields)


def document_records(stream: io.TextIOBase, piece_chars: int = PIECE_CHARS) -> Iterator[tuple]:
    """(kind, part, item, pos, text) for each piece of a JSON document, its head last."""
    pieces, head = JsonPieces(stream), []
    for key in pieces.keys():
        kind, long_list = LONG_LISTS.get(key, (None, None))
        if kind and pieces.peek() == "[":
            for n in pieces.entries():
                text = pieces.value(piece_chars if long_list and pieces.peek() == "{" else None)
                if text is None:
                    yield from _split_item(pieces, n, long_list)
                else:
                    yield kind, 0, n, 0, text
        else:
            head.append((key, pieces.value()))
    if pieces.peek():
        raise ValueError("text after the document")
    yield "head", 0, 0, 0, _object(head)


def line_records(stream: io.RawIOBase, start: int, end: int | None) -> Iterator[tuple]:
    """The lines that begin from ``start`` on and before ``end``, without their LF or
    CRLF. The stream stands at ``start``, or one byte before it if that isn't 0."""
    at, held, n = start - 1 if start else 0, b"", 0
    skip = start > 0  # what is left of the line before
    while end is None or at < end:
        chunk = stream.read(_CHUNK)
        held += chunk
        *lines, rest = held.split(b"\n")
        for line in lines:
            if end is not None and at >= end:
                break
            at += len(line) + 1
            if skip:
                skip = False
                continue
            yield "line", start, 0, n, line.removesuffix(b"\r").decode("utf-8", "replace")
            n += 1
        held = rest
        if not chunk:
            if held and not skip and (end is None or at < end):
                yield "line", start, 0, n, held.decode("utf-8", "replace")
                n += 1
            break
    yield "end", start, 0, n, None


def _is_document(stream: io.BufferedIOBase) -> bool:
    """Whether the first character after a byte-order mark and white space is a brace."""
    start = stream.read(3).removeprefix(b"\xef\xbb\xbf").lstrip()
    while not start:
        more = stream.read(4096)
        if not more:
            return False
        start = more.lstrip()
    return start.startswith(b"{")


@dataclass
class _Ranges(InputPartition):
    """Ranges of files for one task: (path, first byte, byte after the last)."""

    ranges: list[tuple[str, int, int]]


class _Reader(DataSourceReader):
    def __init__(self, folder: str, range_bytes: int, piece_chars: int):
        self.folder, self.range_bytes, self.piece_chars = folder, range_bytes, piece_chars

    def partitions(self) -> list[_Ranges]:
        files, root = fs.FileSystem.from_uri(self.folder)
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        out, lot, size = [], [], 0
        for info in sorted((i for i in found if i.is_file), key=lambda i: i.path):
            for start in range(0, max(info.size, 1), self.range_bytes):
                end = min(start + self.range_bytes, info.size)
                if lot and size + end - start > self.range_bytes:
                    out.append(_Ranges(lot))
                    lot, size = [], 0
                lot.append((info.path, start, end))
                size += end - start
        return [*out, _Ranges(lot)]

    def _records(self, files: fs.FileSystem, path: str, start: int, end: int) -> Iterator[tuple]:
        with files.open_input_file(path) as raw:
            packed = raw.read(2) == b"\x1f\x8b"
            if packed and start:
                return  # whoever has its first byte reads a gzip file
            raw.seek(0)
            document = _is_document(gzip.GzipFile(fileobj=raw) if packed else raw)
            if document and start:
                return
            raw.seek(max(start - 1, 0))
            stream = gzip.GzipFile(fileobj=raw) if packed else raw
            if document:
                yield from document_records(io.TextIOWrapper(stream, "utf-8-sig", "replace", ""), self.piece_chars)
            else:
                yield from line_records(stream, start, None if packed else end)

    def read(self, partition: _Ranges) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(self.folder)
        rows, chars = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

        for path, start, end in partition.ranges:
            name = path[len(root.rstrip("/")) + 1 :]
            records = self._records(files, path, start, end)
            while True:
                try:
                    record = next(records, None)
                except (EOFError, gzip.BadGzipFile, zlib.error):
                    record = "fault", start, 0, 0, "invalid_gzip"
                except (ValueError, RecursionError):
                    record = "fault", start, 0, 0, "invalid_json"
                if record is None:
                    break
                rows.append((name, *record))
                chars += len(record[-1] or "")
                if chars > _BATCH_CHARS or len(rows) == _BATCH_ROWS:
                    yield batch()
                    rows, chars = [], 0
        if rows:
            yield batch()


class LandedFiles(DataSource):
    """``spark.read.format("landed_files").load(folder)``; see :data:`RECORDS`."""

    @classmethod
    def name(cls) -> str:
        return "landed_files"

    def schema(self) -> str:
        return RECORDS

    def reader(self, schema) -> DataSourceReader:
        sizes = (int(self.options.get(k, v)) for k, v in (("rangeBytes", RANGE_BYTES), ("pieceChars", PIECE_CHARS)))
        return _Reader(self.options["path"], *sizes)


def read_landed_files(spark: SparkSession, folder: str, **options: int) -> DataFrame:
    """Records of all files below ``folder``. ``rangeBytes`` and ``pieceChars`` bound
    what a task reads of a text file and holds of a document."""
    spark.dataSource.register(LandedFiles)
    return spark.read.format("landed_files").options(**options).load(folder)
