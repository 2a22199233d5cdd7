"""Records of whole CSV files, plain or inside ZIP archives.

Ledger lines arrive one by one, but other deliveries are whole files whose quoted
fields may hold line breaks.  Such a file can only be cut into records from its
start, so each is read by the task that scans it: a first pass over its bytes
settles the encoding (and finds broken archives before any record is returned), a
second one streams the records.  Every file finds its columns by its own header.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 8192
BOM = b"\xef\xbb\xbf"

# Takes trimmed, upper-case header names; returns the positions that feed each column.
Layout = Callable[[list[str]], dict[str, list[int]]]

_FIXED = "path string, member string, record_no bigint, reason string, fields array<string>"


def _sources(path: str, content: bytes, every_member: bool) -> Iterator[tuple[str, Callable[[], io.IOBase]]]:
    """Name and opener of each CSV file in a delivered file."""
    if path.lower().endswith(".csv"):
        yield "", lambda: io.BytesIO(content)
    elif path.lower().endswith(".zip"):
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = [n for n in archive.namelist() if n.lower().endswith(".csv")]
        for name in names if every_member else names[:1]:
            yield name, lambda name=name: archive.open(name)


def _encoding(source: io.IOBase) -> str:
    decoder, valid = codecs.getincrementaldecoder("utf-8")(), True
    while chunk := source.read(1 << 20):
        try:
            valid = valid and decoder.decode(chunk) is not None
        except UnicodeDecodeError:
            valid = False
    try:
        decoder.decode(b"", final=valid)
    except UnicodeDecodeError:
        valid = False
    return "utf-8" if valid else "latin-1"


def _records(source: io.IOBase, encoding: str) -> Iterator[list[str | None]]:
    """Fields of each record that is not a blank line; an empty field without quotes is None."""
    buffered = io.BufferedReader(source)
    if buffered.peek(3)[:3] == BOM:
        buffered.read(3)
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(buffered, encoding, newline="")
    return (r for r in csv.reader(text, delimiter=";", quoting=csv.QUOTE_NOTNULL) if r)


def _rows(path: str, content: bytes, layout: Layout, columns: list[str], required: list[str], every_member: bool) -> Iterator[tuple]:
    nothing = [None] * len(columns)
    try:
        found = [(name, opened, _encoding(opened())) for name, opened in _sources(path, content, every_member)]
    except Exception as error:  # whatever is wrong with a delivered archive, the others are still read
        yield path, None, None, f"unreadable: {type(error).__name__}: {error}", None, *nothing
        return
    if not found:
        yield path, None, None, "no CSV file", None, *nothing
    for name, opened, encoding in found:
        records = _records(opened(), encoding)
        header = next(records, [])
        places = layout([(h or "").strip().upper() for h in header])
        missing = [c for c in required if not places.get(c)]
        if not header or missing:
            yield path, name, None, f"missing columns: {', '.join(missing)}" if header else "empty file", None, *nothing
            continue
        places = [places.get(c, []) for c in columns]
        number = 0
        for number, record in enumerate(records, start=1):
            if len(record) > len(header):
                yield path, name, number, "too many fields", record, *nothing
            else:
                yield path, name, number, None, None, *[
                    next((record[i] for i in at if i < len(record) and record[i]),
                         next((record[i] for i in at if i < len(record)), None)) for at in places]
        if not number:
            yield path, name, None, "no records", None, *nothing


def read_records(files: DataFrame, layout: Layout, columns: list[str], required: list[str] | None = None,
                 every_member: bool = False) -> DataFrame:
    """One row per record of ``files(path, content)``, plus one per file without records.

    Columns: ``path``, ``member`` (the file inside a ZIP, else empty), ``record_no``
    (from 1, after the header, blank lines not counted), ``reason``, ``fields`` and
    ``columns`` as strings.  A ``reason`` marks what gives no values: a record with
    more fields than the header, whose ``fields`` are kept, or, without a
    ``record_no``, a whole file.  Missing fields are null, empty ones too unless they
    stand in quotes.  A column fed by several header names takes its first value.

    Of a ZIP, the first CSV member is read, or ``every_member``.  Text is UTF-8 if
    all of a file's bytes are, else Latin-1.
    """
    required = columns if required is None else required
    schema = ", ".join([_FIXED, *[f"{c} string" for c in columns]])
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.list_(pa.string())] + [pa.string()] * len(columns)
    names = ["path", "member", "record_no", "reason", "fields", *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

        for path, content in ((r["path"], r["content"]) for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            for row in _rows(path, content, layout, columns, required, every_member):
                held.append(row)
                if len(held) >= BATCH_ROWS:
                    yield batch()
                    held = []
        if held:
            yield batch()

    return files.select("path", "content").mapInArrow(run, schema)


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``read_records`` output as records with values, rejected records and files without records."""
    good = records.filter(F.col("reason").isNull()).drop("reason", "fields")
    rejected = records.filter(F.col("reason").isNotNull() & F.col("record_no").isNotNull())
    silent = records.filter(F.col("record_no").isNull())
    return good, rejected.select("path", "member", "record_no", "reason", "fields"), silent.select("path", "member", "reason")
