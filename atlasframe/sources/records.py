"""Records of text files that may hold line breaks, read by many tasks from one file.

Spark cuts a text file into byte ranges at separators, but where a CSV value holds
a line break, or a collection of features fills one line, a range may begin in the
middle of a record.  A first pass notes what every range does to the state of a
reader, whether it stands inside quotes and how deep inside braces; that is a few
numbers for each range, from which the state at its start follows.  A second pass
then puts the records together, and joins those that several ranges share.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasframe.session import written_once


class Layout(NamedTuple):
    """How records end: at a ``separator`` outside quotes and ``depth`` braces deep.

    ``read`` takes a piece of text, without the separator that ends it, and whether it starts inside
    quotes and how deep; it returns both at its end, and where the last record opens in it, if one does.
    """

    separator: str
    depth: int
    read: Callable[[str, bool, int], tuple[bool, int, int | None]]


def _read_csv_line(text: str, quoted: bool, depth: int) -> tuple[bool, int, int | None]:
    return quoted ^ bool(text.count('"') & 1), depth, None


def _read_json_object(text: str, quoted: bool, depth: int) -> tuple[bool, int, int | None]:
    opened = None
    for mark in re.finditer(r'\\.|["{]', text, re.DOTALL):
        if mark[0] == '"':
            quoted = not quoted
        elif mark[0] == "{" and not quoted:
            opened = mark.start() if depth == 1 else opened
            depth += 1
    return quoted, depth - (not quoted), opened


#: Lines of a CSV file, with ``""`` for a quote inside a value, and objects one level inside a JSON object.
CSV_LINES = Layout("\n", 0, _read_csv_line)
JSON_MEMBERS = Layout("}", 1, _read_json_object)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The pieces of text of every byte range, which is named by file and first byte."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for name, group in groupby(rows, key=lambda row: (row[1], row[2])):
        yield name, (row[0] for row in group)


def _changes(pieces: DataFrame, layout: Layout) -> DataFrame:
    """For every range and either start, outside or inside quotes: the state at its end, and the depths at which records could end."""
    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), texts in _ranges(batches):
            states = [(False, 0), (True, 0)]
            ends: list[set[int]] = [set(), set()]
            for text in texts:
                states = [layout.read(text, *state)[:2] for state in states]
                for found, (quoted, depth) in zip(ends, states, strict=True):
                    if not quoted:
                        found.add(depth)
            yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "quoted": [state[0] for state in states],
                                               "depth": [state[1] for state in states], "ends": [sorted(found) for found in ends]}])

    return pieces.mapInArrow(note, "file string, start long, quoted array<boolean>, depth array<long>, ends array<array<long>>")


def _starts(changes: list[Any], layout: Layout) -> dict[tuple[str, int], tuple[bool, int, int | None]]:
    """State at the start of every range, and the range in which the record begins that is open there (none at a file's start)."""
    starts = {}
    for file, ranges in groupby(sorted(changes, key=lambda row: (row["file"], row["start"])), key=lambda row: row["file"]):
        quoted, depth, since = False, 0, None
        for row in ranges:
            starts[file, row["start"]] = quoted, depth, since
            if since is None or layout.depth - depth in row["ends"][quoted]:
                since = row["start"]
            quoted, depth = row["quoted"][quoted], depth + row["depth"][quoted]
    return starts


_PIECES = pa.schema([("file", pa.string()), ("since", pa.int64()), ("start", pa.int64()), ("first", pa.bool_()), ("text", pa.string())])
#: Characters of records handed back to Spark at a time.
BATCH = 1 << 22


def _put_together(batches: Iterator[pa.RecordBatch], layout: Layout, starts: dict[tuple[str, int], tuple[bool, int, int | None]]) -> Iterator[pa.RecordBatch]:
    """Whole records, and those that a range shares with others: these name the range in which they begin as ``since``."""
    for (file, start), texts in _ranges(batches):
        quoted, depth, since = starts[file, start]
        first = whole = since is None  # a file's first range begins with a record
        rows: list[dict[str, Any]] = []
        held: list[str] = []
        size = 0
        for text in texts:
            quoted, depth, opened = layout.read(text, quoted, depth)
            if opened is not None:
                held, text = [], text[opened:]
            held += text, layout.separator
            size += len(text) + 1
            if not quoted and depth == layout.depth:
                rows.append({"file": file, "since": None if whole else since, "start": start, "first": first, "text": "".join(held)})
                whole, first, since, held = True, False, start, []
                if size > BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _PIECES)
                    rows, size = [], 0
        if held:
            rows.append({"file": file, "since": start if since is None else since, "start": start, "first": first, "text": "".join(held)})
        yield pa.RecordBatch.from_pylist(rows, _PIECES)


def _pieces(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    lines = spark.read.option("lineSep", layout.separator).text(path)
    return lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def read_records(pieces: DataFrame, layout: Layout) -> DataFrame:
    """``record``, its text with the separator, and ``first``, whether its file begins with it.

    What follows the last whole record of a file comes as a record of its own.
    """
    starts = _starts(_changes(pieces, layout).collect(), layout)  # a row for each range, of some 128 MB
    found = written_once(pieces.mapInArrow(lambda batches: _put_together(batches, layout, starts),
                                           "file string, since long, start long, first boolean, text string"))
    shared = found.where("since is not null").groupBy("file", "since").agg(
        F.sort_array(F.collect_list(F.struct("start", "text"))).alias("parts"), F.max("first").alias("first"))
    return found.where("since is null").select(F.col("text").alias("record"), "first").unionByName(
        shared.select(F.array_join("parts.text", "").alias("record"), "first"))


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, header: bool, null: str) -> DataFrame:
    """Rows of a CSV file by position; values may hold line breaks, and ``""`` stands for a quote inside quotes.

    Empty fields and ``null`` are null, and quoted empty fields are empty text.  With ``header``, each file's first line is left out.
    """
    pieces = _pieces(spark, path, CSV_LINES)
    if header:
        lines = read_records(pieces, CSV_LINES).where(~F.col("first")).select("record")
    else:  # where quotes come in pairs on every line of a file, no value holds a line break, and lines are records
        unpaired = F.length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1
        broken = [row["file"] for row in pieces.where(F.contains("value", F.lit('"')) & unpaired).select("file").distinct().collect()]
        lines = pieces.where(~F.col("file").isin(broken)).select(F.col("value").alias("record"))
        if broken:
            lines = lines.unionByName(read_records(pieces.where(F.col("file").isin(broken)), CSV_LINES).select("record"))
    text = F.regexp_replace("record", r"\r?\n?\z", "")
    columns = ", ".join(f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}" for field in schema.fields)
    options = {"escape": '"', "nullValue": null, "multiLine": "true", "mode": "PERMISSIVE"}
    rows = lines.select(text.alias("text")).where("text <> ''")
    return rows.select(F.from_csv("text", columns, options).alias("row")).select("row.*")


def read_json_members(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The objects one level inside a file's JSON object, such as a collection's features, as rows of ``schema``."""
    return read_records(_pieces(spark, path, JSON_MEMBERS), JSON_MEMBERS).select(F.from_json("record", schema).alias("row")).select("row.*")
