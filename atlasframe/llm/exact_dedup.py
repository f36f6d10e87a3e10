"""Exact deduplication of whole texts with compressed radix tries.

Texts meet in partitions by length and content hash, and there their full bytes
are inserted into a Patricia trie, so two texts are copies only if every byte
agrees.  Each input task first runs its own rows through a trie: of a text that
fills a third of the corpus, every task passes on one copy with a count, and no
partition receives more than one row of it per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasframe.llm.storage import stored

#: Bytes of text that a task's first trie holds; beyond it, the fullest subtree is passed on and forgotten.
HELD_BYTES = 48 << 20
#: Bytes of results handed back to Spark at a time.
BATCH_BYTES = 8 << 20


class Terminal:
    """The rows of one text: their number, the identifier that stays, and the texts' keys in earlier tries."""

    __slots__ = ("body", "key", "owner", "copies", "merged")

    def __init__(self, body: bytes, key: int):
        self.body, self.key, self.owner, self.copies, self.merged = body, key, None, 0, []


class Trie:
    """Patricia trie: an edge carries the bytes between two branching points, as a range of one inserted text."""

    def __init__(self) -> None:
        self.root: dict[int, list] = {}  # first byte -> [text, start, end, children, terminal]
        self.empty: Terminal | None = None

    def insert(self, body: bytes, key: int) -> tuple[Terminal, bool]:
        """The terminal node of ``body``, and whether it is new."""
        if not body:
            new = self.empty is None
            self.empty = self.empty or Terminal(body, key)
            return self.empty, new
        children, at, size = self.root, 0, len(body)
        while True:
            edge = children.get(body[at])
            if edge is None:
                terminal = Terminal(body, key)
                children[body[at]] = [body, at, size, {}, terminal]
                return terminal, True
            text, start, end = edge[0], edge[1], edge[2]
            shared = _shared_length(body, text, at, end)
            if at + shared < end:  # the texts part inside this edge: branch there
                middle = at + shared
                lower = [text, middle, end, edge[3], edge[4]]
                edge[2], edge[3], edge[4] = middle, {text[middle]: lower}, None
            at += shared
            if at == size:
                new = edge[4] is None
                edge[4] = edge[4] or Terminal(body, key)
                return edge[4], new
            children = edge[3]

    def take(self, first: int | None = None) -> Iterator[Terminal]:
        """Remove and return all terminals, or those of the subtree of one first byte."""
        if first is None:
            edges, self.root = list(self.root.values()), {}
            if self.empty:
                yield self.empty
                self.empty = None
        else:
            edges = [self.root.pop(first)]
        while edges:
            edge = edges.pop()
            if edge[4]:
                yield edge[4]
            edges.extend(edge[3].values())


def _shared_length(a: bytes, b: bytes, start: int, end: int) -> int:
    """How many bytes of ``b[start:end]`` agree with those of ``a`` at the same places."""
    end = min(end, len(a))
    if a[start:end] == b[start:end]:
        return end - start
    low, step = start, 16
    while a[low:low + step] == b[low:low + step]:
        low, step = low + step, step * 2
    while a[low] == b[low]:
        half = max(1, step // 2)
        if a[low:low + half] == b[low:low + half]:
            low += half
        step = half
    return low - start


def _keep(a: int | None, b: int | None, largest: bool) -> int | None:
    if a is None or b is None:
        return b if a is None else a
    return max(a, b) if largest else min(a, b)


def exact_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", fold_case: bool = True,
                 keep: str = "smallest") -> DataFrame:
    """Group rows whose texts are identical, byte for byte.

    With ``fold_case``, A-Z count as a-z; other letters stay as they are.  A null
    text counts as empty.  ``keep`` says which identifier of a group stays,
    ``smallest`` or ``largest``; null identifiers only stay where a group has no
    other.  Identifiers are whole numbers; rows that repeat one are all kept or all dropped
    with their text.  Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``
    (rows of the group), ``kept`` and ``text_sha256`` (of the compared bytes).
    An empty table gives no rows; other columns are ignored.
    """
    largest = {"smallest": False, "largest": True}[keep]
    local = stored(_local_groups(docs.select(F.col(id_col).cast("long").alias("member"),
                                             F.col(text_col).cast("string").cast("binary").alias("body")),
                                 fold_case, largest))
    texts = (local.where("body is not null").select("key", "owner", "copies", "size", "hash", "body"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = _merge_groups(texts.repartition(partitions, "size", "hash").sortWithinPartitions("size", "hash"), largest)
    members = local.where("body is null").select("key", F.col("member").alias(id_col))
    return members.join(groups, "key").select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


LOCAL = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("member", T.LongType()), T.StructField("owner", T.LongType()),
    T.StructField("copies", T.LongType()), T.StructField("size", T.LongType()), T.StructField("hash", T.LongType()),
    T.StructField("body", T.BinaryType())])


def _local_groups(docs: DataFrame, fold_case: bool, largest: bool) -> DataFrame:
    """A row without a body for each document, and one with it for each distinct text that a task holds."""
    names = LOCAL.names
    types = [pa.int64()] * 6 + [pa.binary()]

    def rows_of(terminals: list[Terminal]) -> pa.RecordBatch:
        hashes = [xxhash.xxh3_64_intdigest(t.body) - (1 << 63) for t in terminals]
        columns = ([t.key for t in terminals], [None] * len(terminals), [t.owner for t in terminals],
                   [t.copies for t in terminals], [len(t.body) for t in terminals], hashes, [t.body for t in terminals])
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, types, strict=True)], names)

    def in_batches(terminals: Iterator[Terminal]) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for terminal in terminals:
            part.append(terminal)
            size += len(terminal.body) + 64
            if size >= BATCH_BYTES:
                yield rows_of(part)
                part, size = [], 0
        if part:
            yield rows_of(part)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held, key = Trie(), {}, TaskContext.get().partitionId() << 40
        for batch in batches:
            keys = []
            for member, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                body = body.as_py() or b""
                terminal, new = trie.insert(body.lower() if fold_case else body, key)
                if new:
                    key += 1
                    first = terminal.body[0] if terminal.body else -1
                    held[first] = held.get(first, 0) + len(terminal.body) + 300
                terminal.copies += 1
                terminal.owner = _keep(terminal.owner, member, largest)
                keys.append(terminal.key)
                if new and sum(held.values()) > HELD_BYTES:
                    fullest = max(held, key=held.get)
                    del held[fullest]
                    yield from in_batches(trie.take(fullest))
            nothing = [pa.nulls(len(keys), kind) for kind in types[2:]]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch.column(0), *nothing], names)
        yield from in_batches(trie.take())

    return docs.mapInArrow(group, LOCAL)


def _merge_groups(texts: DataFrame, largest: bool) -> DataFrame:
    """Merge the tasks' groups; rows come ordered by length and hash, so a subtree is complete when those change."""
    names = ["key", "keep_id", "group_size", "text_sha256"]

    def rows_of(terminals: Iterator[Terminal]) -> Iterator[tuple]:
        for terminal in terminals:
            digest = hashlib.sha256(terminal.body).hexdigest()
            for key in terminal.merged:
                yield key, terminal.owner, terminal.copies, digest

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, current = Trie(), None
        rows: list[tuple] = []
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else ([],) * 4
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            narrow = (batch.column(i).to_pylist() for i in range(5))
            for key, owner, copies, size, hashed, body in zip(*narrow, batch.column(5), strict=True):
                if (size, hashed) != current:
                    rows.extend(rows_of(trie.take()))
                    current = size, hashed
                terminal, _ = trie.insert(body.as_py(), key)
                terminal.copies += copies
                terminal.owner = _keep(terminal.owner, owner, largest)
                terminal.merged.append(key)
            yield batch_of(rows)
            rows = []
        yield batch_of(list(rows_of(trie.take())))

    return texts.mapInArrow(merge, "key long, keep_id long, group_size long, text_sha256 string")
