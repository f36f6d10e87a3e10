"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into pre-tokens by the tokenizer's split pattern.  A minimal
perfect hash over the vocabulary resolves every pre-token that is itself a
token; the others are merged from single bytes, always the adjacent pair of
lowest rank first and the leftmost of equal ranks, with a heap over a linked
list.  Encoding is one pass over the documents without a shuffle: the
vocabulary, whose size does not depend on the corpus, is broadcast.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern that belongs to the byte-level vocabularies of 50,256 ranks; white space as Unicode defines it.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: A space that white space or the end of the text follows.
SPACE_RUN = re.compile(r" (?:\s|\Z)")
#: Encodings that a worker process remembers before it starts afresh.
REMEMBERED = 300_000
#: Longer ones, in characters, are worked out each time, so that the number also limits the memory.
LONGEST_REMEMBERED = 64
#: Bytes of results handed back to Spark at a time.
BATCH_BYTES = 8 << 20

_MIX = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one ``base64 rank`` pair per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _slot(hashed: int, displacement: int, size: int) -> int:
    mixed = ((hashed ^ (displacement * _MIX & _MASK)) * 0xBF58476D1CE4E5B9) & _MASK
    return (mixed ^ (mixed >> 31)) % size


class PerfectHash:
    """Minimal perfect hash: n keys fill exactly n slots, found with one displacement per bucket of keys."""

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.displacements = [0] * self.size
        self.slots: list[bytes | None] = [None] * self.size
        buckets: dict[int, list[tuple[int, bytes]]] = {}
        for key in keys:
            hashed = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(hashed % self.size, []).append((hashed, key))
        free = 0
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:  # any free slot will do; negative numbers name it
                while self.slots[free] is not None:
                    free += 1
                self.displacements[bucket] = -free - 1
                self.slots[free] = members[0][1]
                continue
            displacement = 1
            while True:
                wanted = {_slot(hashed, displacement, self.size) for hashed, _ in members}
                if len(wanted) == len(members) and all(self.slots[slot] is None for slot in wanted):
                    break
                displacement += 1
            self.displacements[bucket] = displacement
            for hashed, key in members:
                self.slots[_slot(hashed, displacement, self.size)] = key

    def find(self, key: bytes) -> int:
        """The slot of ``key``, or -1 if it is not one of the keys."""
        if not self.size:
            return -1
        hashed = xxhash.xxh3_64_intdigest(key)
        displacement = self.displacements[hashed % self.size]
        slot = -displacement - 1 if displacement < 0 else _slot(hashed, displacement, self.size)
        return slot if self.slots[slot] == key else -1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge single bytes by rank until no adjacent pair is a token."""
    n, rank_of = len(piece), ranks.get
    ends = list(range(1, n + 1))  # where the part that starts here ends; -1 once merged into its left neighbour
    before = list(range(-1, n - 1))
    heap = [(rank, start, start + 2) for start in range(n - 1)
            if (rank := rank_of(piece[start:start + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle < 0 or middle >= n or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[start], ends[middle] = end, -1
        if end < n:
            before[end] = start
            if (rank := rank_of(piece[start:ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        left = before[start]
        if left >= 0 and (rank := rank_of(piece[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return ids


class Memo(dict):
    """Results of a function of one short string, worked out at first use; starts afresh when it has grown too large."""

    def __init__(self, of: Callable[[str], bytes]):
        super().__init__()
        self.of = of

    def __missing__(self, key: str) -> bytes:
        found = self.of(key)
        if len(key) <= LONGEST_REMEMBERED:
            self[key] = found
        return found

    def trim(self) -> None:
        if len(self) > REMEMBERED:
            self.clear()


class Vocabulary:
    """Encodes texts into token ids, as little-endian unsigned 32-bit integers, and decodes them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.ids = [np.uint32(ranks[token]).tobytes() for token in self.whole.slots]
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.pre_tokens = Memo(self.encode_pre_token)
        self.words = Memo(lambda word: self.encode_pieces(" " + word))

    def encode_pre_token(self, pre_token: str) -> bytes:
        piece = pre_token.encode()
        slot = self.whole.find(piece)
        return self.ids[slot] if slot >= 0 else np.array(merge_bytes(piece, self.ranks), "<u4").tobytes()

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pre_tokens.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """A space before a visible character always starts a pre-token, so most texts can be cut there and
        the encodings of their words remembered; white space of other shapes takes the pattern over the whole text."""
        self.pre_tokens.trim()
        self.words.trim()
        if SPACE_RUN.search(text):
            return self.encode_pieces(text)
        first, *words = text.split(" ")
        return self.encode_pieces(first) + b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _shared(spark: SparkSession, ranks_path: str, pattern: str) -> Callable[[], Vocabulary]:
    """The ranks on every executor; each worker process builds its lookup tables once, beside its copy of the ranks."""
    held = spark.sparkContext.broadcast({"ranks": read_ranks(ranks_path)})

    def vocabulary() -> Vocabulary:
        state = held.value
        if "vocabulary" not in state:
            state["vocabulary"] = Vocabulary(state["ranks"], pattern)
        return state["vocabulary"]

    return vocabulary


def encode(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text.

    Returns ``id_col`` and ``ids``, the ids as little-endian unsigned 32-bit
    integers in one binary value, plus ``decoded``, the bytes that the ids
    decode to, if asked for.  Null and empty texts have no tokens; repeated rows
    are encoded once each; other columns are ignored.
    """
    vocabulary = _shared(docs.sparkSession, ranks_path, pattern)
    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.BinaryType()),
                           *([T.StructField("decoded", T.BinaryType())] if decoded else [])])
    names = schema.names

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary()
        for batch in batches:
            ids, texts, size, first = [], [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                ids.append(words.encode(text.as_py() or ""))
                if decoded:
                    texts.append(words.decode(ids[-1]))
                size += len(ids[-1])
                if size >= BATCH_BYTES or row == batch.num_rows:
                    columns = [batch.column(0)[first:row], *(pa.array(x, pa.binary()) for x in ([ids, texts] if decoded else [ids]))]
                    yield pa.RecordBatch.from_arrays(columns, names)
                    ids, texts, size, first = [], [], 0, row

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, ranks_path: str, *, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that every row's token ids stand for, as column ``decoded``; null ids give null."""
    vocabulary = _shared(encoded.sparkSession, ranks_path, SPLIT_PATTERN)
    schema = T.StructType([encoded.schema[id_col], T.StructField("decoded", T.BinaryType())])
    names = schema.names

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary()
        for batch in batches:
            texts = [None if ids is None else words.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names)

    return encoded.select(id_col, ids_col).mapInArrow(decode_batches, schema)
