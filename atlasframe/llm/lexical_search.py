"""Ranked search of a corpus by the words of many queries at once.

A document's score is the sum of its impacts: one whole number for each query
term that it holds, larger for rare terms and for frequent use in a short text.
To avoid scoring every document for every query, each document's impacts are
folded into a short sketch: terms are hashed to places, and a place keeps the
largest impact that falls on it.  The sum over a query's places is then never
less than the score.  A product of the sketches with all queries bounds a whole
block of documents, and scores are worked out from the highest bound downwards,
until no bound reaches the scores already found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasframe.llm.storage import stored

#: Places of a sketch.
PLACES = 2048
#: Documents whose sketches are multiplied with the queries at a time.
BLOCK = 1024
#: Documents scored for a query before the bounds are compared with the scores again.
STEP = 64
#: Bytes of query text that are searched for together; further queries get a search of their own.
QUERY_BYTES = 4 << 20

#: Bytes of ASCII that are neither letters nor digits separate terms; A-Z count as a-z.
SEPARATED = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in their order: runs of ASCII letters, digits and any other characters beyond ASCII."""
    return (text or "").encode().translate(SEPARATED).split()


class Queries(NamedTuple):
    """Queries as numbers of their distinct terms."""

    ids: list[Any]
    members: list[np.ndarray]
    vocabulary: dict[bytes, int]


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """All queries, a bounded amount of text at a time; rows that share an id are one query."""
    rows = queries.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).orderBy("id")
    ids, members, vocabulary, size = [], [], {}, 0
    for query, parts in groupby(rows.toLocalIterator(), key=lambda row: row["id"]):
        found = {term for part in parts for term in terms(part["text"])}
        ids.append(query)
        members.append(np.array(sorted(vocabulary.setdefault(term, len(vocabulary)) for term in found), np.int64))
        size += sum(map(len, found)) + 64
        if size > QUERY_BYTES:
            yield Queries(ids, members, vocabulary)
            ids, members, vocabulary, size = [], [], {}, 0
    if ids:
        yield Queries(ids, members, vocabulary)


def postings(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Of every document with terms: ``doc``, ``length`` (all its terms), and ``terms`` and ``uses`` of the vocabulary."""
    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType), T.StructField("length", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("uses", T.ArrayType(T.IntegerType()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers, uses = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                lengths.append(len(words))
                numbers.append(sorted(counts))
                uses.append([counts[number] for number in numbers[-1]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                                              pa.array(uses, pa.list_(pa.int32()))], schema.names)

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(count, schema).where("length > 0")


class Corpus(NamedTuple):
    """Documents with terms, all their terms, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, numbers: np.ndarray, uses: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each use of a term adds to its document's score; ``lengths`` are those of the documents."""
        norm = 50 + (50 * lengths * self.documents) // self.terms
        return self.weights[numbers] * ((1_000_000_000 * uses) // (1000 * uses + 20 * norm))


def _corpus(found: DataFrame, vocabulary: int) -> Corpus:
    sizes = found.agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
    documents = sizes["documents"]
    holding = np.zeros(vocabulary, np.int64)
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holding.tolist()]
    return Corpus(documents, sizes["terms"] or 1, np.array(weights, np.int64))


class Best:
    """The highest-scoring documents of one query so far, equal scores by id."""

    def __init__(self, limit: int):
        self.limit, self.docs, self.scores = limit, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def needed(self) -> int:
        """The score below which no further document counts."""
        return int(self.scores[-1]) if len(self.scores) == self.limit else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.docs, docs[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        order = np.lexsort([docs, -scores])[:self.limit]
        self.docs, self.scores = docs[order], scores[order]


class Block(NamedTuple):
    """Some documents with the impacts of their terms, in the order of document and term."""

    docs: np.ndarray
    owners: np.ndarray
    numbers: np.ndarray
    impacts: np.ndarray

    def bounds(self, lookups: np.ndarray) -> np.ndarray:
        """At least the score of each document (row) for each query (column)."""
        sketches = np.zeros(len(self.docs) * PLACES)
        np.maximum.at(sketches, self.owners * PLACES + _place(self.numbers), self.impacts)
        return sketches.reshape(-1, PLACES) @ lookups

    def scores(self, rows: np.ndarray, query: np.ndarray, vocabulary: int) -> np.ndarray:
        """The scores of some of the documents for one query."""
        keys = self.owners * vocabulary + self.numbers
        wanted = rows[:, None] * vocabulary + query
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, self.impacts[at], 0).sum(axis=1)


def _place(numbers: np.ndarray) -> np.ndarray:
    """Where a term falls in a sketch: multiplicative hashing of its number."""
    return (numbers * 2_654_435_761 >> 7) % PLACES


def _search_block(block: Block, queries: Queries, lookups: np.ndarray, best: list[Best]) -> None:
    bounds = block.bounds(lookups)
    needed = np.array([top.needed for top in best])
    for query in np.flatnonzero((bounds >= needed).any(axis=0)):
        bound, top = bounds[:, query], best[query]
        rows = np.flatnonzero(bound >= top.needed)
        rows = rows[np.argsort(-bound[rows], kind="stable")]
        for start in range(0, len(rows), STEP):
            if bound[rows[start]] < top.needed:
                break
            step = rows[start:start + STEP]
            top.add(block.docs[step], block.scores(step, queries.members[query], len(queries.vocabulary)))


def _search(found: DataFrame, queries: Queries, corpus: Corpus, limit: int) -> DataFrame:
    """The best documents of every task: ``query`` (its position), ``doc`` and ``score``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = np.zeros((PLACES, len(queries.ids)))
        for query, members in enumerate(queries.members):
            np.add.at(lookups[:, query], _place(members), 1)
        best = [Best(limit) for _ in queries.ids]
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                docs, lengths = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                numbers, uses = (part.column(i).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3))
                if len(numbers):
                    owners = np.repeat(np.arange(len(docs)), part.column(2).value_lengths().to_numpy(zero_copy_only=False))
                    _search_block(Block(docs, owners, numbers, corpus.impacts(numbers, uses, lengths[owners])), queries, lookups, best)
        sizes = [len(top.docs) for top in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(np.concatenate([top.docs for top in best])),
                                          pa.array(np.concatenate([top.scores for top in best]))], ["query", "doc", "score"])

    return found.where("doc is not null").select(F.col("doc").cast("long"), "length", "terms", "uses").mapInArrow(
        search, "query long, doc long, score long")


def search(docs: DataFrame, queries: DataFrame, *, limit: int = 50, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``limit`` highest-scoring documents of every query with a score above zero, equal scores by id.

    Returns ``query_col``, ``rank`` (from 1), ``id_col`` and ``score``.  A term's weight
    and a document's norm come from all documents; ``Corpus`` states both.  Null and
    empty texts have no terms: such documents are never found, and such queries find
    nothing.  Document ids are whole numbers; documents without one count in the statistics
    only, repeated rows are found each for itself, and queries that share an id are one.
    An empty table on either side gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    kinds = {query_col: queries.schema[query_col].dataType, "rank": T.IntegerType(), id_col: T.LongType(), "score": T.LongType()}
    ranked = spark.createDataFrame([], T.StructType([T.StructField(name, kind) for name, kind in kinds.items()]))
    for block in _query_blocks(queries, query_col, query_text_col):
        if not block.vocabulary:
            continue
        found = stored(postings(docs, block.vocabulary, id_col, text_col))
        best = _search(found, block, _corpus(found, len(block.vocabulary)), limit)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
        names = spark.createDataFrame(list(enumerate(block.ids)), T.StructType(
            [T.StructField("query", T.LongType()), T.StructField("name", kinds[query_col])]))
        top = best.withColumn("rank", rank).where(F.col("rank") <= limit).join(names, "query")
        ranked = ranked.unionByName(stored(top.select(F.col("name").alias(query_col), "rank", F.col("doc").alias(id_col), "score")))
    return ranked
