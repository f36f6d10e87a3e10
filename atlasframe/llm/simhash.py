"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

The search follows the generalised pigeonhole principle.  The 64 bits are dealt
into parts, correlated bits together, and each part gets a threshold of its own.
If the thresholds plus one add up to more than the allowed distance, any two
fingerprints within the distance agree within the threshold on some part.  A
dynamic program picks the thresholds that cost least, by the number of
candidates expected from the bit statistics of all fingerprints.  Fingerprints
meet by a part's value, and where its threshold is above zero also by the
values a bit or two away; every candidate is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasframe.llm.components import components
from atlasframe.llm.runs import runs
from atlasframe.llm.storage import stored

BITS = 64
#: Fingerprints that one task compares with each other; larger groups are dealt out as pairs of blocks.
BLOCK = 4096
#: Cost of shuffling and sorting one row, in units of comparing two fingerprints.
ROW_COST = 2000.0


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z count as a-z, and words are what ASCII white space separates.  Shingles
    count as often as they occur; a text of fewer words is one shingle, and one
    without words has fingerprint zero.  A bit is set if more than half the
    shingles' XXH64 hashes (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = [hashed(joined[start:end - 1], 42)
              for start, end in zip([0, *ends], ends[shingle - 1:] or ends[-1:], strict=False)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id_col`` and ``fingerprint`` (a long) of every row; see ``fingerprint``."""
    schema = T.StructType([docs.schema[id_col], T.StructField("fingerprint", T.LongType())])
    names = schema.names

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names)

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(fingerprint_batches, schema)


class Part(NamedTuple):
    """Some of the bits, and how many of them a fingerprint's probes flip at once."""

    bits: tuple[int, ...]
    flips: int

    def probes(self) -> list[int]:
        """What to combine with a fingerprint's bits to get the values that it is filed under."""
        return [_signed(sum(1 << bit for bit in flipped)) for n in range(self.flips + 1)
                for flipped in combinations(self.bits, n)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def bit_counts(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how many fingerprints have both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both, n = both + bits.T @ bits, n + len(values)
        cells = np.append(both.astype(np.int64), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    counted = distinct.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for row in counted.collect():
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[Part]:
    """Deal out the bits and allocate the thresholds at least expected cost."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    differ = 2 * share * (1 - share)
    plans = [_allocate(_correlated_parts(related, parts), differ, n, distance) for parts in range(1, distance + 2)]
    return min(plans, key=lambda plan: plan[0])[1]


def _correlated_parts(related: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    left, dealt = set(range(BITS)), []
    for part in range(parts):
        members = [max(left, key=lambda bit: related[bit, list(left)].sum())]
        left.remove(members[0])
        while len(members) < (BITS * (part + 1)) // parts - (BITS * part) // parts:
            members.append(max(left, key=lambda bit: related[bit, members].sum()))
            left.remove(members[-1])
        dealt.append(tuple(sorted(members)))
    return dealt


def _allocate(parts: list[tuple[int, ...]], differ: np.ndarray, n: int, distance: int) -> tuple[float, list[Part]]:
    """Dynamic program over the parts: ``best[s]`` is the cheapest way to thresholds that, plus one each, reach s.

    Two fingerprints that each probe values up to f flips away meet within 2 f, so f flips stand for threshold 2 f.
    """
    need = distance + 1
    best: list[tuple[float, list[Part]]] = [(0.0, [])] + [(np.inf, [])] * need
    for bits in parts:
        choices = [(cost, flips) for flips in range(distance // 2 + 1)
                   if (cost := _cost(bits, flips, differ, n)) < np.inf]
        grown = list(best)  # a part may also go unused
        for reached, (spent, chosen) in enumerate(best):
            for cost, flips in choices:
                total = min(need, reached + 2 * flips + 1)
                if spent + cost < grown[total][0]:
                    grown[total] = spent + cost, [*chosen, Part(bits, flips)]
        best = grown
    return best[need]


def _cost(bits: tuple[int, ...], flips: int, differ: np.ndarray, n: int) -> float:
    apart = np.ones(1)  # probability of each distance between two fingerprints on these bits
    for bit in bits:
        apart = np.convolve(apart, [1 - differ[bit], differ[bit]])
    probes = Part(bits, flips).probes()
    if len(probes) > 4096:
        return np.inf
    meetings = len(probes) ** 2 * apart[0] if flips else apart[0]
    return n * len(probes) * ROW_COST + n * n / 2 * meetings


def link(values: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Connect the values within ``distance`` bits of each other: each found value with the first of its group.

    Values that a group has reached are not compared with each other again, so a dense group takes few comparisons.
    """
    firsts, found = [], []
    rest = values.view(np.uint64)  # bits of a negative number count by its absolute value
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        waiting = [first]
        while waiting and len(rest):
            near = np.bitwise_count(rest ^ waiting.pop()) <= distance
            if near.any():
                reached, rest = rest[near], rest[~near]
                waiting.extend(reached)
                firsts.append(np.full(len(reached), first).view(np.int64))
                found.append(reached.view(np.int64))
    return firsts, found


def near_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Edges between different fingerprints that connect all those within ``distance`` bits, few for a dense group."""
    parts = plan_parts(*bit_counts(distinct), distance)
    filed = distinct.select("fingerprint", F.explode(F.concat(*map(_keys, range(len(parts)), parts))).alias("k"))
    filed = filed.select("k.part", "k.value", "fingerprint")
    large = stored(filed.groupBy("part", "value").count().where(F.col("count") > BLOCK))
    if large.isEmpty():
        grouped = filed.select("part", "value", F.lit(0).alias("i"), F.lit(0).alias("j"), "fingerprint")
    else:  # every two blocks of a large group meet in some task
        blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
        own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
        pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                            lambda other: F.struct(F.least(other, "own").alias("i"), F.greatest(other, "own").alias("j")))
        grouped = (filed.join(large, ["part", "value"], "left").withColumn("blocks", blocks).withColumn("own", own)
                   .withColumn("pair", F.explode(pairs)).select("part", "value", "pair.i", "pair.j", "fingerprint"))
    keys = ["part", "value", "i", "j"]

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, found, rows = [], [], 0
        for *_, values in runs(batches, len(keys)):
            if len(values) > 1:
                a, b = link(values, distance)
                firsts, found, rows = firsts + a, found + b, rows + len(b)
            if rows > 5000:
                yield edge_batch(firsts, found)
                firsts, found, rows = [], [], 0
        yield edge_batch(firsts, found)

    def edge_batch(*sides: list[np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(np.concatenate([np.empty(0, np.int64), *side]), pa.int64()) for side in sides]
        return pa.RecordBatch.from_arrays(columns, ["a", "b"])

    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (grouped.repartition(partitions, *keys).sortWithinPartitions(*keys)
            .mapInArrow(link_batches, "a long, b long").distinct())


def _keys(number: int, part: Part) -> Column:
    mask = _signed(sum(1 << bit for bit in part.bits))
    own = F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
    probes = F.array(*(F.lit(probe).cast("long") for probe in part.probes()))
    return F.transform(probes, lambda probe: F.struct(F.lit(number).alias("part"), own.bitwiseXOR(probe).alias("value")))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``distance`` differing bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (a long) and
    ``component_id``, the smallest identifier of the group.  Null and empty texts
    share fingerprint zero and form groups like any other.  Rows that repeat an
    identifier get a row each.  An empty table gives no rows; other columns are ignored.
    """
    marked = stored(fingerprints(docs, id_col=id_col, text_col=text_col, shingle=shingle)
                    .withColumnRenamed(id_col, "id"))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    groups = components(near_fingerprints(distinct, distance))
    labelled = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
                .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    labelled = stored(labelled)
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(labelled.join(smallest, "component").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
