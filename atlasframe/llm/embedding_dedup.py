"""Near-duplicate embeddings by sorted projection passes.

Every pass hashes each vector to the signs of its projections on random
directions and sorts the vectors by these signs, so that similar vectors come
to lie close together; each is compared with a window of its neighbours.  Pairs
above the similarity are joined into groups across all passes.  The passes are
then repeated with new directions, and windows count only neighbours of other
groups, so the members of a large group don't hide what lies around them.  The
search ends when two rounds in a row have joined nothing.  As linked vectors
always share a group, the links of every vector are then counted exactly inside
its group.  Groups are cut into pieces of neighbours for that, and the angles
between the pieces tell for most of them that all or none of their vectors are
linked; only the others are compared vector by vector, without storing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasframe.llm.components import components
from atlasframe.llm.storage import stored

#: Rows compared with each other at a time, and the most members of a piece.
BLOCK = 1024
#: Rounds in a row that must join nothing before the search ends.
QUIET_ROUNDS = 2
#: Parts into which the pieces of a group are dealt when they meet.
SHARES = 16


def _signatures(vectors: np.ndarray, passes: int, bits: int, turn: int) -> np.ndarray:
    """One number per pass and vector: the signs of ``bits`` random projections, the first one highest.

    Every ``turn`` has directions of its own.
    """
    directions = np.random.default_rng(20 + turn).standard_normal((passes * bits, vectors.shape[1]))
    signs = (vectors @ directions.T > 0).reshape(len(vectors), passes, bits)
    return signs @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit_vectors(distinct: DataFrame, width: int) -> DataFrame:
    """Rows ``node`` and ``unit``, the vector at length one as bytes of 64-bit numbers."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((batch.num_rows, width))
            for row, vector in enumerate(batch.column(1)):
                vectors[row, :len(vector)] = vector.values.to_numpy(zero_copy_only=False)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # else squares of tiny or huge numbers vanish or overflow
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([vector.tobytes() for vector in vectors], pa.binary())], ["node", "unit"])

    return distinct.select("node", "vector").mapInArrow(scale, "node long, unit binary")


def _placed(vectors: DataFrame, passes: int, bits: int, turn: int) -> DataFrame:
    """``component`` and ``unit`` of every vector once for each ``pass``, with its ``signature`` there."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                signatures = _signatures(_matrix(part.column(1)), passes, bits, turn)
                for number in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(np.full(part.num_rows, number), pa.int32()), pa.array(signatures[:, number]), part.column(1)],
                        ["component", "pass", "signature", "unit"])

    return vectors.select("component", "unit").mapInArrow(place, "component long, pass int, signature long, unit binary")


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the first place that the pairs ``a``, ``b`` connect it with, or itself."""
    first = np.arange(n)
    while (first[a] != first[b]).any():
        lower = np.arange(n)
        np.minimum.at(lower, first[a], first[b])
        np.minimum.at(lower, first[b], first[a])
        while (lower != lower[lower]).any():
            lower = lower[lower]
        first = lower[first]
    return first


def _last_of_groups(groups: np.ndarray, window: int) -> np.ndarray:
    """Places of the last vectors: at most ``window`` of a group and twice as many in all.

    Whatever group the next vector is in, its last ``window`` predecessors of other groups are among them.
    """
    backwards = groups[::-1]
    order = np.argsort(backwards, kind="stable")
    changed = np.flatnonzero(np.diff(backwards[order])) + 1
    starts = np.concatenate([[0], changed])
    nth = np.empty(len(groups), np.int64)
    nth[order] = np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))
    return len(groups) - 1 - np.flatnonzero(nth < window)[:2 * window][::-1]


def _joined(groups: np.ndarray, near: np.ndarray, first_row: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect the same groups as all similar vectors of different ones; row 0 of ``near`` is vector ``first_row``."""
    names, number = np.unique(groups, return_inverse=True)
    row, other = np.nonzero(near & (number[first_row:, None] != number[None, :]))
    first = _forest(len(names), number[first_row + row], number[other])
    linked = np.flatnonzero(first != np.arange(len(names)))
    return names[linked], names[first[linked]]


def _window_links(placed: DataFrame, window: int, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of groups that hold similar vectors near each other in a pass.

    A task's rows follow each other in the order of the pass.  Every vector is compared at least with the ``window``
    rows of other groups before it.  What lies at the ends of a task's rows meets the ends of the next task.
    """
    names = ["a", "b", "edge", "unit"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, units = np.empty(0, np.int64), None
        first_groups, first_units = groups, None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                old, fresh, new_groups = len(groups), _matrix(part.column(1)), part.column(0).to_numpy()
                groups = np.append(groups, new_groups)
                units = fresh if units is None else np.concatenate([units, fresh])
                if len(first_groups) < 2 * window:
                    first_groups = np.append(first_groups, new_groups)
                    first_units = fresh if first_units is None else np.concatenate([first_units, fresh])
                    ahead = len(first_groups) - 1 - _last_of_groups(first_groups[::-1], window)
                    first_groups, first_units = first_groups[ahead], first_units[ahead]
                a, b = _joined(groups, units[old:] @ units.T >= similarity, old)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int32()), pa.nulls(len(a), pa.binary())], names)
                last = _last_of_groups(groups, window)
                groups, units = groups[last], units[last]
        task = TaskContext.get().partitionId()
        for edge, ends, vectors in ((task, first_groups, first_units), (task + 1, groups, units)):
            if len(ends):
                yield pa.RecordBatch.from_arrays([pa.array(ends), pa.nulls(len(ends), pa.int64()), pa.array(np.full(len(ends), edge), pa.int32()),
                                                  pa.array([vector.tobytes() for vector in vectors], pa.binary())], names)

    def meet(ends: pa.Table) -> pa.Table:
        units = _matrix(ends["unit"].combine_chunks())
        a, b = _joined(ends["a"].to_numpy(), units @ units.T >= similarity)
        return pa.table({"a": a, "b": b})

    partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ("pass", "signature", F.xxhash64("unit"))
    ordered = placed.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    found = stored(ordered.select("component", "unit").mapInArrow(compare, "a long, b long, edge int, unit binary"))
    across = found.where("edge is not null").groupBy("edge").applyInArrow(meet, "a long, b long")
    return found.where("edge is null").select("a", "b").unionByName(across).distinct()


def _groups(units: DataFrame, passes: int, bits: int, window: int, similarity: float) -> DataFrame:
    """``node`` and ``component`` of every vector."""
    groups, quiet = units.select("node", F.col("node").alias("component")), 0
    for turn in count():
        links = stored(_window_links(_placed(units.join(groups, "node"), passes, bits, turn), window, similarity))
        quiet = quiet + 1 if links.isEmpty() else 0
        if quiet == QUIET_ROUNDS:
            return groups
        if not quiet:
            merged = components(links).toDF("component", "into")
            groups = stored(groups.join(merged, "component", "left").select("node", F.coalesce("into", "component").alias("component")))


def _pieces(grouped: DataFrame, bits: int, similarity: float) -> DataFrame:
    """Groups cut into pieces of neighbouring members.

    Returns a row for each vector: ``node``, ``component``, ``piece``, ``copies``, ``unit`` and ``links``, the rows that
    similar vectors of its own piece stand for; and a row without ``node`` for each piece: ``copies`` of all its vectors,
    their ``centre`` and the widest angle between it and one of them, ``reach``.
    """
    names = ["node", "component", "piece", "copies", "links", "unit", "centre", "reach"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            groups, copies, units = batch.column(0).to_numpy(), batch.column(2).to_numpy(), _matrix(batch.column(3))
            bounds = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)] if len(groups) else [0]
            pieces, links, summaries = np.empty(len(groups), np.int64), np.empty(len(groups), np.int64), []
            for first, last in zip(bounds, bounds[1:], strict=False):
                for start in range(first, last, BLOCK):
                    own = slice(start, min(start + BLOCK, last))
                    pieces[own], links[own] = number, (units[own] @ units[own].T >= similarity) @ copies[own]
                    centre = units[own].sum(axis=0)
                    length = np.linalg.norm(centre)
                    centre = centre / length if length > 1e-6 else units[start]
                    summaries.append((groups[start], number, copies[own].sum(), centre, math.acos(np.clip((units[own] @ centre).min(), -1, 1))))
                    number += 1
            n = len(groups)
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.array(pieces), batch.column(2), pa.array(links), batch.column(3),
                                              pa.nulls(n, pa.list_(pa.float64())), pa.nulls(n, pa.float64())], names)
            if summaries:
                component, piece, weight, centre, reach = zip(*summaries, strict=True)
                n = len(summaries)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(n, pa.int64()), pa.array(component), pa.array(piece, pa.int64()), pa.array(weight), pa.nulls(n, pa.int64()),
                     pa.nulls(n, pa.binary()), pa.array(list(centre), pa.list_(pa.float64())), pa.array(reach, pa.float64())], names)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature = _signatures(_matrix(batch.column(3)), 1, bits, 0)[:, 0] if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signature)], ["component", "node", "copies", "unit", "signature"])

    partitions = int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signed = grouped.select("component", "node", "copies", "unit").mapInArrow(sign, "component long, node long, copies long, unit binary, signature long")
    ordered = signed.repartitionByRange(partitions, "component", "signature", "node").sortWithinPartitions("component", "signature", "node")
    return stored(ordered.drop("signature").mapInArrow(
        cut, "node long, component long, piece long, copies long, links long, unit binary, centre array<double>, reach double"))


def _count_links(grouped: DataFrame, bits: int, similarity: float) -> DataFrame:
    """For each ``node``, how many rows its group's similar vectors stand for, its own copies included.

    ``grouped`` has ``node``, ``component``, ``copies`` and ``unit``.  By the triangle inequality, two pieces are wholly
    linked if even their furthest vectors are near enough, and wholly apart if not even the nearest ones are.
    """
    cut = _pieces(grouped, bits, similarity)
    vectors = cut.where("node is not null").select("node", "piece", "copies", "links", "unit")
    several = cut.where("node is null").groupBy("component").agg(F.count("*").alias("pieces")).where("pieces > 1").select("component")
    pieces = stored(cut.where("node is null").join(several, "component").select("component", "piece", "copies", "centre", "reach"))
    one = pieces.select("component", F.pmod(F.xxhash64("piece"), F.lit(SHARES)).alias("share"), *(F.col(x).alias(f"{x}_1") for x in ("piece", "copies", "centre", "reach")))
    other = pieces.select("component", F.explode(F.array(*(F.lit(share).cast("long") for share in range(SHARES)))).alias("share"),
                          *(F.col(x).alias(f"{x}_2") for x in ("piece", "copies", "centre", "reach")))
    cosine = F.aggregate(F.zip_with("centre_1", "centre_2", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    widest, reach = math.acos(similarity), F.col("reach_1") + F.col("reach_2")
    met = one.join(other, ["component", "share"]).where("piece_1 < piece_2").withColumn("angle", F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))))
    met = stored(met.where(F.col("angle") - reach <= widest + 1e-6)  # rounding decides nothing: near the limit, vectors are compared
                 .select("piece_1", "piece_2", "copies_1", "copies_2", (F.col("angle") + reach < widest - 1e-6).alias("whole")))
    whole = met.where("whole").select(F.explode(F.array(F.struct(F.col("piece_1").alias("piece"), F.col("copies_2").alias("copies")),
                                                        F.struct(F.col("piece_2").alias("piece"), F.col("copies_1").alias("copies")))).alias("x"))
    whole = whole.groupBy("x.piece").agg(F.sum("x.copies").alias("whole_links"))
    asked = met.where("not whole").select("piece_1", "piece_2", F.explode(F.array("piece_1", "piece_2")).alias("piece"))
    dealt = asked.join(vectors.drop("links"), "piece").select("piece_1", "piece_2", "piece", "node", "copies", "unit")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            one, other = (rows.column(i).to_numpy() for i in range(2))
            starts = [0, *(np.flatnonzero((np.diff(one) != 0) | (np.diff(other) != 0)) + 1).tolist()]
            for start, end in zip(starts, starts[1:], strict=False):
                yield linked(rows.slice(start, end - start))
            held = rows.slice(starts[-1]).combine_chunks()
        if held is not None and held.num_rows:
            yield linked(held)

    def linked(rows: pa.Table) -> pa.RecordBatch:
        own, nodes, copies = (rows.column(i).to_numpy() for i in range(2, 5))
        units = _matrix(rows.column(5))
        near = (units @ units.T >= similarity) & (own[:, None] != own[None, :])
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(near @ copies)], ["node", "links"])

    partitions = int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = (dealt.repartition(partitions, "piece_1", "piece_2").sortWithinPartitions("piece_1", "piece_2")
                .mapInArrow(compare, "node long, links long").groupBy("node").agg(F.sum("links").alias("compared_links")))
    return vectors.join(whole, "piece", "left").join(compared, "node", "left").select(
        "node", (F.col("links") + F.coalesce("whole_links", F.lit(0)) + F.coalesce("compared_links", F.lit(0))).alias("links"))


def _usable(vector: Column) -> Column:
    """Finite numbers throughout, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(embeddings: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.95,
                 passes: int = 16, bits: int = 32, window: int = 64) -> DataFrame:
    """Group vectors connected by cosine similarities of at least ``similarity``.

    Returns one row per input row: ``id_col``; ``n_links``, the other rows linked
    directly; ``component_id``, the smallest identifier reachable by links, its
    own included; and ``kept``, whether that is its own.  Vectors that are null,
    zero, or hold null or non-finite numbers link with nothing; shorter vectors
    count as padded with zeros.  Equal vectors are compared once and counted as often
    as they occur.  An empty table gives no rows; other columns are ignored.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = stored(rows.withColumn("usable", _usable(F.col("vector"))))
    alone = rows.where("not usable").select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                                            F.col("id").alias("component_id"))
    vectors = rows.where("usable")
    distinct = stored(vectors.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()))
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    units = stored(_unit_vectors(distinct, width))
    groups = _groups(units, passes, bits, window, similarity)
    links = _count_links(groups.join(distinct.select("node", "copies"), "node").join(units, "node"), bits, similarity)
    labelled = stored(distinct.join(groups, "node").join(links, "node").select("vector", "first", "component", (F.col("links") - 1).alias("n_links")))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(labelled.join(smallest, "component").select("vector", "n_links", "component_id"))
    linked = vectors.join(named, "vector").select(F.col("id").alias(id_col), "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
