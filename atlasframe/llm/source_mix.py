"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight over the length of training.  Its integral is the
source's share of all tokens, and the running integral is the demand for its
tokens up to any moment.  A source's documents lie one after the other, in a
fixed random order, on the source's own token line, repeated for a second
epoch; inverting the demand at a document's place on that line gives the moment
when training reads it.  Documents beyond the total demand are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasframe.llm.storage import stored

#: Words are what white space in ASCII separates.
WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which each source's token line is cut, so that running sums of a large source spread over many tasks.
STRETCHES = 4096


def source_targets(sizes: DataFrame, *, weights: tuple[float, ...] = (3.0, 1.0, 2.0), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Tokens to take of each source, from its size (columns ``source``, ``source_size``).

    Sources weigh ``weights`` in turn, in the order of their code points with
    null last.  Together they share ``total`` times all tokens; none gets over
    ``most`` times its own size, and what it can't use goes to the others by
    weight.  The level at which the sources fill up is found by sorting them by
    size over weight: those below the level are full.  Adds ``target``.
    """
    turn = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = reduce(lambda rest, case: F.when(F.col("turn") % len(weights) == case[0], F.lit(float(case[1]))).otherwise(rest),
                    enumerate(weights), F.lit(0.0))
    ranked = sizes.withColumn("turn", F.row_number().over(turn) - 1).withColumn("weight", weight)
    room = F.lit(float(most)) * F.col("source_size")
    filling = Window.orderBy(F.col("room") / F.col("weight"), "turn")
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # the level if this source and all with more room per weight share what the others leave
    level = ((F.lit(float(total)) * F.sum("source_size").over(everyone) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = ranked.withColumn("room", room).withColumn("level", level)
    first_open = F.min(F.when(F.col("room") >= F.col("weight") * F.col("level"), F.struct(F.col("room") / F.col("weight"), "turn", "level"))).over(everyone)
    return (levels.withColumn("open", first_open["level"])
            .select("source", "source_size", F.col("turn").alias("source_turn"),
                    F.when(F.col("open").isNull(), F.col("room"))
                    .otherwise(F.least("room", F.col("weight") * F.col("open"))).alias("target")))


def moment(share: Column, tilt: Column) -> Column:
    """When a source has delivered ``share`` of its tokens, as a part of training from 0 to 1.

    The source's weight runs in a line from 1 - tilt to 1 + tilt of its mean, so
    by time t it has delivered t (1 - tilt) + tilt t²; this is the inverse.
    """
    root = F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * share)
    return F.least(F.lit(1.0), 2 * share / (1 - tilt + root))


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (3.0, 1.0, 2.0), total: float = 1.5, most: int = 2,
        tilts: tuple[float, ...] = (-0.5, 0.0, 0.5), seed: int = 7) -> DataFrame:
    """How much of every document training reads, and when.

    Returns one row per input row: ``id_col``, ``size`` in words (null text: 0),
    ``source_size``, ``target`` of its source (see ``source_targets``), ``taken``
    (words read, repeats counted) and ``positions``: for each epoch that reads
    the document, the moment from 0 to 1.  ``tilts`` are the sources' schedules
    in turn (see ``moment``): with -0.5 a source is three times as frequent at
    the start as at the end.  The order within a source hangs on the identifier
    and ``seed`` alone, so reruns agree.  A source's last document may be read
    in part, which makes the source's ``taken`` add up to its target, rounded.
    Rows that repeat an identifier count each; other columns are ignored.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        _words(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("place"))
        .withColumn("stretch", F.pmod(F.shiftright("place", 20), F.lit(STRETCHES)).cast("int")))
    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    line = Window.partitionBy("source").orderBy("stretch")
    starts = stretches.select("source", "stretch", (F.sum("stretch_size").over(line) - F.col("stretch_size")).alias("start"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights=weights,
                             total=total, most=float(most))
    plan = stored(starts.alias("a").join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
                  .select("a.source", "stretch", "start", "source_size", "target", "source_turn"))
    within = Window.partitionBy("source", "stretch").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = placed.alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.stretch") == F.col("p.stretch")))
    wanted = F.round("target").cast("long")
    begins = [F.col("start") + F.col("ahead") + F.col("source_size") * epoch for epoch in range(most)]
    taken = [F.greatest(F.lit(0), F.least(F.col("size"), wanted - begin)) for begin in begins]
    tilt = F.element_at(F.array(*map(F.lit, map(float, tilts))), (F.col("source_turn") % len(tilts) + 1).cast("int"))
    moments = [F.when(words > 0, moment(begin / F.col("target"), tilt)) for begin, words in zip(begins, taken, strict=True)]
    return joined.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         reduce(lambda a, b: a + b, taken).alias("taken"),
                         F.filter(F.array(*moments), lambda at: at.isNotNull()).alias("positions"))


def training_order(docs: DataFrame, *, id_col: str = "doc_id", **settings: object) -> DataFrame:
    """The documents in the order in which training reads them, each as often as the mix does (see ``mix``).

    Sorted by position in ranges, so that files follow each other as training goes on.  Null and empty texts have no
    words and are not read.  Rows that share an identifier and a size are read at the same moments.  Columns stay
    as they are, whatever their names; an empty table gives no rows.
    """
    text_col = str(settings.get("text_col", "text"))
    read = (mix(docs, id_col=id_col, **settings).groupBy(F.col(id_col).alias("read_id"), F.col("size").alias("read_size"))
            .agg(F.max("positions").alias("positions")))
    whole = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("doc"), docs[id_col].alias("id"), _words(docs[text_col]).alias("size"))
    placed = (whole.join(read, F.col("id").eqNullSafe(F.col("read_id")) & (F.col("size") == F.col("read_size")))
              .withColumn("position", F.explode("positions")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionByRange(partitions, "position", "id").sortWithinPartitions("position", "id").select("doc.*")
