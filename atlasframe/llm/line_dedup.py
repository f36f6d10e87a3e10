"""Removal of lines that many documents share, such as licences, navigation and repeated notices.

Every line becomes a row of hashes and its position, one aggregation finds the
lines that several documents hold, and each document is put together again from
the positions that are left.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasframe.llm.storage import stored
from atlasframe.llm.url_filter import LOWER, UPPER

#: ASCII white space, which does not count at either end of a line.
BLANK = " \t\n\x0b\x0c\r"
#: A line that makes up more than one in this many of the shared lines is looked up by broadcast: at most so many are.
COMMON = 5000


def _folded(text: Column) -> Column:
    """``text`` with A-Z as a-z and all other letters as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_hashes(docs: DataFrame, id_col: str, text_col: str, least_length: int) -> DataFrame:
    """``doc``, ``version`` (a hash of the text), ``line`` (its position) and a 128-bit hash ``h1, h2`` of every line.

    Lines are compared without white space at their ends and with A-Z as a-z;
    those shorter than ``least_length`` characters, and rows without an id, are left out.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("version"),
                     F.posexplode(F.split(_folded(text), "\n")).alias("line", "body")))
    bare = lines.select("doc", "version", "line", F.btrim("body", F.lit(BLANK)).alias("body"))
    return bare.where(F.char_length("body") >= least_length).select(
        "doc", "version", "line", F.xxhash64("body").alias("h1"), F.xxhash64(F.lit(1), "body").alias("h2"))


def repeated_lines(lines: DataFrame, least_docs: int) -> DataFrame:
    """The rows of ``lines`` that another document keeps: ``doc``, ``version``, ``line``.

    A line that many documents hold stays in the document with the smallest id.
    The few lines that make up much of the table are looked up where they are;
    the others meet their owners by hash, so no task gets more than a small share.
    """
    shared = stored(lines.groupBy("h1", "h2").agg(F.count_distinct("doc").alias("docs"), F.min("doc").alias("owner"),
                                                  F.count("*").alias("lines"))
                    .where(F.col("docs") >= least_docs).select("h1", "h2", "owner", "lines"))
    total = shared.agg(F.sum("lines")).first()[0] or 0
    common = F.broadcast(shared.where(F.col("lines") * COMMON > total))
    others = shared.where(F.col("lines") * COMMON <= total)
    found = (lines.join(common, ["h1", "h2"]), lines.join(common, ["h1", "h2"], "left_anti").join(others, ["h1", "h2"]))
    return found[0].unionByName(found[1]).where("doc <> owner").select("doc", "version", "line")


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_docs: int = 2,
                        least_length: int = 10) -> DataFrame:
    """Drop lines that at least ``least_docs`` documents hold, except in the one with the smallest id.

    Texts are split at line feeds.  Lines count as the same when they agree but for
    ASCII white space at their ends and the case of A-Z; shorter ones than
    ``least_length`` characters always stay.  Returns one row per input row:
    ``id_col``, ``n_lines``, ``n_dropped`` and ``text``, the other lines joined again.
    A null text counts as one empty line.  Rows that share an id count as one document.
    Rows without an id stay whole and count for no line.  An empty table gives no rows,
    and other columns are ignored.
    """
    lines = stored(line_hashes(docs, id_col, text_col, least_length))
    dropped = repeated_lines(lines, least_docs).groupBy("doc", "version").agg(F.collect_set("line").alias("dropped"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"))
    met = texts.join(dropped, (F.col("id") == F.col("doc")) & (F.xxhash64("body") == F.col("version")), "left")
    parts = F.split("body", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "dropped")
    rest = F.array_join(F.transform(left, lambda line: F.get(parts, line)), "\n")
    return met.select(F.col("id").alias(id_col), F.size(parts).cast("long").alias("n_lines"),
                      F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                      F.when(F.col("dropped").isNull(), F.col("body")).otherwise(rest).alias("text"))
