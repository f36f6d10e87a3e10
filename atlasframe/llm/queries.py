"""The corpus operators with production settings, each over a whole raw table: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasframe.llm import (byte_bpe, embedding_dedup, exact_dedup, language_id, lexical_search, line_dedup, personal_data,
                             simhash, source_mix, token_counts, toxicity, url_filter, whitening)
from atlasframe.llm.storage import table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unigram_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under the vocabulary of 32,000 pieces, read as a unigram model."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def _fold(folds: int) -> Column:
    """A fixed part of the documents, by id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; documents of the held-out fifth are never learnt from."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(_fold(5) != 0))
    judged = language_id.identify(docs, model)
    return judged.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, tables_dir: str) -> dict[str, float]:
    """Learnt from the labelled documents outside the held-out third."""
    labels = table(spark, tables_dir, "labels").where(F.col("toxic").isNotNull() & (_fold(3) != 1)).select("doc_id", "toxic")
    return toxicity.train(table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


#: Documents that score at least this much count as toxic.
TOXIC = 0.7


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is; labels of the held-out third are never learnt from."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, tables_dir))
    scored = table(spark, tables_dir, "documents").select("doc_id", (_fold(3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


#: Host and path starts with their verdicts, and example names of spam hosts for runs without a blocklist.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SPAM_NAMES = ("casino-win", "free-bets", "cheap-pills", "ads-track")


def url_verdicts(spark: SparkSession, tables_dir: str, blocklist: str | None = None) -> DataFrame:
    """Every page's URL with the rule that fits it and whether it may be used.

    ``blocklist`` is a text file of spam hosts, one a line; lines that start with ``#`` are comments.
    """
    pages = table(spark, tables_dir, "pages")
    if blocklist is None:
        return url_filter.judge_urls(pages, URL_RULES, spam_names=SPAM_NAMES)
    hosts = spark.read.text(blocklist).where(~F.startswith("value", F.lit("#")))
    return url_filter.judge_urls(pages, URL_RULES, blocklist=hosts)


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    kinds = F.transform("checked", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
              for number, kind in enumerate(("email", "ip", "card", "phone"))]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text("checked"), 256).alias("base_sha256"),
                        personal_data.span_text("spans").alias("spans"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and its group."""
    return embedding_dedup.near_vectors(table(spark, tables_dir, "embeddings"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, and when it reads them; in that order, unread ones first."""
    return source_mix.mix(table(spark, tables_dir, "documents")).orderBy(F.get("positions", F.lit(0)), "doc_id")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of its identical texts that stays, the newest."""
    return exact_dedup.exact_groups(table(spark, tables_dir, "documents"), keep="largest")


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    encoded = byte_bpe.encode(table(spark, tables_dir, "documents"),
                              tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir), decoded=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by its words."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), limit=50)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses because another one holds them, with a digest of what is left."""
    rest = line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents"), least_docs=2, least_length=10)
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight directions of largest variance, one row for each.

    Components are first read as whole 1024ths, so that ``deviation``, the squared distance
    from the mean in units of the number of vectors, is exact; it is null where a long can't hold it.
    """
    vectors = whitening.usable(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    scaled = vectors.withColumn("embedding", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000))
    model = whitening.fit(scaled, components=8)
    if model is None:
        return scaled.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double"))))
    sums = F.array(*(F.lit(int(total)) for total in model.sums))
    from_mean = F.zip_with("embedding", sums, lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(model.rows)), total.cast("long")))
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*(F.lit(float(variance / model.total)) for variance in model.variances))
    placed = whitening.whiten(scaled, model).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return placed.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                         F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
