"""From raw documents to token ids: toxic texts and copies go, sources are mixed, and what is left is encoded.

Each stage takes the session, the documents that the stage before it kept, and
the folder of raw tables.  An empty table stays empty.  ``run`` writes every stage's result to the shared
checkpoint folder and reads it back, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasframe.llm import byte_bpe, exact_dedup, simhash, source_mix, toxicity
from atlasframe.llm.queries import TOXIC, tokenizer_file
from atlasframe.llm.storage import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to all labels, does not reject.

    Whole texts are scored, however long.  Null and empty texts score as texts without a known word; repeated rows are
    judged alike.
    """
    labels = table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity.toxicity(docs["text"], model) < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, A-Z read as a-z; null and empty texts are one text.

    Of repeated rows one stays; rows that share an identifier but not the text are judged apart.
    """
    groups = stored(exact_dedup.exact_groups(docs).where("kept").groupBy(F.col("doc_id").alias("kept_id"), "text_sha256").count())
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digest = F.sha2(F.translate(F.coalesce(docs["text"], F.lit("")), capitals, capitals.lower()), 256)
    whole = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("doc"), docs["doc_id"].alias("id"), digest.alias("digest"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("text_sha256"))
    single = whole.join(groups.where("count = 1"), same, "left_semi").select("doc")
    several = stored(groups.where("count > 1"))  # mostly few, and then the documents needn't move to meet them
    repeated = whole.join(several, same, "left_semi").groupBy("id", "digest").agg(F.first("doc").alias("doc"))
    return single.unionByName(repeated.select("doc")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in a few bits.

    Texts without words, null ones included, share the fingerprint zero.  Rows that share an identifier stay if one does.
    """
    kept = simhash.near_duplicates(docs, shingle=4, distance=4).where("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix reads it; documents without words are not read."""
    return source_mix.training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every whole text, as little-endian unsigned 32-bit integers; null and empty texts have none."""
    encoded = byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
