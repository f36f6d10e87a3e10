"""Language identification from character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters, with
document frequencies over all documents that may be learnt from.  A multinomial
logistic model is trained online with the follow-the-regularised-leader rule,
whose L1 part keeps the weights sparse, on a bounded sample with as many
documents of each language; a temperature fitted to further documents turns its
scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDTH = 1 << 14
#: Sampled documents of each language, on average.
SAMPLE = 1000
UNDETERMINED = "und"


class Model(NamedTuple):
    """Languages, inverse document frequencies, and weights with an intercept in the last row."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs in the whole text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    one = codes * np.uint32(2654435761)
    two = one[:-1] ^ (codes[1:] * np.uint32(2246822519))
    three = two[:-1] * np.uint32(3) ^ (codes[2:] * np.uint32(3266489917))
    hashed = np.concatenate([one, two, three])
    return np.bincount((hashed * np.uint32(668265263)) >> np.uint32(18), minlength=WIDTH)


def vector(text: str, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(gram_counts(text)) * idf
    return weighted / max(np.sqrt(np.dot(weighted, weighted)), 1e-12)


def probabilities(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: np.ndarray, classes: np.ndarray, n_classes: int, *, passes: int = 5, batch: int = 16,
                      rate: float = 1.0, smoothing: float = 1.0, l1: float = 2e-3, l2: float = 1e-4) -> np.ndarray:
    """FTRL-proximal training of a multinomial logistic model with elastic-net penalties."""
    pulls, squares = np.zeros((rows.shape[1], n_classes)), np.zeros((rows.shape[1], n_classes))
    weights = np.zeros_like(pulls)
    order = np.random.default_rng(0)
    for _ in range(passes):
        shuffled = order.permutation(len(rows))
        for start in range(0, len(rows), batch):
            part = shuffled[start:start + batch]
            errors = probabilities(rows[part] @ weights)
            errors[np.arange(len(part)), classes[part]] -= 1
            slopes = rows[part].T @ errors
            grown = squares + slopes * slopes
            pulls += slopes - (np.sqrt(grown) - np.sqrt(squares)) / rate * weights
            squares = grown
            weights = np.where(np.abs(pulls) <= l1, 0.0,
                               -(pulls - np.sign(pulls) * l1) / ((smoothing + np.sqrt(squares)) / rate + l2))
    return weights


def temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the scores that makes the known languages likeliest."""
    choices = np.geomspace(0.05, 20, 121)
    losses = [-np.log(probabilities(scores / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def document_frequencies(texts: DataFrame, text_col: str) -> tuple[int, np.ndarray]:
    """Number of documents, and for each hashed n-gram how many documents have it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(WIDTH + 1, np.int64)
        for batch in batches:
            for text in batch[text_col]:
                found[:-1] += gram_counts(text or "") > 0
                found[-1] += 1
        yield pd.DataFrame({"gram": np.arange(WIDTH + 1), "documents": found})

    summed = (texts.select(text_col).mapInPandas(count, "gram int, documents long")
              .groupBy("gram").agg(F.sum("documents").alias("documents")))
    found = np.zeros(WIDTH + 1)
    for row in summed.collect():
        found[row["gram"]] = row["documents"]
    return int(found[-1]), found[:-1]


def train(known: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample: int = SAMPLE) -> Model:
    """Learn from the rows that have a text and a language; at most about ``sample`` per language fit the weights."""
    rows = known.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    n, frequencies = document_frequencies(rows, "text")
    idf = np.log((1 + n) / (1 + frequencies)) + 1
    if len(languages) < 2:
        return Model(languages, idf, np.zeros((WIDTH + 1, len(languages))))
    limits = F.create_map(*(F.lit(x) for lang in languages for x in (lang, int(min(1.0, sample / sizes[lang]) * (1 << 20)))))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < limits[F.col("lang")])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "lang": []}), *batches]).sort_values(["text", "lang"])
        vectors = np.ones((len(rows), WIDTH + 1), np.float32)  # the last column is the intercept's
        for place, text in enumerate(rows["text"]):
            vectors[place, :-1] = vector(text, idf)
        classes = np.array([languages.index(lang) for lang in rows["lang"]], int)
        held_back = np.arange(len(rows)) % 5 == 0
        weights = follow_the_leader(vectors[~held_back], classes[~held_back], len(languages))
        if held_back.any():
            weights = weights / temperature(vectors[held_back] @ weights, classes[held_back])
        gram, language = np.nonzero(weights)
        yield pd.DataFrame({"gram": gram, "language": language, "weight": weights[gram, language]})

    weights = np.zeros((WIDTH + 1, len(languages)))
    for row in chosen.select("text", "lang").repartition(1).mapInPandas(fit, "gram int, language int, weight double").collect():
        weights[row["gram"], row["language"]] = row["weight"]
    return Model(languages, idf, weights)


def identify(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text.

    Returns one row per input row: ``id_col``, ``lang_pred`` and ``score``, its
    probability.  Texts that are null or have no letter are ``und`` with score 0,
    as are all texts if no language was learnt; other columns are ignored.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    languages, idf, weights = model

    def judge(text: str | None) -> tuple[str, float]:
        if not languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        likely = probabilities(vector(text, idf) @ weights[:-1] + weights[-1])
        best = int(np.argmax(likely))
        return languages[best], float(likely[best])

    def identify_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            judged = [judge(text) for text in batch.iloc[:, 1]]
            yield pd.DataFrame({id_col: batch.iloc[:, 0], "lang_pred": [x for x, _ in judged], "score": [x for _, x in judged]})

    return docs.select(id_col, F.col(text_col).cast("string")).mapInPandas(identify_batches, schema)
