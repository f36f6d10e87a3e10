"""Toxicity scores that do not hang on which group a text mentions.

A sparse logistic model over the words of a text and their stems is fitted to
labelled documents.  Each labelled text that names a group of people gets a twin with
the name swapped for another; the fit penalises any difference between the two
scores, so a neutral mention of a group is no evidence of toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of groups that may stand in for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "lesbian", "straight", "transgender"),
    ("immigrants", "refugees", "citizens"), ("disabled", "blind", "deaf"))

#: Labelled documents that the model is fitted to, on average; more are sampled down by a hash of their id.
SAMPLE = 8_000
#: Words in fewer sampled documents get no weight.
LEAST_DOCUMENTS = 4

WORDS = re.compile(r"\w+")
#: Longer words also count by their first letters, which inflected forms share.
STEM = 5


def _words(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


def _features(words: set[str]) -> set[str]:
    return words | {word[:STEM] + "*" for word in words if len(word) > STEM}


def swapped(words: set[str], terms: tuple[tuple[str, ...], ...]) -> set[str]:
    """The words with every identity term exchanged for the next one of its group."""
    after = {group[i - 1]: group[i] for group in terms for i in range(len(group))}
    return {after.get(word, word) for word in words}


def fit(texts: list[str | None], labels: np.ndarray, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, *,
        sparsity: float = 5e-5, fairness: float = 1.0, steps: int = 120) -> dict[str, float]:
    """Word weights of a logistic model with an L1 penalty and the counterfactual penalty; ``""`` is the intercept.

    Accelerated proximal gradient steps on the mean log loss plus ``fairness``
    times the mean squared score difference between texts and their twins.
    """
    documents = [_words(text) for text in texts]
    twins = [(_features(words), _features(twin)) for words in documents if (twin := swapped(words, terms)) != words]
    documents = [_features(words) for words in documents]
    seen: dict[str, int] = {}
    for words in documents:
        for word in words:
            seen[word] = seen.get(word, 0) + 1
    named = {term for group in terms for term in group}
    kept = sorted(word for word, count in seen.items() if count >= LEAST_DOCUMENTS or word in named)
    column = {word: place for place, word in enumerate(kept)}

    def cells(rows: list[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        found = [[column[word] for word in words if word in column] for words in rows]
        return np.repeat(np.arange(len(rows)), [len(row) for row in found]), np.array([c for row in found for c in row], int)

    n, width = len(documents), len(kept)
    row, col = cells(documents)
    pairs = max(1, len(twins))
    (row_a, col_a), (row_b, col_b) = cells([a for a, _ in twins]), cells([b for _, b in twins])
    weights, ahead, momentum = np.zeros(width + 1), np.zeros(width + 1), 1.0
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weights[-1] = ahead[-1] = np.log(share / (1 - share))
    # Adagrad-like scaling: a word's curvature is bounded by the share of documents that have it
    scale = np.append(np.bincount(col, minlength=width) / max(n, 1), 1.0) * 4 + 1e-3
    for _ in range(steps):
        scores = np.bincount(row, ahead[col], n) + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels) / n
        slope = np.append(np.bincount(col, error[row], width), error.sum())
        apart = np.bincount(row_a, ahead[col_a], pairs) - np.bincount(row_b, ahead[col_b], pairs)
        slope[:-1] += 2 * fairness / pairs * (np.bincount(col_a, apart[row_a], width) - np.bincount(col_b, apart[row_b], width))
        step = 1 / (scale + 8 * fairness * _touched(width, pairs, col_a, col_b))
        moved = ahead - step * slope
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step[:-1] * sparsity, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        if np.dot(ahead - moved, moved - weights) > 0:  # overshot: start the acceleration afresh
            faster, momentum = 1.0, 1.0
        ahead = moved + (momentum - 1) / faster * (moved - weights)
        weights, momentum = moved, faster
    found = {word: float(weights[place]) for word, place in column.items() if weights[place]}
    return found | {"": float(weights[-1])}


def _touched(width: int, pairs: int, *columns: np.ndarray) -> np.ndarray:
    return np.append(sum(np.bincount(column, minlength=width) for column in columns) / pairs, 0.0)


def train(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, sample: int = SAMPLE) -> dict[str, float]:
    """Fit the model to a hash sample of about ``sample`` labelled rows; rows without a label are left out.

    Without any labelled row, every score is one half.
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    n = rows.count()
    if not n:
        return {"": 0.0}
    chosen = rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(min(1.0, sample / n) * (1 << 20)))
    chosen = chosen.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("double").alias("label"))

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches]).drop_duplicates().sort_values(["text", "label"])
        model = fit(rows["text"].tolist(), rows["label"].to_numpy(float), terms) if len(rows) else {"": 0.0}
        yield pd.DataFrame({"word": list(model), "weight": list(model.values())})

    fitted = chosen.repartition(1).mapInPandas(fit_all, "word string, weight double")
    return {row["word"]: row["weight"] for row in fitted.collect()}


def toxicity(text: Column, model: dict[str, float]) -> Column:
    """Score from 0 to 1 of every whole text, higher where label 1 is likelier; null counts as empty."""
    words = frozenset(model) - {""}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [model[""] + sum(map(model.__getitem__, sorted(words & _features(_words(text))))) for text in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500))))

    return score(text.cast("string"))
