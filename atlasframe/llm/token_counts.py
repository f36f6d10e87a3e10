"""Token counts of whole documents under a unigram vocabulary.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character, and a dynamic program carries only the best score up to there and the
number of pieces behind it.  Of equal scores the piece that starts first wins,
as in the tokenizer itself.  No piece reaches across the start of a word, so
words are counted on their own and their counts remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"  # stands for a space in pieces and normalised text
#: What an unknown character scores below the least piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker process remembers before it starts afresh.
REMEMBERED = 400_000
#: Longer ones, in characters, are worked out each time, so that the number also limits the memory.
LONGEST_REMEMBERED = 64


class Vocabulary(NamedTuple):
    """Scores of the ordinary pieces, and whether unknown characters become one token for each byte."""

    scores: dict[str, float]
    by_bytes: bool


def read_vocabulary(model: bytes) -> Vocabulary:
    """The pieces of a serialised sentencepiece model."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    ordinary = [i for i in range(pieces.get_piece_size())
                if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
    return Vocabulary({pieces.id_to_piece(i): pieces.get_score(i) for i in ordinary},
                      any(pieces.is_byte(i) for i in range(pieces.get_piece_size())))


class Counter:
    """Counts the pieces of the best segmentation of normalised text."""

    def __init__(self, vocabulary: Vocabulary):
        scores, self.by_bytes = vocabulary
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.known = {piece for piece in scores if len(piece) == 1}
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in scores)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if apart else "(?s).+").findall
        self.counts: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        size = len(word)
        best, counts, done = [0.0] + [float("-inf")] * size, [0] * (size + 1), 0

        def unknown_up_to(end: int) -> None:
            for at in range(done, end):  # a character that is no piece itself may stand alone as unknown
                if word[at] not in self.known and best[at] + self.unknown > best[at + 1]:
                    best[at + 1] = best[at] + self.unknown
                    counts[at + 1] = counts[at] + (len(word[at].encode()) if self.by_bytes else 1)

        for last, (length, score) in self.pieces.iter(word) if self.pieces else ():
            if last > done:  # all pieces that end before are in
                unknown_up_to(last)
                done = last
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1], counts[last + 1] = best[start] + score, counts[start] + 1
        unknown_up_to(size)
        return counts[size]

    def count(self, text: str) -> int:
        counts, total = self.counts, 0
        if len(counts) > REMEMBERED:
            counts.clear()
        for word in self.words(text):
            found = counts.get(word)
            if found is None:
                found = self.count_word(word)
                if len(word) <= LONGEST_REMEMBERED:
                    counts[word] = found
            total += found
        return total


def count_tokens(docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``n_tokens`` of every whole text, one row per input row.

    Texts are normalised as the model file says.  Null and empty texts have no
    tokens; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        held = docs.sparkSession.sparkContext.broadcast({"model": file.read()})
    schema = T.StructType([docs.schema[id_col], T.StructField("n_tokens", T.LongType())])

    def count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = held.value  # a worker process keeps its copy, and with it the automaton and the counts
        if "counter" not in state:
            state["normaliser"] = sentencepiece.SentencePieceProcessor(model_proto=state["model"])
            state["counter"] = Counter(read_vocabulary(state["model"]))
        normalise, count = state["normaliser"].normalize, state["counter"].count
        for batch in batches:
            yield pd.DataFrame({id_col: batch.iloc[:, 0], "n_tokens": [count(normalise(text or "")) for text in batch.iloc[:, 1]]})

    return docs.select(id_col, F.col(text_col).cast("string")).mapInPandas(count_batches, schema)
