"""Ranked search, removal of repeated lines and whitening against brute force, on small rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from atlasframe.llm import language_id, lexical_search, line_dedup, url_filter, whitening

DOCS = "doc_id long, text string, doc string, body string, line string, query string, length string, docs string"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_of(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(*row, *["clash"] * 6) for row in texts], DOCS).repartition(4)


def made_up_texts() -> list[tuple[int, str | None]]:
    """Invented lines over few words, some lines in many texts, odd white space, one long text, none at all."""
    draw = random.Random(3)
    words = ["the", "Sea", "É", "é", "rain2", "漢字", "x-y", "a\x00b", "wind", "İ", "low", "tide"]
    lines = ["  ".join(draw.choices(words, k=draw.randint(0, 9))) for _ in range(80)]
    made = ["\n".join(draw.choices(lines, k=draw.randint(1, 8)) + ["All rights reserved"]) for _ in range(50)]
    odd = [None, "", "\n", "\n\n all RIGHTS reserved\t\r\n", "\x85all rights reserved", "all rights reserved\nall rights reserved",
           "tide " * 20000, "\n".join(f"line number {i % 700}" for i in range(3000))]
    return list(enumerate(made + made[:5] + odd))


def lines_left(texts: list[tuple[int | None, str | None]], least_docs: int) -> Counter:
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(CAPITALS)

    holders = defaultdict(set)
    for doc, text in texts:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                holders[key(line)].add(doc)
    found = Counter()
    for doc, text in texts:
        lines = (text or "").split("\n")
        left = [line for line in lines if doc is None or len(holders[key(line)]) < least_docs or min(holders[key(line)]) == doc]
        found[doc, len(lines), len(lines) - len(left), "\n".join(left)] += 1
    return found


@pytest.mark.parametrize(("least_docs", "common"), [(2, 5000), (2, 3), (4, 5000)])
def test_repeated_lines_stay_in_the_first_document_only(spark, monkeypatch, least_docs, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)
    texts = made_up_texts() + [(None, "All rights reserved"), (2, "a second text\nAll rights reserved"), (3, made_up_texts()[3][1])]
    found = line_dedup.drop_repeated_lines(rows_of(spark, texts), least_docs=least_docs)
    assert Counter(map(tuple, found.collect())) == lines_left(texts, least_docs)


def test_no_documents_have_no_lines_and_are_never_found(spark):
    empty, items = rows_of(spark, [])[["doc_id", "text"]], spark.createDataFrame([(1, "tide")], "item_id long, text string")
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert lexical_search.search(empty, items).count() == 0
    assert lexical_search.search(rows_of(spark, made_up_texts()[:3]), items.where("false")).count() == 0


def best_documents(texts: list[tuple[int | None, str | None]], items: dict[int | None, str], limit: int) -> Counter:
    def found(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))

    counts = [(doc, Counter(found(text))) for doc, text in texts if found(text)]
    holding = Counter(term for _, uses in counts for term in uses)
    number, terms = len(counts), sum(uses.total() for _, uses in counts)
    ranked = Counter()
    for item, text in items.items():
        scores = []
        for doc, uses in counts:
            norm = 50 + 50 * uses.total() * number // terms
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[term] + 1)))
                        * (10**9 * uses[term] // (1000 * uses[term] + 20 * norm)) for term in set(found(text)) if term in uses)
            if score and doc is not None:
                scores.append((-score, doc))
        ranked.update((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:limit], 1))
    return ranked


@pytest.mark.parametrize(("places", "query_bytes"), [(2048, 1 << 20), (4, 1)])
def test_search_finds_what_scoring_everything_finds(spark, monkeypatch, places, query_bytes):
    for name, value in {"PLACES": places, "QUERY_BYTES": query_bytes, "BLOCK": 16, "STEP": 3}.items():
        monkeypatch.setattr(lexical_search, name, value)
    texts = made_up_texts() + [(None, "rain2 tide"), (7, made_up_texts()[7][1])]
    items = spark.createDataFrame([(1, "RAIN2, 漢字!", 0), (2, None, 0), (3, "é É low", 0), (None, "wind tide", 0), (4, "nowhere", 0),
                                   (5, "the sea", 0), (5, "the wind", 0)], "item_id long, text string, rank int")
    want = {1: "RAIN2, 漢字!", 3: "é É low", None: "wind tide", 5: "the sea wind"}
    found = lexical_search.search(rows_of(spark, texts), items, limit=6)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == best_documents(texts, want, 6)


def test_sketches_never_bound_a_document_below_its_score():
    draw = np.random.default_rng(2)
    owners, numbers = np.divmod(np.unique(draw.integers(0, 40 * 9000, 6000)), 9000)
    block = lexical_search.Block(np.arange(40), owners, numbers, draw.integers(1, 10**9, len(owners)))
    query = np.unique(draw.integers(0, 9000, 300))
    lookups = np.zeros((lexical_search.PLACES, 1))
    np.add.at(lookups[:, 0], lexical_search._place(query), 1)
    assert np.all(block.bounds(lookups)[:, 0] >= block.scores(np.arange(40), query, 9000))


VECTORS = "vec_id long, embedding array<double>, whitened string, block string"


def test_whitened_vectors_have_unit_covariance_along_the_largest_variances(spark):
    values = np.random.default_rng(4).standard_normal((300, 40)) @ np.diag(np.linspace(3, 1, 40)) + 1e3
    rows = [(i, vector.tolist(), "", "") for i, vector in enumerate(values)]
    odd = [None, [], [1.0, 2.0], [float("nan")] * 40, [None] * 40, [float("inf")] * 40]
    table = spark.createDataFrame(rows + [(-1, vector, "", "") for vector in odd], VECTORS).repartition(3)
    usable = whitening.usable(table, "embedding")
    model = whitening.fit(usable, components=8)
    centred = values - values.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(values))
    want = centred @ directions[:, :-9:-1] / np.sqrt(variances[:-9:-1])
    found = np.zeros_like(want)
    for row in whitening.whiten(usable, model).collect():
        found[row["vec_id"]] = row["whitened"]
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert model.rows == 300 and model.identity_error < 1e-10 and np.isclose(model.total, variances.sum())


def test_directions_without_variance_are_left_out(spark):
    flat = spark.createDataFrame([(i, [float(i % 5), 7.0, 2.0 * (i % 5)], "", "") for i in range(20)], VECTORS)
    assert whitening.fit(flat).directions.shape == (3, 1)
    assert whitening.fit(flat.where("vec_id = 1")).directions.shape == (3, 0)
    assert whitening.fit(whitening.usable(flat.where("false"), "embedding")) is None


@pytest.mark.parametrize("spread", [np.linspace(1, 2, 60), np.r_[np.ones(52), np.full(8, 5.0)], np.r_[np.zeros(57), 1, 2, 3]])
def test_leading_eigenvectors_are_exact(spread):
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((60, 60)))[0]
    matrix = turn * spread @ turn.T
    directions, values = whitening.leading_eigenvectors(lambda block: matrix @ block, 60, 8)
    assert np.allclose(values, np.sort(spread)[:-9:-1], atol=1e-10)
    assert np.allclose(matrix @ directions, directions * values, atol=1e-9)


def test_numbers_that_are_no_digits_have_no_language(spark):
    texts = {0: "½ ²", 1: "①②③ ٣ 12", 2: None, 3: "_ - !", 4: "½ é", 5: "漢"}
    model = language_id.train(spark.createDataFrame([(i, "the sea " * (i + 1), "en") for i in range(20)], "doc_id long, text string, lang string"))
    found = language_id.identify(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), model)
    assert {row["doc_id"]: row["lang_pred"] for row in found.collect()} == {0: "und", 1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}


def test_a_rule_that_allows_a_spam_host_wins_over_the_list(spark):
    pages = spark.createDataFrame([(0, "https://ads-track.org/help/1"), (1, "https://ads-track.org/x"), (2, "https://a.ads-track.org/help/")],
                                  "page_id long, url string")
    found = url_filter.judge_urls(pages, {"ads-track.org/help/": "allow"}, spam_names=("ads-track",)).collect()
    assert {row["page_id"]: row["verdict"] for row in found} == {0: "allow", 1: "block", 2: "allow"}
