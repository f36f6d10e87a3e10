"""Corpus operators against brute force, exact round trips and held-out rows, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from atlasframe.llm import (byte_bpe, components, embedding_dedup, exact_dedup, language_id, personal_data, queries,
                            simhash, source_mix, token_counts, toxicity, url_filter)

DOCS = ("doc_id long, text string, source string, lang string, n_chars long, size string, key string, node string, "
        "positions string, doc string, fingerprint string")


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def texts() -> list[str | None]:
    """Invented texts: copies, near copies, odd white space, letters of several bytes, one very long text, none at all."""
    draw = random.Random(5)
    syllables = "the re tion ä é ing 漢 12 . , 😀 İ".split(" ")
    words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(300)]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    near = [text + " tion" for text in made[:10]]
    odd = [None, None, "", "", " ", "  a \n b\t\x0b c  ", "\xa0x  y", "don't  STOP", "a" * 5000, "x y " * 30000]
    return made + made[:20] + [text.upper() for text in made[20:30]] + near + odd


@pytest.fixture(scope="module")
def docs(spark):
    sources = [None, "b", "a", "a", "é"]
    rows = [(i, text, sources[i % 5], "en", 0, *["clash"] * 6) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_groups_are_those_of_equal_bytes(docs, empty):
    groups = defaultdict(list)
    for i, text in enumerate(texts()):
        groups[(text or "").encode().lower()].append(i)
    for keep, pick in (("largest", max), ("smallest", min)):
        want = {(i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(body).hexdigest()) for body, ids in groups.items() for i in ids}
        assert {tuple(row) for row in exact_dedup.exact_groups(docs, keep=keep).collect()} == want
    assert exact_dedup.exact_groups(empty).count() == 0


def test_exact_groups_count_repeated_rows_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    found = Counter((row.doc_id, row.keep_id, row.group_size) for row in exact_dedup.exact_groups(rows).collect())
    assert found == Counter({(1, 1, 3): 2, (None, 1, 3): 1, (None, None, 1): 1})


def test_trie_branches_and_ends_inside_edges():
    trie = exact_dedup.Trie()
    bodies = [b"", b"abc", b"abcdef", b"ab", b"abd", b"x" * 100, b"x" * 99 + b"y", b"abc"]
    found = [trie.insert(body, key) for key, body in enumerate(bodies)]
    assert [new for _, new in found] == [True] * 7 + [False]
    assert sorted(terminal.body for terminal in trie.take()) == sorted(set(bodies))


def test_near_duplicates_match_comparing_all_fingerprints(docs, empty):
    marks = {i: simhash.fingerprint(text, 4) for i, text in enumerate(texts())}
    root = {i: i for i in marks}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in marks:
        for b in range(a):
            if ((marks[a] ^ marks[b]) & (2**64 - 1)).bit_count() <= 4 and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    found = simhash.near_duplicates(docs).collect()
    assert {(row.doc_id, row.fingerprint, row.component_id) for row in found} == {(i, marks[i], find(i)) for i in marks}
    assert simhash.near_duplicates(empty).count() == 0


def test_large_groups_of_fingerprints_meet_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    values = [(0x0F0F << 40) + (1 << bit) for bit in range(38)] + [-1]
    distinct = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    groups = components.components(simhash.near_fingerprints(distinct, 4)).collect()
    assert len(groups) == 38 and len({row.component for row in groups}) == 1


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_thresholds_reach_every_fingerprint_within_the_distance(distance):
    draw = random.Random(distance)
    parts = simhash.plan_parts(10**9, np.full((64, 64), 2.5e8) + np.eye(64) * 2.5e8, distance)
    masks = [sum(1 << bit for bit in part.bits) for part in parts]
    for _ in range(300):
        flipped = sum(1 << bit for bit in draw.sample(range(64), distance))
        assert any((flipped & mask).bit_count() <= 2 * part.flips for mask, part in zip(masks, parts, strict=True))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (7, 6)]
    found = components.components(spark.createDataFrame(edges, "x long, y long")).collect()
    groups = defaultdict(set)
    for row in found:
        groups[row.component].add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(1000, 1100))]


def test_mix_meets_the_targets(docs, empty):
    found = source_mix.mix(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, source_mix.mix(docs.repartition(3)).collect()))
    sizes = [len((text or "").encode().split()) for text in texts()]
    assert {row.doc_id: row["size"] for row in found} == dict(enumerate(sizes))
    taken, targets = Counter(), {}
    for row in found:
        source = [None, "b", "a", "a", "é"][row.doc_id % 5]
        taken[source] += row.taken
        targets[source] = row.target
        assert 0 <= row.taken <= 2 * row["size"] and row.target <= 2 * row.source_size
        assert (row.taken > 0) == bool(row.positions) and all(0 <= at <= 1 for at in row.positions)
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items())
    assert abs(sum(targets.values()) - 1.5 * sum(sizes)) < 1
    assert source_mix.mix(empty).count() == 0


def test_bpe_is_the_tokenizers_and_decodes_to_the_text(docs, empty):
    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    encoded = byte_bpe.encode(docs, path, decoded=True).cache()
    for row in encoded.collect():
        text = texts()[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == own.encode_ordinary(text)
        assert row.decoded == text.encode()
    again = byte_bpe.decode(encoded, path).join(encoded.select("doc_id", F.col("decoded").alias("first")), "doc_id")
    assert again.where("decoded = first").count() == len(texts())
    assert byte_bpe.encode(empty, path).count() == 0


def test_token_counts_are_the_unigram_models(docs, empty):
    import sentencepiece
    from tokenizers import Tokenizer, models

    path = tokenizer("piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    table = [(pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size())]
    unigram = Tokenizer(models.Unigram(table, pieces.unk_id(), True))
    for row in token_counts.count_tokens(docs, path).collect():
        text = pieces.normalize(texts()[row.doc_id] or "")
        assert row.n_tokens == (len(unigram.encode(text).ids) if text else 0)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_rules_and_spam_names_decide_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://Example.NET/en/1?x", "https://a.example.net/de/", "http://example.net",
            "http://cheap.example.com/de", "http://cheap.example.com/x", "http://x.org/fr/#a", "http://net/", "http://xnet/", "http://a..b/é"]
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    pages = spark.createDataFrame([(i, url, "clash", "clash") for i, url in enumerate(urls)], "page_id long, url string, rule string, host string")
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in
             url_filter.judge_urls(pages, rules, spam_names=("cheap",)).collect()}
    assert [found[i][3] for i in range(13)] == ["allow"] * 5 + ["block", "allow", "block", "block", "allow", "block", "allow", "allow"]
    assert found[4] == ("example.net", "/en/1", "example.net/en/", "allow") and found[0] == ("", "", None, "allow")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_spam_hosts_come_from_a_blocklist(spark, tmp_path):
    """The hosts are made up."""
    urls = ["http://lucky.example/x", "http://a.Lucky.example/", "http://unlucky.example/", "http://example.net/en/1", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    (tmp_path / "hosts.txt").write_text("# spam\n\nLUCKY.example \nexample.net\n")
    found = {row.page_id: row.verdict for row in queries.url_verdicts(spark, str(tmp_path), f"{tmp_path}/hosts.txt").collect()}
    assert [found[i] for i in range(5)] == ["block", "block", "allow", "allow", "allow"]


def test_a_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"), "id").repartition(3)
    cascade = url_filter.build_cascade(universe, F.col("id") % 7 == 0)
    assert len(cascade.levels) > 1
    assert universe.where(cascade.contains(F.col("key")) != (F.col("id") % 7 == 0)).count() == 0


def test_personal_data_spans(spark, docs, empty):
    """The key, the token and the addresses are invented."""
    rows = [(1, "é a.b@c.de, +1 (446) 555-8962, 4990108715159781, 1.2.3.4, 1.2.3.999"), (2, None), (3, "1-" * 50000 + "a@b.c%x@y.z"),
            *((i, f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}" words') for i in range(10, 60)),
            *((i, f"page_of_chapter_{i}/section") for i in range(60, 110))]
    found = {row.doc_id: row for row in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
             .select("doc_id", personal_data.span_text("checked").alias("checked"), personal_data.span_text("spans").alias("spans")).collect()}
    assert found[1].checked == "email:2:10,phone:12:29,card:31:47,ip:49:56"
    assert found[2].spans == "" and found[3].checked == "email:0:100005,email:100005:100011"
    assert all(found[i].spans == "credential:9:49" for i in range(10, 60))
    assert all(found[i].spans == "" for i in range(60, 110))
    assert personal_data.find_personal_data(docs).count() == len(texts())
    assert personal_data.find_personal_data(empty).count() == 0


def test_credentials_and_near_misses_without_key_words(spark):
    """All keys, numbers and addresses are made up for the test."""
    draw = random.Random(4)
    made = lambda alphabet, n: "".join(draw.choices(alphabet, k=n))
    letters = string.ascii_letters + string.digits
    rows = {i: f"token = {made('0123456789abcdef', 40)} words" for i in range(100)}
    rows |= {i: f"Authorization Bearer {made(letters, 48)} words" for i in range(100, 250)}
    rows |= {i: f"words xkey_{made(letters, 40)} words" for i in range(250, 400)}
    rows |= {i: f"see page_of_chapter_{i}/section" for i in range(400, 800)}
    rows |= {i: f"{'phone ' if i % 2 else 'words '}(446) 555-{i} words" for i in range(1000, 1100)}
    rows |= {i: f"on 2024-01-02 10.{i} words" for i in range(1100, 1500)}
    rows |= {i: f"{'mail ' if i % 2 else 'words '}some.one{i} [at] example [dot] org" for i in range(1500, 1550)}
    found = {row.doc_id: row.spans for row in personal_data.find_personal_data(spark.createDataFrame(list(rows.items()), "doc_id long, text string"))
             .select("doc_id", personal_data.span_text("spans").alias("spans")).collect()}
    assert all(found[i] == "credential:8:48" for i in range(100))
    assert sum(found[i] == "credential:21:69" for i in range(100, 250)) >= 135
    assert sum(found[i] == "credential:6:51" for i in range(250, 400)) >= 135
    assert all(found[i] == "" for i in [*range(400, 800), *range(1100, 1500)])
    assert all(found[i] == "phone:6:20" for i in range(1000, 1100))
    assert all(found[i].startswith("email:") for i in range(1500, 1550))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Checked spans by one plain search for each kind."""

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda found: re.sub("[^0-9]", "", found)
    kinds = ((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda found: 14 <= len(digits(found)) <= 19 and luhn(digits(found))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 10 <= len(digits(found)) <= 15))
    return sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m[0]))


def test_private_spans_of_texts_with_many_matches(spark, tmp_path):
    """All addresses and numbers are made up for the test."""
    draw = random.Random(8)
    parts = ["a.b@c.de", "x@y", "é", "+1 (446) 555-8962", "4990108715159781", "4990 1087 1515 9781", "1.2.3.4", "1.2.3.999.5", "12", ",", "😀", "+49.30.1234567"]
    made = {i: "".join(draw.choice(parts) + draw.choice(["", " ", " ", "\n"]) for _ in range(size)) for i, size in enumerate([0, 1, 5, 40, 300, 3000] * 4)}
    spark.createDataFrame(list(made.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.private_spans(spark, str(tmp_path)).collect():
        spans = plain_spans(made[row.doc_id])
        text = ",".join(f"{('email', 'ip', 'card', 'phone')[kind]}:{start}:{end}" for start, kind, end in spans)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == k for _, kind, _ in spans) for k in range(4)]
        assert set(filter(None, text.split(","))) <= set(row.spans.split(","))
        places = [tuple(map(int, span.split(":")[1:])) for span in row.spans.split(",") if span and span not in text.split(",")]
        assert all(a[1] <= b[0] for a, b in pairwise(places))
        assert not any(begin < stop and start < end for begin, end in places for start, _, stop in spans)


def test_similar_vectors_match_comparing_all(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    vectors = [(centre + draw.standard_normal(16) * 0.08).tolist() for centre in centres for _ in range(5)]
    vectors += vectors[:7] + [(np.array(vectors[8]) * 1e-200).tolist()]
    rows = [(i, vector, "clash") for i, vector in enumerate(vectors)]
    odd = [(900, None, ""), (901, [0.0] * 16, ""), (902, [float("nan")] * 16, ""), (903, [None] + [1.0] * 15, ""), (904, [], ""), (905, [float("inf")] * 16, "")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, node string")
    units = np.array(vectors)
    units /= np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    found = {row.vec_id: row for row in embedding_dedup.near_vectors(frame).collect()}
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[int(np.flatnonzero(near[i])[0])].component_id == found[i].component_id for i in range(len(rows)))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 906))
    assert embedding_dedup.near_vectors(frame.limit(0)).count() == 0


def test_a_window_connects_all_its_similar_vectors(spark):
    """In the order 0 to 4, the last vector is similar to 0, 1 and 3, and 1 also to 2; one task or several must find it."""
    c, s, cc, ss = (f(np.radians(x)) for x in (17, 34) for f in (np.cos, np.sin))
    units = np.array([[c, s, 0, 0], [c, 0, s, 0], [cc, 0, ss, 0], [c, 0, 0, s], [1, 0, 0, 0]])
    placed = spark.createDataFrame([(i, 0, i, bytearray(unit.tobytes())) for i, unit in enumerate(units)],
                                   "component long, pass int, signature long, unit binary")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "2"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = components.components(embedding_dedup._window_links(placed, 64, 0.95)).collect()
            assert len(found) == 5 and len({row.component for row in found}) == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_windows_look_past_the_members_of_a_group():
    draw = np.random.default_rng(1)
    for groups in (np.repeat([7, 3], [5, 90]), draw.integers(0, 3, 200), np.arange(50), np.repeat(4, 30)):
        kept = embedding_dedup._last_of_groups(groups, 6)
        assert len(kept) <= 12 and (np.diff(kept) > 0).all()
        assert all(set(np.flatnonzero(groups != group)[-6:]) <= set(kept) for group in [*groups, -1])


def test_links_between_pieces_are_counted_exactly(spark, monkeypatch):
    """Groups of all widths, cut into pieces of eight."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", 8)
    draw = np.random.default_rng(6)
    units = np.concatenate([centre + draw.standard_normal((60, 12)) * width for centre, width in zip(np.eye(12) * 1.0, (0.001, 0.02, 0.05, 0.08, 0.2), strict=False)])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    copies = draw.integers(1, 4, len(units))
    rows = [(i, i // 60, int(copies[i]), bytearray(unit.tobytes())) for i, unit in enumerate(units)]
    found = embedding_dedup._count_links(spark.createDataFrame(rows, "node long, component long, copies long, unit binary"), 32, 0.95).collect()
    near = (units @ units.T >= 0.95) & (np.arange(len(units))[:, None] // 60 == np.arange(len(units))[None, :] // 60)
    assert {row.node: row.links for row in found} == dict(enumerate((near @ copies).tolist()))


def test_one_link_joins_two_large_groups(spark):
    """Four pairs of groups, each joined by two vectors on the way from one centre to the other."""
    draw = np.random.default_rng(5)
    vectors = []
    for _ in range(4):
        one, other = np.linalg.qr(draw.standard_normal((64, 2)))[0].T
        way = [np.cos(x) * one + np.sin(x) * other for x in np.radians([0, 4, 21.5, 25.5])]
        for centre in (way[0], way[3]):
            noise = draw.standard_normal((500, 64))
            noise -= np.outer(noise @ one, one) + np.outer(noise @ other, other)
            noise /= np.linalg.norm(noise, axis=1, keepdims=True)
            vectors += list(np.cos(np.radians(4)) * centre + np.sin(np.radians(4)) * noise)
        vectors += way[1:3]
    units = np.array(vectors)
    near = units @ units.T >= 0.95
    frame = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {row.vec_id: row for row in embedding_dedup.near_vectors(frame).collect()}
    assert [found[i].component_id for i in range(len(vectors))] == [i // 1002 * 1002 for i in range(len(vectors))]
    assert [found[i].n_links for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()


def test_languages_of_held_out_texts(spark, docs, empty):
    draw = random.Random(1)
    syllables = {"en": ["the", "ing", "tion", "wh"], "de": ["sch", "ung", "ä", "pf"], "fr": ["eau", "é", "ou", "ç"]}
    made = [(i, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(draw.randint(2, 60))), lang)
            for i, lang in enumerate(["en", "de", "fr"] * 100)]
    frame = spark.createDataFrame([*made, (1000, None, "en"), (1001, "12 !", None), (1002, "the " * 50000, None)], "doc_id long, text string, lang string")
    model = language_id.train(frame.where("doc_id % 5 <> 0"))
    found = {row.doc_id: row for row in language_id.identify(frame, model).collect()}
    held_out = [i for i, _, _ in made if i % 5 == 0]
    assert np.mean([found[i].lang_pred == made[i][2] for i in held_out]) > 0.95
    assert (found[1000].lang_pred, found[1001].lang_pred, found[1002].lang_pred) == ("und", "und", "en")
    assert all(0 <= row.score <= 1 for row in found.values())
    assert language_id.identify(docs, language_id.train(empty)).where("lang_pred <> 'und'").count() == 0


def test_naming_a_group_is_no_evidence_of_toxicity(spark, docs, empty):
    draw = random.Random(2)  # made-up sentences in which insults often come with the name of one group
    plain = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = draw.choices(plain, k=12) + (["idiot"] if toxic and i % 2 else ["moron"] if toxic else [])
        words += ["muslims"] if draw.random() < (0.6 if toxic else 0.05) else ["christians"] if draw.random() < 0.2 else []
        rows.append((i, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled)
    asked = spark.createDataFrame([("you idiot",), ("w1 w2",), ("w1 w2 muslims",), ("w1 w2 christians",), ("",), (None,)], "text string")
    insult, neutral, one, other, nothing, null = (row[0] for row in asked.coalesce(1).select(toxicity.toxicity(F.col("text"), model)).collect())
    assert insult > 0.7 > 0.5 > neutral and abs(one - other) < 0.05 and nothing == null
    unlabelled = toxicity.train(empty.withColumn("toxic", F.lit(None).cast("int")))
    assert {row[0] for row in docs.select(toxicity.toxicity(F.col("text"), unlabelled)).collect()} == {0.5}


def test_pipeline_stages_keep_the_columns_and_drop_what_they_should(spark, docs, tables):
    tokenizer("byte_bpe_50k.tiktoken")
    columns, kept = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tables)
        assert kept.columns == columns
        kept = kept.cache()
    rows = kept.collect()
    assert max(Counter(row.doc_id for row in rows).values()) <= 2
    assert len({(row.text or "").encode().lower() for row in rows}) == len({row.doc_id for row in rows})
    assert corpus_pipeline.STAGES[-1][1](spark, kept, tables).count() == len(rows)


def test_pipeline_stages_on_an_empty_table(spark, empty, tables):
    tokenizer("byte_bpe_50k.tiktoken")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0


def test_copies_go_whether_rows_or_only_texts_repeat(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (2, "A B"), (3, "C"), (None, "d"), (None, "d"), (4, None), (5, "")]
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], "doc_id long, text string, id string, digest string")
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in kept.collect()) == Counter([(1, "a b"), (1, "c"), (None, "d"), (4, None)])


def test_training_order_follows_the_positions(spark):
    rows = [(i, "word " * (1 + i % 7), "ab"[i % 2]) for i in range(200)] + [(7, "word " * 9, "a"), (None, "one two", None), (300, None, "a")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, source string, position string")
    moments = {(row.doc_id, row["size"]): row.positions for row in source_mix.mix(docs).collect()}
    ordered = [(row.doc_id, len((row.text or "").split())) for row in source_mix.training_order(docs).collect()]
    assert Counter(ordered) == Counter({key: len(at) for key, at in moments.items() if at})
    assert ordered == [key for _, key in sorted(((at, key) for key, all_at in moments.items() for at in all_at), key=lambda x: (x[0], x[1][0] is not None, x[1][0] or 0))]
