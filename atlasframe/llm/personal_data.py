"""Spans of personal data in whole texts.

Formats with a checkable shape (e-mail and IP addresses, card and telephone
numbers) are found by pattern and validated.  Credentials have no fixed shape,
and people also write addresses and numbers in ways that miss these formats:
generous generators propose every long run of token characters and every near
miss.  Those that a key word or a published prefix gives away are taken, and
boosted trees decide on the others.  The trees learn from the whole corpus: the
given-away candidates are the positive examples, but what gives them away is no
feature, so the trees know only what a candidate looks like and whether it is part
of an address.  All candidates enter as counts per combination of features, a
table whose size does not depend on the corpus.  Texts stay inside
Spark's own expressions; only those counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasframe.llm.storage import stored

# Repetitions are possessive and candidates start only at the start of a run, so long runs take linear time.
_LOCAL, _TOKEN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9+/_-]"
EMAIL = rf"{_LOCAL}(?:(?<!{_LOCAL}{_LOCAL})|(?<=\G{_LOCAL})){_LOCAL}*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CREDENTIAL = rf"{_TOKEN}(?<!{_TOKEN}{_TOKEN}){_TOKEN}{{15,}}+"

# Near misses: a bracketed "at", bracketed dots, other separators, and no country code.
EMAIL_LIKE = (rf"{_LOCAL}(?<!{_LOCAL}{_LOCAL}){_LOCAL}*+\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]++"
              r"(?:(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?)[A-Za-z0-9-]++)++")
IP_LIKE = r"[0-9](?<![0-9][0-9])[0-9]*+(?:[\[(]\.[\])][0-9]++){3}"
CARD_LIKE = r"[0-9](?<![0-9][0-9])(?:[\x20./_-]{0,3}[0-9])++"
PHONE_LIKE = r"[(0-9](?<![(0-9][(0-9])(?:[\x20()./-]{0,3}[0-9])++"

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Words before a credential, and the fixed start of a published kind of access key.
KEY_WORDS = r"(?i)(?:password|passwd|token|secret|api.?key)\s*[=:]\s*[\"']?$"
KEY_PREFIX = "^AKIA[0-9A-Z]{16}$"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


#: Kinds in the order in which spans at one place are listed: pattern, a character each match has, and its check.
KINDS = {
    "email": (EMAIL, "@", lambda match: F.lit(True)),
    "ip": (IP, ".", lambda match: match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    "card": (CARD, "", _is_card),
    "phone": (PHONE, "+", lambda match: F.length(_digits(match)).between(10, 15)),
    "credential": (CREDENTIAL, "", lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]") | match.rlike(KEY_PREFIX)),
}
#: Generators of candidates: the kind they propose, and the words before a match that give it away.
PROPOSED = {
    "credential": ("credential", KEY_WORDS),
    "email_like": ("email", r"(?i)(?:mail|contact|write to)\s*:?\s*$"),
    "ip_like": ("ip", r"(?i)\b(?:ip|host|server|address)\s*[=:]?\s*$"),
    "card_like": ("card", r"(?i)\b(?:card|visa|mastercard|amex)(?: number| no\.?)?\s*[=:]?\s*$"),
    "phone_like": ("phone", r"(?i)\b(?:phone|tel|telephone|mobile|fax|call)\.?\s*:?\s*$"),
}
PATTERNS = KINDS | {
    "email_like": (EMAIL_LIKE, "at", lambda match: F.lit(True)),
    "ip_like": (IP_LIKE, ".", lambda match: F.translate(match, "[]()", "").rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    "card_like": (CARD_LIKE, "", _is_card),
    "phone_like": (PHONE_LIKE, "", lambda match: F.length(_digits(match)).between(10, 15)),
}


class Split(NamedTuple):
    """Rows whose ``feature`` is at most ``cut`` go below, the others above."""

    feature: int
    cut: int
    below: Split | float
    above: Split | float


def _format_and_context(generator: str, value: Column, before: Column) -> Column:
    """Features of a candidate, each one of a few whole numbers; the first one is the generator's place.

    Random strings of any alphabet change often between letters and digits and hold no long words, so a
    credential of an unknown format looks like the known ones.
    """
    plain = F.regexp_replace(value, "[^A-Za-z0-9]", "")
    marks = F.length(value) - F.length(plain)
    if generator == "credential":
        changes = F.length(F.regexp_replace(plain, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])", " ")) - F.length(plain)
        shape = (F.least(changes * 16 / F.length(plain), F.lit(2)), value.rlike("[a-z]{8}"), marks * 12 > F.length(value))
    else:
        shape = (F.length(plain) if generator in ("card_like", "phone_like") else F.lit(0), F.least(marks, F.lit(6)), value.rlike(r"^\(|^0"))
    features = (F.lit(list(PROPOSED).index(generator)), *shape, before.rlike("[/.?&#%@]$"))
    return F.array(*(feature.cast("int") for feature in features))


def boost(rows: list[tuple[list[int], int, int]], rounds: int = 20, rate: float = 0.5, depth: int = 3) -> list[Split | float]:
    """Gradient-boosted trees for the log-odds of label 1, from rows of features, label and count."""
    scores = [0.0] * len(rows)
    trees = []
    for _ in range(rounds):
        slopes = []
        for (_, label, count), score in zip(rows, scores, strict=True):
            p = 1 / (1 + math.exp(-score))
            slopes.append((count * (label - p), count * p * (1 - p)))
        tree = _grow(rows, slopes, range(len(rows)), depth, rate)
        trees.append(tree)
        scores = [score + evaluate(tree, row[0]) for row, score in zip(rows, scores, strict=True)]
    return trees


def _grow(rows, slopes, members, depth: int, rate: float) -> Split | float:
    def value(part) -> tuple[float, float]:
        first, second = (sum(slopes[i][k] for i in part) for k in (0, 1))
        return first * first / (second + 1), rate * first / (second + 1)

    gain, leaf = value(members)
    best = None
    if depth:
        for feature, cut in sorted({(f, x) for i in members for f, x in enumerate(rows[i][0])}):
            below = [i for i in members if rows[i][0][feature] <= cut]
            if 0 < len(below) < len(members):
                above = [i for i in members if rows[i][0][feature] > cut]
                better = value(below)[0] + value(above)[0]
                if better > gain + 1e-9:
                    gain, best = better, (feature, cut, below, above)
    if best is None:
        return leaf
    feature, cut, below, above = best
    return Split(feature, cut, _grow(rows, slopes, below, depth - 1, rate), _grow(rows, slopes, above, depth - 1, rate))


def evaluate(tree: Split | float, features: list[int]) -> float:
    while isinstance(tree, Split):
        tree = tree.below if features[tree.feature] <= tree.cut else tree.above
    return tree


def calibrated_thresholds(trees: list[Split | float], rows: list[tuple[list[int], int, int]], recall: float) -> tuple[float, float]:
    """The least scores for candidates without and with a sign of what they are; infinite if no row has label 1.

    Candidates with a sign need the score that all but a tenth of the share missing from ``recall`` reach.  Those without
    one need the score that the share ``recall`` of these examples reach, and must still have half the probability of
    label 1 among all rows.  Rows with label 0 may be of the same kind, so they do not count as errors.
    """
    given = sorted(((sum(evaluate(tree, row[0]) for tree in trees), row[2]) for row in rows if row[1]), reverse=True)
    total = sum(count for _, count in given)
    if not total:
        return math.inf, math.inf

    def reached_by(share: float) -> float:
        reached = 0
        for score, count in given:
            reached += count
            if reached >= share * total:
                return score
        return given[-1][0]

    half = total / sum(row[2] for row in rows) / 2
    return max(reached_by(recall), math.log(half / (1 - half))), reached_by(1 - (1 - recall) / 10)


def accepted_features(known: list[tuple[int, list[int], int, int]], recall: float) -> list[tuple[list[int], int]]:
    """The combinations of one generator's features and label that its trees select, from rows of half, features, label and count.

    The trees learn from one half, and the other one sets the thresholds.
    """
    learnt, held_out = ([row[1:] for row in known if row[0] == half] for half in (0, 1))
    if not any(row[1] for row in learnt) or not any(row[1] for row in held_out):
        learnt = held_out = [row[1:] for row in known]
    trees = boost(learnt)
    thresholds = calibrated_thresholds(trees, held_out, recall)
    return [(row[1], row[2]) for row in known if sum(evaluate(tree, row[1]) for tree in trees) >= thresholds[row[2]]]


def _matches(text: Column, kind: str) -> Column:
    pattern, sign, _ = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(sign)), found).otherwise(F.array().cast("array<string>")) if sign else found


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of whole numbers, ``join`` over all values up to it.

    Every step joins each value with the one twice as far ahead as in the step before, so an array of n values takes
    log n steps.  ``join`` gets a null as its second value where there is nothing so far ahead.
    """
    reaches = F.array(*(F.lit(1 << bit) for bit in range(31)))
    return F.aggregate(F.filter(reaches, lambda reach: reach < F.size(values)), values, lambda joined, reach: F.transform(
        joined, lambda value, i: join(value, F.get(joined, i - reach))))


def _located(kind: str) -> Column:
    """Start, end, text and preceding characters of the matches that pass the kind's check.

    The text between the matches and the matches themselves add up to each one's place, in code points.
    """
    matches, between = F.col(f"{kind}_matches"), F.col(f"{kind}_between")
    steps = F.transform(matches, lambda _, i: F.length(F.get(between, i)) + F.coalesce(F.length(F.get(matches, i - 1)), F.lit(0)))
    starts = _running(steps, lambda total, ahead: total + F.coalesce(ahead, F.lit(0)))
    spans = F.transform(starts, lambda start, i: F.struct(
        start.alias("start"), (start + F.length(F.get(matches, i))).alias("end"), F.get(matches, i).alias("value"),
        F.right(F.get(between, i), F.lit(16)).alias("before")))
    return F.when(F.size(between) > 0, F.filter(spans, lambda span: PATTERNS[kind][2](span["value"]))).otherwise(F.array())


def _apart(spans: str) -> Column:
    """Of sorted candidates and checked spans, which have no label, the candidates that overlap no checked span."""
    checked = lambda value: F.transform(spans, lambda span: F.when(span["label"].isNull(), span[value]))
    ended = _running(checked("end"), F.greatest)
    following = F.reverse(_running(F.reverse(checked("start")), F.least))
    judged = F.zip_with(spans, F.arrays_zip(ended.alias("ended"), following.alias("following")), lambda span, near: F.when(
        span["label"].isNotNull() & (F.coalesce(near["ended"], F.lit(0)) <= span["start"])
        & (F.coalesce(near["following"], span["end"]) >= span["end"]), span))
    return F.filter(judged, lambda span: span.isNotNull())


def _first(spans: str) -> Column:
    """Of sorted spans, those that begin where all before them have ended."""
    ended = _running(F.transform(spans, lambda span: span["end"]), F.greatest)
    before = F.concat(F.array(F.lit(0)), ended)
    return F.filter(F.zip_with(spans, F.slice(before, F.lit(1), F.size(spans)), lambda span, end: F.when(end <= span["start"], span)),
                    lambda span: span.isNotNull())


def _of_kind(spans: Column, kind: Column) -> Column:
    return F.transform(spans, lambda span: F.struct(span["start"].alias("start"), kind.alias("kind"), span["end"].alias("end")))


def span_text(spans: str) -> Column:
    """A column of spans as ``kind:start:end``, comma-joined, by start and then by kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", recall: float = 0.95) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns one row per input row: ``id_col``; ``checked`` and ``spans``, arrays of
    structs ``start``, ``kind`` (a place in ``KINDS``) and ``end``, in code points
    with the end exclusive; ``checked`` has the spans of validated formats and
    ``spans`` also the credentials and near misses that the trees select; of two that overlap, the one that starts first or else is longer.
    ``recall`` is the share of given-away examples that the trees must find by their form alone.  Null
    and empty texts have no spans; other columns are ignored.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    matched = texts.select("*", *(_matches(F.col("text"), kind).alias(f"{kind}_matches") for kind in PATTERNS))
    cut = [F.when(F.exists(f"{kind}_matches", PATTERNS[kind][2]), F.split("text", PATTERNS[kind][0], -1))
           .otherwise(F.array().cast("array<string>")).alias(f"{kind}_between") for kind in PATTERNS]
    located = matched.select(id_col, *(f"{kind}_matches" for kind in PATTERNS), *cut)
    names = list(KINDS)
    spans = [_of_kind(_located(kind), F.lit(number)) for number, kind in enumerate(names[:-1])]

    def candidates(generator: str) -> Column:
        kind, words = PROPOSED[generator]
        given = lambda span: span["before"].rlike(words) | (span["value"].rlike(KEY_PREFIX) if kind == "credential" else F.lit(False))
        return F.transform(_located(generator), lambda span: F.struct(
            span["start"].alias("start"), (-span["end"]).alias("minus_end"), F.lit(names.index(kind)).alias("kind"), span["end"].alias("end"),
            _format_and_context(generator, span["value"], span["before"]).alias("features"), given(span).cast("int").alias("label")))

    found = located.select(id_col, F.concat(*spans).alias("checked"), F.concat(*map(candidates, PROPOSED)).alias("candidates"))
    unlabelled = F.transform("checked", lambda span: F.struct(
        span["start"].alias("start"), (-span["end"]).alias("minus_end"), span["kind"].alias("kind"), span["end"].alias("end"),
        F.lit(None).cast("array<int>").alias("features"), F.lit(None).cast("int").alias("label")))
    found = found.withColumn("all", F.array_sort(F.concat(unlabelled, "candidates")))
    found = stored(found.select(id_col, "checked", _apart("all").alias("candidates")))

    known = (found.select(F.pmod(F.xxhash64(id_col), F.lit(2)).alias("half"), F.explode("candidates").alias("c"))
             .groupBy("half", "c.features", "c.label").count().collect())
    accepted = {" ".join(map(str, [*features, label])) for place in range(len(PROPOSED))
                for features, label in accepted_features([tuple(row) for row in known if row["features"][0] == place], recall)}
    selected = F.filter("candidates", lambda c: F.concat_ws(" ", F.array_join(c["features"], " "), c["label"].cast("string")).isin(sorted(accepted)))
    found = found.withColumn("selected", selected)
    chosen = F.transform(_first("selected"), lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return found.select(id_col, F.array_sort("checked").alias("checked"), F.array_sort(F.concat("checked", chosen)).alias("spans"))
