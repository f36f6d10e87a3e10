"""URL filtering with Bloom filter cascades.

A Bloom filter never misses a listed key but lets some others pass.  A cascade
makes it exact for a known universe of keys: the first filter holds the listed
keys, the second those other keys of the universe that pass the first, the third
the listed keys that pass the second, and so on until none is left over.
Membership is then a chain of bit tests inside the row's own expression: rows
are filtered where they are, with no join and no shuffle.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasframe.llm.storage import stored

#: Bits that one filter may have; a larger list is refused before it is sent to the executors.
MOST_BITS = 1 << 31

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Level(NamedTuple):
    """One Bloom filter: its bits as 64-bit words, their number, and the number of hashes."""

    words: Column
    bits: int
    seeds: range

    def passes(self, key: Column) -> Column:
        tests = []
        for place in _places(key, self.bits, self.seeds):
            word = F.element_at(self.words, (F.shiftright(place, 6) + 1).cast("int"))
            tests.append(word.bitwiseAND(_bit(place)) != 0)
        return reduce(lambda a, b: a & b, tests)


def _places(key: Column, bits: int, seeds: range) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)) for seed in seeds]


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def bloom_filter(keys: DataFrame, n: int, passing: float, first_seed: int = 0) -> Level:
    """A filter of the ``n`` rows' column ``key`` that lets about the share ``passing`` of other keys pass.

    Filters of one cascade need seeds of their own, or a key that passes one by chance would pass them all.
    """
    hashes = min(20, max(1, round(-math.log2(passing))))
    bits = 64 * math.ceil(max(1, n) * hashes / math.log(2) / 64)
    if bits > MOST_BITS:
        raise ValueError(f"{n} keys need {bits} bits, more than one filter may have ({MOST_BITS})")
    seeds = range(first_seed, first_seed + hashes)
    place = F.explode(F.array(*_places(F.col("key"), bits, seeds)))
    filled = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(_bit(F.col("place"))).alias("bits"))
    every = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = filled.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    ordered = words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("all"))
    text = ordered.select(F.array_join(F.col("all.bits").cast("array<string>"), ",")).first()[0]
    return Level(F.split(F.lit(text), ",").cast("array<bigint>"), bits, seeds)  # folded into one constant


class Cascade(NamedTuple):
    """Filters in turn of listed and of unlisted keys."""

    levels: list[Level]

    def contains(self, key: Column) -> Column:
        """Whether ``key``, which must be of the universe the cascade was built over, is listed."""
        if not self.levels:
            return F.lit(False)
        return reduce(lambda deeper, level: level.passes(key) & ~deeper, reversed(self.levels), F.lit(False))


def build_cascade(universe: DataFrame, listed: Column) -> Cascade:
    """A cascade for the rows where ``listed`` holds, exact for every ``key`` of ``universe``, whose keys are distinct."""
    marked = universe.select("key", listed.alias("listed"))
    counts = {row["listed"]: row["count"] for row in marked.groupBy("listed").count().collect()}
    levels: list[Level] = []
    inside, others = marked.where("listed"), marked.where("not listed")
    n, rest = counts.get(True, 0), counts.get(False, 0)
    while n:
        # the first filter lets about as many others pass as there are listed keys, the later ones halve what is left twice
        level = bloom_filter(inside, n, 0.25 if levels else min(0.5, n / max(rest, 1)), 32 * len(levels))
        levels.append(level)
        inside, others = stored(others.where(level.passes(F.col("key")))), inside
        n = inside.count()
    return Cascade(levels)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, shape, part), F.lit("")) for part in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def rule_keys(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The rules that could fit a URL: its host and each parent domain, with the start of its path."""
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    domains = _parents(host)
    starts = F.array_compact(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)))
    return F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))


def _parents(host: Column) -> Column:
    """A host and each of its parent domains."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."))


def listed_hosts(keys: DataFrame, blocklist: DataFrame) -> DataFrame:
    """The hosts among the column ``key`` that the first column of ``blocklist`` holds, themselves or as a parent domain."""
    name = F.translate(F.trim(F.col(blocklist.columns[0])), UPPER, LOWER)
    listed = blocklist.select(name.alias("domain")).where("domain <> ''").distinct()
    hosts = keys.where(~F.contains("key", F.lit("/"))).select("key", F.explode(_parents(F.col("key"))).alias("domain"))
    return hosts.join(listed, "domain").select("key").distinct()


def judge_urls(pages: DataFrame, rules: dict[str, str], *, spam_names: tuple[str, ...] = (), blocklist: DataFrame | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL.

    ``rules`` maps a host and path start, such as ``example.org/fr/``, to
    ``allow`` or ``block``.  A rule fits its host and all subdomains; the longest
    fitting rule wins.  URLs without a rule are blocked if their host is listed as
    spam, that is if a part of the host's name is one of ``spam_names`` or if the
    first column of ``blocklist`` has the host or a parent domain of it, and
    allowed otherwise.  Both lists are cascades over all keys of the table.
    Returns one row per input row: ``id_col``, ``host``, ``path``, ``rule`` (null
    without one) and ``verdict``.  Null and malformed URLs have an empty host and
    are allowed; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    keys = rule_keys(F.col("host"), F.col("path"), rules) if rules else F.array().cast("array<string>")
    universe = stored(urls.select(F.explode(F.array_append(keys, F.col("host"))).alias("key")).distinct())
    named = F.arrays_overlap(F.split("key", r"\."), F.array(*map(F.lit, spam_names)).cast("array<string>"))
    if blocklist is not None:
        universe = stored(universe.join(listed_hosts(universe, blocklist).withColumn("spam", F.lit(True)), "key", "left"))
        named |= F.coalesce("spam", F.lit(False))
    blocking = F.col("key").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    ruled = build_cascade(universe, F.col("key").isin(list(rules)))
    blocked = build_cascade(universe, blocking | (named & ~F.contains("key", F.lit("/"))))  # a rule's key has a path
    fitting = F.array_sort(F.filter(keys, ruled.contains),
                           lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a))
                           .when(a < b, -1).when(a > b, 1).otherwise(0))
    judged = urls.withColumn("rule", F.get(fitting, F.lit(0)))
    return judged.withColumn("verdict", F.when(blocked.contains(F.coalesce("rule", "host")), "block").otherwise("allow"))
