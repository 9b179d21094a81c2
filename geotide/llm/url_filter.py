"""Judges URLs by host and path rules held in cascades of Bloom filters.

The first filter encodes the listed keys. Its false positives among all keys that the
corpus can ask for go into a second filter, the listed keys that this one hits by mistake
into a third, and so on until no mistake is left. Reading the levels in turn gives exact
membership for every key of the corpus, by bit tests alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 4
BITS_PER_KEY = 8
#: Largest filter, in 64-bit words (8 MB, for eight million keys), that goes to every task.
MOST_WORDS = 1 << 20
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Level:
    """One Bloom filter: the 64-bit words of its bits as decimal numbers, and how many there are."""

    bits: str
    words: int


def _places(key: Column, level: int, words: int) -> list[Column]:
    """The bits of a key, from two hashes that differ by level."""
    one, two = F.xxhash64(key, F.lit(2 * level)), F.xxhash64(key, F.lit(2 * level + 1))
    return [F.pmod(F.xxhash64(one, two, F.lit(i)), F.lit(words * 64)) for i in range(HASHES)]


def _build(keys: DataFrame, count: int, level: int) -> Level:
    """Sets the bits of all keys; ``keys`` has the one column ``key``."""
    words = max(1, -(-count * BITS_PER_KEY // 64))
    if words > MOST_WORDS:
        raise ValueError(f"{count} keys are too many for one filter; split the list, for instance by top-level domain")
    place = keys.select(F.explode(F.array(*_places(F.col("key"), level, words))).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    used = place.groupBy(F.floor(F.col("place") / 64).alias("id")).agg(F.bit_or(bit).alias("bits"))
    every = keys.sparkSession.range(words).join(used, "id", "left")
    pair = F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(pair)), lambda x: x["bits"].cast("string")), " ")
    return Level(every.agg(joined).first()[0], words)


def _hit(key: Column, level: int, filter_: Level) -> Column:
    bits = F.split(F.lit(filter_.bits), " ").cast("array<bigint>")  # folded into one constant by the optimizer
    hit = F.lit(True)
    for place in _places(key, level, filter_.words):
        hit &= F.getbit(F.get(bits, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
    return hit


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that separate the listed keys from all other keys of the universe.

    Both tables have the one column ``key``; null keys are never listed. Only keys that
    pass the first level are compared with the list, so the universe is never shuffled whole.
    """
    inside, outside = listed.where("key is not null").distinct(), universe.where("key is not null")
    levels: list[Level] = []
    while count := inside.count():
        levels.append(_build(inside, count, len(levels)))
        passed = outside.where(_hit(F.col("key"), len(levels) - 1, levels[-1])).distinct()
        if len(levels) == 1:
            passed = passed.join(listed, "key", "leftanti")
        inside, outside = passed, inside
    return levels


def contains(levels: Sequence[Level], key: Column) -> Column:
    """Whether the key is listed; exact for the keys of the universe that the cascade was built over."""
    result = F.lit(len(levels) % 2 == 1)
    for i in range(len(levels) - 1, -1, -1):
        result = F.when(_hit(key, i, levels[i]), result).otherwise(F.lit(i % 2 == 1))
    return F.coalesce(result, F.lit(False))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "(?s)^([^/?#]*)", 1)
    return F.translate(host, CAPITALS, CAPITALS.lower()), F.regexp_extract(rest, "(?s)^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host, path, rule, verdict`` to the pages; columns of these names are replaced.

    ``rules`` has ``rule`` (host and path, like ``example.org/news/``) and ``verdict``
    (allow or block). A rule fits its host and all subdomains if the page's path starts
    with the rule's. The longest fitting rule decides, a block before an allow of the same
    text; a page that no rule fits is not listed, and so allowed. Null urls and those without
    ``://`` have an empty host and path.
    """
    rules = rules.where("rule is not null").select("rule", "verdict")
    lengths = [r[0] for r in rules.select(F.length(F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1))).distinct().collect()]
    host, path = split_url(F.col(url))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})

    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    long_enough = F.filter(F.array(*(F.lit(n) for n in sorted(lengths))).cast("array<int>"), lambda n: F.length("path") >= n)
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(long_enough, lambda n: F.concat(s, F.substring(F.col("path"), F.lit(1), n)))))
    keys = F.array_sort(F.array_distinct(keys), lambda a, b: F.length(b) - F.length(a))

    universe = pages.select(F.explode(keys).alias("key"))
    block = build_cascade(rules.where("verdict = 'block'").select(F.col("rule").alias("key")), universe)
    allow = build_cascade(rules.where("verdict = 'allow'").select(F.col("rule").alias("key")), universe)
    fitting = F.get(F.filter(keys, lambda k: contains(block, k) | contains(allow, k)), F.lit(0))
    judged = pages.withColumn("rule", fitting)
    return judged.withColumn("verdict", F.when(contains(block, F.col("rule")), "block").otherwise("allow"))
