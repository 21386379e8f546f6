"""URL filtering: host and path rules first, an exact Bloom filter cascade for all other hosts."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import persist

BITS_PER_KEY = 10
HASHES = 5
MAX_FILTER_KEYS = 8_000_000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name())):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        answer = F.struct(F.lit(rule.name()).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, answer).otherwise(chosen)
    return chosen


@dataclass(frozen=True)
class BloomLevel:
    """One filter of the cascade: ``bits`` holds its 64-bit words, separated by commas."""

    bits: str
    n_bits: int
    level: int

    def contains(self, key: Column) -> Column:
        # A constant: the optimizer turns the text into an array once, not for each row.
        stored = F.split(F.lit(self.bits), ",").cast("array<bigint>")

        def is_set(i: Column) -> Column:
            at = bit_position(key, self.level, i, self.n_bits)
            return F.getbit(F.get(stored, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1

        return F.forall(F.lit(list(range(HASHES))), is_set)


def bit_position(key: Column, level: int, i: Column, n_bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), i), F.lit(n_bits))


def build_level(keys: DataFrame, n_keys: int, level: int) -> BloomLevel:
    """Set the keys' bits: Spark ORs them by word, and only the finished filter reaches the driver."""
    n_words = max(1, -(-n_keys * BITS_PER_KEY // 64))
    positions = F.transform(F.lit(list(range(HASHES))), lambda i: bit_position(F.col("key"), level, i, n_words * 64))
    at = keys.select(F.explode(positions).alias("at"))
    word = F.floor(F.col("at") / 64)
    one = F.expr("shiftleft(1L, cast(at % 64 as int))")
    stored = dict(at.groupBy(word.alias("word")).agg(F.bit_or(one).alias("bits")).collect())
    return BloomLevel(",".join(str(stored.get(i, 0)) for i in range(n_words)), n_words * 64, level)


def build_cascade(universe: DataFrame) -> list[BloomLevel]:
    """Filters that tell listed keys from all others exactly, within the given universe.

    ``universe`` has every key that will ever be asked for, once, as ``key``, and ``listed``.  Level
    0 stores the listed keys; level 1 stores the keys that pass level 0 by mistake; level 2 stores
    the listed keys that pass level 1 by mistake, and so on until no mistake is left.  A level
    takes ten bits for each of its keys and is part of the query plan; ``judge_urls`` splits a
    universe that is too large for that.  Each level reads the universe, so write it first.
    """
    left, levels = universe.select("key", "listed"), []
    while True:
        stored = left.filter(F.col("listed") == F.lit(len(levels) % 2 == 0))
        n_keys = stored.count()
        if n_keys == 0:
            return levels
        levels.append(build_level(stored, n_keys, len(levels)))
        left = left.filter(levels[-1].contains(F.col("key")))


def is_listed(key: Column, levels: list[BloomLevel]) -> Column:
    """Exact membership: the first level that does not hold the key decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(level.contains(key), answer).otherwise(F.lit(level.level % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, listed_hosts: DataFrame, rules: list[Rule], max_keys: int = MAX_FILTER_KEYS) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for each page.

    The longest fitting rule decides.  Where none fits, the page is blocked if its host is in
    ``listed_hosts`` (column ``host``).  A null URL, or one without ``://``, has an empty host and
    path.  Repeated rows are judged alike; an empty table gives an empty result.

    Hosts are dealt out by their hash into as many parts as it takes for each to hold about
    ``max_keys``.  Each part has a cascade of its own, and its pages are written before the next
    cascade is built, so a plan never holds more than one.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    listed = listed_hosts.select(F.col("host").alias("key"), F.lit(True).alias("listed"))
    universe = persist(
        split.select(F.col("host").alias("key"), F.lit(False).alias("listed"))
        .unionByName(listed.filter("key is not null"))
        .groupBy("key")
        .agg(F.max("listed").alias("listed"))
    )
    chosen = split.withColumn("chosen", matching_rule(F.col("host"), F.col("path"), rules))

    def judge(pages: DataFrame, hosts: DataFrame) -> DataFrame:
        by_list = F.when(is_listed(F.col("host"), build_cascade(hosts)), "block").otherwise("allow")
        return pages.select(
            "page_id", "host", "path", F.col("chosen.rule").alias("rule"), F.coalesce("chosen.verdict", by_list).alias("verdict")
        )

    parts = -(-universe.count() // max_keys)
    if parts <= 1:
        return judge(chosen, universe)

    def is_in(part: int, host: str) -> Column:
        return F.pmod(F.xxhash64(host), F.lit(parts)) == part

    return reduce(DataFrame.unionByName, (persist(judge(chosen.filter(is_in(i, "host")), universe.filter(is_in(i, "key")))) for i in range(parts)))


def copying_hosts(pages: DataFrame, share: float = 1 / 3, min_chars: int = 200) -> DataFrame:
    """Hosts that live on other hosts' articles: at least ``share`` of their pages carry one.

    Pages carry the same article if the openings of all their paragraphs are equal, each up to its
    first inner tag.  Pages with less text than ``min_chars`` count as the host's own, as do null
    pages.  Copies within a host do not matter.
    """
    openings = F.array_join(F.regexp_extract_all("html", F.lit(r"(?i)<p\b[^<>]*>([^<]*)"), F.lit(1)), "\n")
    articles = pages.select(host_of(F.col("url")).alias("host"), openings.alias("text"))
    held = persist(articles.groupBy("host", F.when(F.length("text") >= min_chars, F.xxhash64("text")).alias("article")).agg(F.count("*").alias("n")))
    shared = held.filter("article is not null").groupBy("article").agg(F.min("host").alias("one"), F.max("host").alias("other")).filter("one != other")
    copied = held.join(shared.select("article", F.lit(True).alias("copied")), "article", "left")
    copies = F.sum(F.when(F.col("copied"), F.col("n")).otherwise(0))
    return copied.groupBy("host").agg((copies / F.sum("n")).alias("copied")).filter(F.col("copied") >= share).select("host")
