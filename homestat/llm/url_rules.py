"""Judge URLs by host and path rules through a cascade of Bloom filters.

The keys are host and path prefixes. Every key that any URL of the corpus
could match is known, so the filters can be made exact for this corpus: the
first filter holds the listed keys, the second the unlisted corpus keys that
pass the first, the third the listed keys that pass the second, and so on
until nothing passes wrongly. A lookup walks down the levels until a filter
says no; the level tells whether the key is listed. URLs are judged in one
pass over the table, with no join.

A filter is an array of 64-bit words, built by grouping bit positions. Lists
too long for one array are split by key hash into several cascades, which are
applied one after the other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.functions.literals import literal_table
from homestat.llm.tables import read_table, stored


class Rule(NamedTuple):
    host: str
    path: str  # a prefix of the URL's path, from its first slash
    verdict: str


SITE_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]
UNLISTED_VERDICT = "allow"
BITS_PER_KEY = 12
PROBES = 4
KEYS_PER_CASCADE = 500_000  # keeps the filters of one cascade near 1 MB


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def candidate_keys(host: str, path: str, prefix_lengths: list[int]) -> Column:
    """Every key the URL could match: the host and its parent domains, each with each prefix of the path."""
    lengths = ", ".join(map(str, prefix_lengths))
    return F.expr(f"""CASE WHEN {host} = '' THEN CAST(array() AS array<string>) ELSE flatten(transform(
        sequence(1, size(split({host}, '[.]'))), i -> transform(
            filter(array({lengths}), n -> n <= length({path})),
            n -> concat(substring_index({host}, '.', -i), substr({path}, 1, n))))) END""")


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(PROBES)]


def _filter_words(keys: DataFrame, level: int) -> tuple[int, list[int]]:
    """The Bloom filter over ``keys`` (key): its number of bits and its 64-bit words."""
    bits = 64 * -(-max(keys.count(), 1) * BITS_PER_KEY // 64)
    words = dict(keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("bit"))
                 .groupBy(F.floor(F.col("bit") / 64).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int)))").alias("bits")).collect())
    return bits, [words.get(i, 0) for i in range(bits // 64)]


def _passes(key: Column, level: int, bits: int, words: Column) -> Column:
    result = F.lit(True)
    for p in _positions(key, level, bits):
        word = F.element_at(words, (F.floor(p / 64) + 1).cast("int"))
        result = result & (F.call_function("getbit", word, (p % 64).cast("int")) == 1)
    return result


def _words_literal(words: list[int]) -> Column:
    return F.from_json(F.lit(str(words)), "array<bigint>")


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[tuple[int, list[int]]]:
    """Filters that tell the ``listed`` keys from all others in ``universe`` (both: distinct ``key``) without error."""
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    levels: list[tuple[int, list[int]]] = []
    while not levels or not inside.isEmpty():
        bits, words = _filter_words(inside, len(levels))
        passing = outside.where(_passes(F.col("key"), len(levels), bits, _words_literal(words)))
        levels.append((bits, words))
        inside, outside = stored(passing, "url-keys"), inside
    return levels


def is_listed(key: Column, levels: list[tuple[int, list[int]]]) -> Column:
    """Whether a key of the universe is listed: true if the first filter that rejects it has an odd place, from 0."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        bits, words = levels[level]
        answer = F.when(_passes(key, level, bits, _words_literal(words)), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED_VERDICT) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every row of ``pages`` (page_id, url, any other columns).

    ``rules`` has host, path (a prefix starting with a slash) and verdict. A
    rule fits its host and all subdomains. A URL that no rule fits gets a
    NULL rule and the verdict ``unlisted``; so does a NULL URL or one without
    ``://``, whose host and path are empty.
    """
    spark = pages.sparkSession
    rules = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict").dropDuplicates(["key"])
    lengths = sorted(r[0] for r in rules.select("n").distinct().collect()) or [1]
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = urls.withColumn("keys", candidate_keys("host", "path", lengths))
    universe = stored(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")

    # The verdict travels in the list itself: one cascade per verdict and part of the list.
    parts = -(-rules.count() // KEYS_PER_CASCADE)
    found = keyed.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(unlisted))
    for verdict in sorted(r[0] for r in rules.select("verdict").distinct().collect()):
        for part in range(parts):
            mine = lambda key: F.pmod(F.xxhash64(key), F.lit(parts)) == part
            listed = rules.where((F.col("verdict") == verdict) & mine(F.col("key"))).select("key")
            levels = build_cascade(listed.join(universe, "key", "left_semi"), universe.where(mine(F.col("key"))))
            hits = F.filter("keys", lambda k: mine(k) & is_listed(k, levels))
            longest = F.array_max(F.transform(hits, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))
            found = found.withColumn("hit", longest["key"])
            better = F.col("hit").isNotNull() & (F.col("rule").isNull() | (F.length("hit") > F.length("rule")))
            found = found.select("page_id", "host", "path", "keys", F.when(better, F.col("hit")).otherwise(F.col("rule")).alias("rule"),
                                 F.when(better, F.lit(verdict)).otherwise(F.col("verdict")).alias("verdict"))
            if parts > 1:
                found = stored(found, "judged-urls")  # so that one task never holds the filters of all parts
    return found.drop("keys")


def site_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, fitting site rule and verdict."""
    rules = literal_table(spark, SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)
