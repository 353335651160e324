"""URL filters: rules on host and path, tested by a cascade of Bloom filters.

A filter encodes the listed keys; the next one encodes the keys of the corpus
that the first lets through wrongly, the one after that the listed keys which
the second lets through, and so on until none is left. Over the corpus's whole
set of keys the answer is then exact, and judging a URL takes no join: the
filters are constants of a few bits per listed key, so a list may hold millions.

A rule is ``(action, host, path)``. It fits its host and all subdomains when
the URL's path starts with the rule's path; the longest fitting rule decides.
Where none fits, a URL is blocked if a label of its host is the name of a blocked site,
whatever the ending it currently uses, and any other is allowed.

Defined cases: a NULL URL or one without ``://`` has empty host and path and is
allowed; URLs of any length are read whole; repeated rows are all judged; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.functions.once import computed_once
from feedmatch.llm.common import as_rows, materialize, read_input

#: Allowed and blocked parts of the web, by registry, site and section.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Names of advertisers, link farms and adult or gambling sites. They often change their ending, seldom their name.
BLOCKED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, "^(?s).*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From the host's end to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _candidates(host: Column, path: Column, listed: list[tuple[str, str]]) -> Column:
    """The keys under which a URL could be listed: one for each number of host
    labels and length of path that any listed key has."""
    keys = []
    for labels, chars in sorted({(h.count(".") + 1, len(p)) for h, p in listed}):
        part = F.substring_index(host, ".", -labels)
        fits = (F.length(host) > 0) & (F.size(F.split(host, "\\.")) >= labels) & (F.length(path) >= chars)
        keys.append(F.when(fits, F.concat(part, F.lit("|"), F.substring(path, 1, chars))))
    return F.array_compact(F.array(*keys))


def _positions(key: Column, level: int, hashes: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(bits)) for k in range(hashes)]


class Cascade:
    """Alternating Bloom filters for ``listed`` keys (one column), exact over ``universe``
    (one column ``key``, each key once). Only the filters reach the driver; their size
    follows the list, not the corpus."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[tuple[int, int, bytes]] = []
        marked = listed.toDF("key").distinct().withColumn("listed", F.lit(True))
        known = materialize(universe.join(marked, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")), "known_keys")
        size = known.agg(F.count_if("listed"), F.count("*")).first()
        inside, others = size[0] or 0, (size[1] or 0) - (size[0] or 0)
        encode_listed = True
        while inside:
            level = len(self.levels)
            # As many false positives as listed keys at first, half of them from then on.
            hashes = max(1, math.ceil(math.log2(max(2.0, others / inside)))) if not level else 1
            bits = 64 * max(1, math.ceil(1.45 * hashes * inside / 64))
            rest = known.where(self._passed()) if level else known
            encoded = rest.where(F.col("listed") == F.lit(encode_listed))
            bit = F.explode(F.array(*_positions(F.col("key"), level, hashes, bits))).alias("bit")
            table = bytearray(bits // 8)
            for r in encoded.select(bit).groupBy(F.expr("bit div 8").alias("at")).agg(
                    F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("byte")).toLocalIterator():
                table[r["at"]] = r["byte"]
            self.levels.append((hashes, bits, bytes(table)))
            encode_listed = not encode_listed
            wrong = known.where((F.col("listed") == F.lit(encode_listed)) & self._passed())
            inside, others = wrong.count(), inside

    def _holds(self, level: int, key: Column) -> Column:
        hashes, bits, table = self.levels[level]
        byte = lambda at: F.conv(F.hex(F.substring(F.lit(table), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return reduce(lambda a, b: a & b, [
            F.getbit(byte(at), (at % 8).cast("int")) == 1 for at in _positions(key, level, hashes, bits)])

    def _passed(self) -> Column:
        return reduce(lambda a, b: a & b, [self._holds(i, F.col("key")) for i in range(len(self.levels))])

    def contains(self, key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(range(len(self.levels))):
            answer = self._holds(level, key) & ~answer
        return answer


def judge_urls(pages: DataFrame, url: str = "url", rules=RULES, blocked_sites: DataFrame | None = None) -> DataFrame:
    """``row`` (the page as it came) with host, path, the deciding ``rule`` (host
    and path, or NULL) and the ``verdict``. ``blocked_sites`` has one column of names, ``BLOCKED_SITES`` if left out."""
    spark = pages.sparkSession
    keys_of = lambda names: spark.createDataFrame([(n,) for n in names], "key string")
    blocked = keys_of(BLOCKED_SITES) if blocked_sites is None else blocked_sites
    address = F.col("row")[url]
    located = as_rows(pages).select("row", computed_once(host_of(address).alias("host"), path_of(address).alias("path")))
    listed = [(h, p) for _, h, p in rules]
    keys = located.select("row", "host", "path", computed_once(
        _candidates(F.col("host"), F.col("path"), listed).alias("keys"),
        F.split("host", "\\.").alias("labels")))
    universe = materialize(keys.select(F.explode(F.concat("keys", "labels")).alias("key")).distinct(), "url_keys")
    in_rules = Cascade(keys_of(f"{h}|{p}" for h, p in listed), universe)
    blocking = Cascade(keys_of(f"{h}|{p}" for action, h, p in rules if action == "block"), universe)
    in_sites = Cascade(blocked, universe)
    longest = F.array_max(F.transform(
        F.filter("keys", in_rules.contains), lambda k: F.struct(F.length(k), F.instr(k, "|"), k.alias("key"))))["key"]
    found = keys.select("row", "host", "path", "labels", computed_once(longest.alias("key")))
    return found.select(
        "row", "host", "path", F.replace("key", F.lit("|"), F.lit("")).alias("rule"),
        F.when(F.col("key").isNotNull(), F.when(blocking.contains(F.col("key")), "block").otherwise("allow"))
        .when(F.exists("labels", in_sites.contains), "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every stored page."""
    pages = read_input(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict")
