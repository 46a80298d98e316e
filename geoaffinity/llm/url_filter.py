"""URL rules as Bloom filter cascades: exact answers from a few bits a rule, without a join.

A rule is a host and a path prefix and covers the host's subdomains.  The keys
a URL could match are its host suffixes combined with its path's folders.  The
first filter of a cascade holds the listed keys, the second those keys of the
corpus that the first lets through by mistake, the third the listed keys that
the second mistakes, and so on until no mistake is left.  For every key of the
corpus it was built over, the cascade then answers exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_keys(host: Column, path: Column, longest: int) -> Column:
    """Keys ``host suffix + path folder`` a URL can match, longest first and at most ``longest`` characters.

    Equal lengths go to the longer host.  Folders end in a slash, so an empty
    path has no key.
    """
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefix = F.substring(path, 1, longest)
    ends = F.filter(F.sequence(F.lit(1), F.greatest(F.length(prefix), F.lit(1))),
                    lambda i: F.substring(prefix, i, F.lit(1)) == "/")
    paths = F.transform(ends, lambda i: F.substring(prefix, F.lit(1), i))
    pairs = F.flatten(F.transform(F.filter(hosts, lambda h: F.length(h) < longest), lambda h: F.transform(
        paths, lambda p: F.struct((-F.length(h) - F.length(p)).alias("size"), (-F.length(h)).alias("host"),
                                  F.concat(h, p).alias("key")))))
    pairs = F.filter(pairs, lambda x: -x["size"] <= longest)
    keys = F.transform(F.array_sort(pairs), lambda x: x["key"])
    return F.when((F.size(folders) > 1) & (host != ""), keys).otherwise(F.array().cast("array<string>"))


class BloomCascade:
    """Exact membership of a universe's keys in a listed set.

    The filters reach the driver and every task; they take about
    ``bits_per_key`` bits a listed key, and building fails beyond ``max_bits``.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, bits_per_key: int = 10, hashes: int = 4,
                 max_bits: int = 1 << 28):
        self.hashes, self.levels = hashes, []
        universe = universe.select(F.col(universe.columns[0]).alias("key"))
        inside = cut_lineage(listed.select(F.col(listed.columns[0]).alias("key")).dropna().distinct())
        # what the next filter holds, and the opposite side it must not let through
        holds, against = inside, None
        while (n := holds.count()) or not self.levels:
            bits = max(64, -(-n * bits_per_key // 64) * 64)
            if bits > max_bits:
                raise ValueError(f"{n} keys need {bits} bits; the filters may have {max_bits}")
            level = len(self.levels)
            self.levels.append((bits, self._words(holds, level, bits)))
            passed = F.col("key").isNotNull() & self._in_level(F.col("key"), level)
            if against is None:
                wrong = universe.where(passed).distinct().join(inside, "key", "left_anti")
            else:
                wrong = against.where(passed)
            holds, against = cut_lineage(wrong), holds

    def _position(self, key: Column, level: int, i: int, bits: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits))

    def _words(self, keys: DataFrame, level: int, bits: int) -> list[int]:
        places = keys.select(F.explode(F.array(*[self._position(F.col("key"), level, i, bits)
                                                 for i in range(self.hashes)])).alias("at"))
        rows = places.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))).alias("set")).collect()
        words = [0] * (bits // 64)
        for r in rows:
            words[r["word"]] = r["set"]
        return words

    def _in_level(self, key: Column, level: int) -> Column:
        bits, words = self.levels[level]
        table = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for i in range(self.hashes):
            at = self._position(key, level, i, bits)
            word = F.get(table, F.floor(at / 64).cast("int"))
            found = found & (F.call_function("shiftrightunsigned", word, (at % 64).cast("int")).bitwiseAND(F.lit(1)) == 1)
        return found

    def contains(self, key: Column) -> Column:
        """Whether the key is listed; exact for keys of the universe."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~self._in_level(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` to each row; same-named input columns are replaced.

    ``rules`` has ``host``, ``path`` (ending in a slash) and ``verdict``
    (``allow`` or ``block``).  The longest matching rule decides; a URL that no
    rule covers, also a null or malformed one, is allowed with a null rule.  A
    key with both verdicts is blocked.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), "verdict").dropna()
    longest = rules.agg(F.coalesce(F.max(F.length("key")), F.lit(0))).first()[0]
    parts = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    universe = parts.select(F.explode(rule_keys(F.col("host"), F.col("path"), longest)).alias("key"))
    listed = BloomCascade(rules.select("key"), universe)
    blocked = BloomCascade(rules.where("verdict = 'block'").select("key"), rules.select("key"))
    return (parts.withColumn("rule", F.get(F.filter(rule_keys(F.col("host"), F.col("path"), longest), listed.contains), F.lit(0)))
            .withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked.contains(F.col("rule")), "block").otherwise("allow")))
