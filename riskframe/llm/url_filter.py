"""URL filters: rules by host and path, and a list of URLs behind a blocked Bloom filter.

The list's canonical URLs set a few bits each in one 256-bit block.  The blocks form a table of
bounded size, so it can be broadcast whatever the length of the list.  URLs whose bits are all
set may be listed; only those go on to an exact hash join with the list, which removes the
false positives.  A longer list means more candidates, never another verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.spool import Spool

BLOCKS = 1 << 18
LANES = 4
#: Query parameters that do not change the page: tracking and referral.
TRACKING = r"(utm_[^=&]*|gclid|fbclid|ref)"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, fragment, tracking parameters or final slash.

    Null where there is no host.
    """
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, rf"(^|&){TRACKING}=[^&]*", "")
    query = F.regexp_replace(query, "^&+", "")
    page = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""),
                    F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))
    return F.when(host_of(url) != "", page)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, such as ``example.com/en/``, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _lane_bits(key: Column) -> list[Column]:
    """Two bits in each of the block's 64-bit lanes."""
    h = F.xxhash64(key, F.lit(1))
    return [_bit(h, 12 * k).bitwiseOR(_bit(h, 12 * k + 6)) for k in range(LANES)]


def _bit(h: Column, start: int) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, start).bitwiseAND(F.lit(63)).cast("int"))


def bloom_blocks(keys: DataFrame) -> DataFrame:
    """The filter of column ``key``: a row for each of at most ``BLOCKS`` blocks that has bits."""
    lanes = [b.alias(f"lane{k}") for k, b in enumerate(_lane_bits(F.col("key")))]
    return (keys.select(_block(F.col("key")).alias("block"), *lanes).groupBy("block")
            .agg(*(F.bit_or(f"lane{k}").alias(f"lane{k}") for k in range(LANES))))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for every row of ``pages``.

    ``rules`` maps host-and-path rules to ``allow`` or ``block``; ``listed`` has a column ``url`` of
    URLs to block.  A fitting rule decides; otherwise a URL is blocked if its canonical form is on
    the list.  Null URLs, and texts that are no URL, have an empty host and are allowed unless a
    rule says otherwise.  Repeated rows are judged alike; an empty list blocks nothing.
    """
    spool = Spool(pages.sparkSession, "urls")
    keys = spool.write(listed.select(canonical(F.col("url")).alias("key")).where("key IS NOT NULL").distinct(), "list")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), canonical(F.col("url")).alias("key"))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    probed = rows.withColumn("block", _block(F.col("key"))).join(F.broadcast(bloom_blocks(keys)), "block", "left")
    hit = F.lit(True)
    for k, bits in enumerate(_lane_bits(F.col("key"))):
        hit = hit & (F.col(f"lane{k}").bitwiseAND(bits) == bits)
    judged = spool.write(probed.select("page_id", "host", "path", "rule", "key",
                                       F.coalesce(hit, F.lit(False)).alias("maybe")), "probed")
    sure = judged.where("NOT maybe").withColumn("listed", F.lit(False))
    checked = judged.where("maybe").join(keys.withColumn("listed", F.lit(True)), "key", "left")
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    by_list = F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))
    return (sure.unionByName(checked).withColumn("listed", F.coalesce("listed", F.lit(False)))
            .select("page_id", "host", "path", "rule", F.coalesce(verdict, by_list).alias("verdict"), "listed"))
