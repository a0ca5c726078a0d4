"""Judge page URLs by host rules and by a list of unwanted URLs.

The list can be far larger than memory.  A blocked Bloom filter of its canonical URLs, whose size is bounded
whatever the list's length, lets nearly all unlisted pages through without a shuffle; only possible hits go to
an exact hash join with the list, which removes the filter's false positives.  All of it is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.session import shared_dir

# (verdict, host, path prefix): a rule holds for its host and all subdomains; the longest that fits decides.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Query parameters that say where a visitor came from, not which page is shown.
TRACKING = "^(utm_[^=]*|ref|fbclid|gclid)(=|$)"

WORDS = 4  # 64-bit words of a filter block; each key sets two bits in each
BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 17  # 4 MiB of bits, about 10 MB as a broadcast table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    return F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))),
                      F.lit(""))


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling for the addresses of one page; null where there is no host.

    Scheme, ``www.``, default port, fragment, tracking parameters, closing slashes and the parameters' order
    make no difference.
    """
    host = F.regexp_replace(F.regexp_replace(host_of(url), ":(80|443)$", ""), "^www\\.", "")
    query = F.regexp_extract(_after_scheme(url), "^[^?#]*\\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.lit("?"),
                                       F.array_join(F.array_sort(kept), "&")))


def _masks(key: Column) -> list[Column]:
    """The two bits that ``key`` sets in each word of its block."""
    bits = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("long")

    def bit(n: int) -> Column:
        return F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * n).bitwiseAND(63).cast("int"))

    return [bit(2 * k).bitwiseOR(bit(2 * k + 1)) for k in range(WORDS)]


def bloom_blocks(listed: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """The filter as a table: ``block`` and its words, at most ``n_blocks`` rows."""
    masked = listed.select(F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block"),
                           *[m.alias(f"w{k}") for k, m in enumerate(_masks(F.col(key)))])
    return masked.groupBy("block").agg(*[F.bit_or(f"w{k}").alias(f"w{k}") for k in range(WORDS)])


def rule_columns(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; both null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):  # later ones go before earlier ones
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix)
        rule = F.when(fits, F.lit(domain + prefix)).otherwise(rule)
        verdict = F.when(fits, F.lit(said)).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               page_id: str = "page_id", url: str = "url", listed_url: str = "url",
               max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` (allow or block).

    A rule decides where one fits; elsewhere a page is blocked if its canonical URL is on the list.  Other
    columns of either table are ignored.  Null URLs and those without ``://`` have an empty host and path and are
    allowed.  Repeated pages give repeated rows; repeated, null or empty list entries change nothing.
    """
    shared_dir(pages.sparkSession)
    wanted = (listed.select(canonical(F.col(listed_url)).alias("canonical")).where("canonical is not null")
              .distinct().checkpoint())
    n_blocks = min(max_blocks, max(1, wanted.count() * BITS_PER_KEY // (64 * WORDS)))
    address = F.col("url")
    rule, verdict = rule_columns(F.col("host"), F.col("path"), rules)
    parsed = (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
              .select("page_id", host_of(address).alias("host"), path_of(address).alias("path"),
                      canonical(address).alias("canonical"))
              .withColumns({"rule": rule, "ruled": verdict}))
    blocks = F.broadcast(bloom_blocks(wanted, "canonical", n_blocks))  # at most max_blocks rows
    held = [F.col(f"w{k}").bitwiseAND(m) == m for k, m in enumerate(_masks(F.col("canonical")))]
    probed = (parsed.withColumn("block", F.pmod(F.xxhash64("canonical"), F.lit(n_blocks)))
              .join(blocks, "block", "left")
              .withColumn("possible", F.coalesce(held[0] & held[1] & held[2] & held[3], F.lit(False))))
    passed = probed.where("not possible").withColumn("listed", F.lit(False))
    sure = (probed.where("possible").join(wanted.withColumn("hit", F.lit(True)), "canonical", "left")
            .withColumn("listed", F.col("hit").isNotNull()))
    columns = ["page_id", "host", "path", "rule", "listed", "ruled"]
    return (passed.select(columns).unionByName(sure.select(columns))
            .select("page_id", "host", "path", "rule", "listed",
                    F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
            .withColumnRenamed("page_id", page_id))
