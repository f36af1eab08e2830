"""URL filtering: host and path rules, then a list of blocked URLs.

Listed URLs are compared in canonical form, so a listed page is also recognised
under another scheme, mobile or www host, with tracking parameters or a fragment.
The list goes into a blocked Bloom filter: an array of 64-bit words of which each
URL sets a few bits in one. The filter's size is bounded whatever the list's
length, so every task can hold it. URLs that it rules out are allowed at once; only
possible hits are shuffled, to an exact join with the list that removes the false
positives. A list beyond the filter's comfort costs more joining, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.bloom import bloom_filter, might_contain
from cardmill.llm.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: Host, path and verdict; the longest rule that fits a URL decides.
RULES = (("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW))
#: Words in a host name whose pages go on the list of blocked URLs.
HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, ASCII letters in lower case; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host and path without www., m. or trailing slashes, and the query without tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(r"^(?:utm_\w+|ref|fbclid|gclid)(?:=|$)")))
    page = F.concat(F.regexp_replace(host_of(url), r"^(?:www|m)\.", ""), F.regexp_replace(path_of(url), r"/+$", ""))
    return F.when(host_of(url) != "", F.concat_ws("?", page, F.when(F.size(kept) > 0, F.array_join(kept, "&"))))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's."""
    longest_first = sorted(rules, key=lambda rule: (-len(rule[0] + rule[1]), rule))
    cases = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start), F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
             for name, start, verdict in longest_first]
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule:string,verdict:string>")


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Allow or block every page's url (page_id, url) by rule, else by the list (blocked: url).

    Returns page_id, host, path, rule, verdict and listed. Null URLs and URLs without ://
    have an empty host and path, fit no rule and are allowed. Null entries of the list
    are ignored, repeated ones count once; repeated pages keep one row each. Other
    columns are ignored.
    """
    listed = blocked.select(canonical(F.col("url")).alias("canonical")).where(F.col("canonical").isNotNull()).distinct()
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    ruled = pages.select("page_id", host.alias("host"), path.alias("path"), canonical(F.col("url")).alias("canonical")).withColumn(
        "fits", fitting_rule(F.col("host"), F.col("path"), rules))
    probed = ruled.withColumn("possible", might_contain(bloom_filter(listed), F.col("canonical")))
    exact = (probed.where("possible").join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
             .withColumn("listed", F.coalesce("listed", F.lit(False))))
    every = exact.unionByName(probed.where("not possible").withColumn("listed", F.lit(False)))
    return every.select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                        F.coalesce("fits.verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW)).alias("verdict"), "listed")


def urls_of_hosts(pages: DataFrame, host_words: tuple[str, ...] = HOST_WORDS) -> DataFrame:
    """URLs of pages whose host name has one of the words between dots and hyphens."""
    return pages.where(host_of(F.col("url")).rlike(rf"(?:^|[.-])(?:{'|'.join(host_words)})(?:[.-]|$)")).select("url")


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Judge all crawled pages; the list holds the pages of hosts named after advertising, gambling and the like."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, urls_of_hosts(pages))
