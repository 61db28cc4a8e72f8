"""Allow and block URLs by rules on hosts and paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The lower-case host after the first ``://`` and the path after it, up to
    a query string or fragment; both empty for null or without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    part = lambda group: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _expressions(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """All that a rule for a URL can say: the last labels of its host, each
    followed by a start of its path, as long as any rule's."""
    parts = F.split(host, r"\.", -1)
    counts = F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels)))
    hosts = F.transform(counts, lambda n: F.array_join(F.slice(parts, -n, n), "."))
    cuts = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(cuts, lambda n: F.concat(h, F.substr(path, F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row for each row of ``pages`` (``page_id``, ``url``): ``page_id``,
    ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule
    fits its host and all subdomains where the URL's path starts with the
    rule's. The longest rule wins (host and path together); between equally long
    ones the longer host, then block. Where none fits, ``rule`` is null and the
    verdict is ``default``. Rules with a null, and those whose path is neither
    empty nor starts with ``/``, never fit. Null, empty and repeated URLs are
    judged like others; further columns are ignored.

    Each distinct host and start of path is expanded once into expressions, which
    meet the rules on the first digits of their hashes; whole hashes decide."""
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna()
             .where("path = '' OR path LIKE '/%'"))
    shape = rules.agg(F.collect_set(F.length("path")).alias("lengths"),
                      F.max(F.size(F.split("host", r"\.", -1))).alias("labels")).first()
    lengths = sorted(shape["lengths"]) or [0]
    digest = F.sha2("expression", 256)
    start = F.substring(digest, 1, PREFIX_DIGITS)
    rank = F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host"),
                    (F.col("verdict") == "block").alias("block"), F.concat("host", "path").alias("rule"),
                    F.col("verdict").alias("verdict"))
    rules = (rules.select(F.concat("host", "path").alias("expression"), rank.alias("rank"))
             .groupBy("expression").agg(F.max("rank").alias("rank"))
             .select(start.alias("start"), digest.alias("rule_digest"), "rank"))

    host, path = host_and_path("url")
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "head", F.substring("path", 1, lengths[-1]))
    found = (judged.select("host", "head").distinct()
             .select("host", "head", F.explode(_expressions(F.col("host"), F.col("head"), shape["labels"] or 1, lengths))
                     .alias("expression"))
             .withColumns({"start": start, "digest": digest}).join(rules, "start")
             .where("digest = rule_digest").groupBy("host", "head").agg(F.max("rank").alias("rank")))
    return (judged.join(found, ["host", "head"], "left")
            .select("page_id", "host", "path", F.col("rank.rule").alias("rule"),
                    F.coalesce("rank.verdict", F.lit(default)).alias("verdict")))
