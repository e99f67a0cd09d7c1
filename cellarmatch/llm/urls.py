"""Judge URLs by host and path rules.

A rule is a host with a path that ends in a slash, such as ``example.net/en/``.
It fits the host itself and all its subdomains, for URLs whose path starts with
the rule's path. A URL is expanded into every (host suffix, path prefix)
expression that could be a rule; expressions and rules meet in an equi-join on
the first bytes of their digests, and a match counts only if the whole digests
agree. Of the rules that fit, the longest decides; between equally long ones a
block goes before an allow.

Rules of this form let a list be shared as short digest prefixes and keep the
join on fixed-width integer keys whatever the length of the URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarmatch.sources.tables import read_table

# host/path, verdict
RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the
    end, with A-Z lower-cased; empty for a null or a URL without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression.cast("binary"), 256)


def _short(digest: Column) -> Column:
    """The first 32 bits of a hex digest as an integer."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules as (rule, verdict); a path without its final slash is refused,
    because it would not be among the expressions that a URL expands into."""
    for rule, verdict in rules:
        if not rule.endswith("/") or verdict not in ("allow", "block"):
            raise ValueError(f"not a rule: {rule!r}, {verdict!r}")
    return spark.createDataFrame(rules, "rule string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """All columns of ``pages`` in a struct ``row``, and a struct ``found`` with
    host, path, rule (null where none fits) and verdict (``default`` there).

    Null and malformed URLs have an empty host and path, fit no rule and get the
    default. Repeated rows are judged alike and all kept.
    """
    # No expression deeper than the deepest rule can match one, so a URL with
    # thousands of labels or slashes expands no further than the rules reach.
    depth = rules.agg(
        F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))).alias("labels"),
        F.max(F.size(F.split("rule", "/"))).alias("parts")).first()
    labels, parts = depth["labels"] or 0, (depth["parts"] or 1) - 1

    judged = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
                          host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    suffixes = F.array_distinct(F.array(
        *[F.substring_index("host", ".", -n) for n in range(1, labels + 1)]).cast("array<string>"))
    # The path up to its 1st, 2nd, ... slash; where it has fewer, the count of
    # slashes differs and the expression is dropped.
    prefixes = F.array(*[F.when(F.size(F.split("path", "/")) > n,
                                F.concat(F.substring_index("path", "/", n), F.lit("/")))
                         for n in range(1, parts + 1)]).cast("array<string>")
    expressions = (
        judged.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode(F.array_compact(prefixes)))
        .withColumn("digest", _digest(F.concat("suffix", "prefix")))
        .select("host", "path", "digest", _short(F.col("digest")).alias("short")))
    listed = (rules.withColumn("rule_digest", _digest(F.col("rule")))
              .withColumn("short", _short(F.col("rule_digest"))))
    best = (expressions.join(listed, "short").where("digest = rule_digest")
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"),
                                (F.col("verdict") == "block").alias("blocks"),
                                "rule", "verdict")).alias("best")))
    return (judged.join(best, ["host", "path"], "left")
            .select("row", F.struct("host", "path", F.col("best.rule").alias("rule"),
                                    F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
                    .alias("found")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page: page_id, host, path, rule, verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return (judge_urls(pages, rule_table(spark, RULES))
            .select("row.page_id", "found.*"))


PAGE_VERDICTS_SQL = r"""
WITH parsed AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages
), fits AS (
  SELECT *,
         (host = 'net' OR host LIKE '%.net') AND starts_with(path, '/') AS net,
         (host = 'example.net' OR host LIKE '%.example.net') AND starts_with(path, '/en/') AS net_en,
         (host = 'example.com' OR host LIKE '%.example.com') AND starts_with(path, '/de/') AS com_de,
         (host = 'org' OR host LIKE '%.org') AND starts_with(path, '/fr/') AS org_fr
  FROM parsed
)
SELECT page_id, host, path,
       CASE WHEN net_en THEN 'example.net/en/' WHEN com_de THEN 'example.com/de/'
            WHEN org_fr THEN 'org/fr/' WHEN net THEN 'net/' END AS rule,
       CASE WHEN net_en THEN 'allow' WHEN com_de THEN 'block'
            WHEN org_fr THEN 'allow' WHEN net THEN 'block' ELSE 'allow' END AS verdict
FROM fits
"""
