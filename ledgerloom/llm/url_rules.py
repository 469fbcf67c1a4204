"""Judge URLs by pattern rules that are indexed by their rarest token.

A rule names a host with all its subdomains and the start of a path; ``*`` in
either stands for any characters of that part.  Of the complete tokens in a rule, the one
that the fewest URLs contain is its index key.  A URL's tokens fetch the rules
filed under them, and only those run as regular expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast, splittable_join
from ledgerloom.sources.tables import read_table

BROADCAST_RULES = 200_000
DEFAULT_VERDICT = "allow"

RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict) as a table."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for NULL and where there is no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _tokens(address: str) -> Column:
    """Tokens of an address; the empty one fetches the rules that have no complete token."""
    return F.array_distinct(F.concat(F.split(address, "[^A-Za-z0-9]+"), F.array(F.lit(""))))


def _indexed(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Rules with their pattern and the token they are filed under."""
    start = F.when(F.col("path") == "", "/").otherwise(F.col("path"))
    escaped = lambda part, anything: F.replace(F.regexp_replace(part, r"([^A-Za-z0-9*])", r"\\$1"), F.lit("*"), F.lit(anything))
    rules = rules.select(F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict"),
                         # A path that goes on may extend the rule's last token.
                         F.concat(F.lit("."), "host", start).alias("text"),
                         # Subdomains and a host's * end with the host: a path may hold other addresses.
                         F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), escaped("host", "[^/]*"), escaped(start, ".*")).alias("pattern"))
    end = F.when(F.col("rule").contains("/"), "").otherwise(r"?(?:(?<=/)|\z)")
    rules = rules.withColumn("pattern", F.concat("pattern", end))
    literal = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*]|\z)"), F.lit(0))
    filed = rules.withColumn("token", F.explode(F.concat(literal, F.array(F.lit("")))))
    wanted = bounded_broadcast(filed.select("token").distinct(), BROADCAST_RULES)
    used = (addresses.select(F.explode(_tokens("address")).alias("token")).join(wanted, "token")
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    rarity = F.struct(F.col("token") == "", F.coalesce("n", F.lit(0)), "token")
    return (filed.join(used, "token", "left").groupBy("rule", "rule_verdict", "pattern")
            .agg(F.min_by("token", rarity).alias("token")).checkpoint())


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages`` (url, ...).

    ``rules`` has host, path and verdict.  Of the rules that fit, the longest
    wins; of equally long ones, the first in code-point order.  URLs that no rule
    fits get a NULL rule and the ``default`` verdict.  Each address is judged
    once, however many pages share it.  Columns of ``pages`` with the added
    names are replaced.
    """
    host, path = url_parts()
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parted = pages.select(*own, host.alias("host"), path.alias("path")).withColumn("_address", F.concat("host", "path"))
    addresses = parted.filter("_address != ''").select(F.col("_address").alias("address")).distinct()
    index = bounded_broadcast(_indexed(rules, addresses), BROADCAST_RULES)
    fits = (addresses.withColumn("token", F.explode(_tokens("address"))).join(index, "token")
            .filter(F.expr("address rlike pattern")))
    best = fits.groupBy("address").agg(
        F.min_by(F.struct("rule", "rule_verdict"), F.struct(-F.length("rule"), "rule", "rule_verdict")).alias("best"))
    return (splittable_join(parted, best.withColumnRenamed("address", "_address"), "_address", "left")
            .select(*own, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    judged = judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rule_table(spark, RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


JUDGED_PAGES_SQL = r"""
with parts as (
  select page_id, translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz') as host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') as path
  from pages),
rules(host, path, verdict) as (values ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
fits as (
  select p.page_id, p.host, p.path, r.host || r.path as rule, r.verdict,
         row_number() over (partition by p.page_id order by length(r.host || r.path) desc) as rank
  from parts p left join rules r
    on (p.host = r.host or ends_with(p.host, '.' || r.host)) and starts_with(p.path, r.path))
select page_id, host, path, rule, coalesce(verdict, 'allow') as verdict from fits where rank = 1
"""
