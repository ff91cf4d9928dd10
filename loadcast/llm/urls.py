"""Allowing and blocking web addresses by listed rules and by rules mined from labelled pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.session import stage_table


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host and the start of a path, such as ``example.net/en/``; ``verdict`` is allow or block."""

    site: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, start = self.site.split("/", 1)
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z only) and the path; both empty for a null address or one without ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def url_tokens(url: Column) -> Column:
    """The distinct parts of an address: host labels, words of the host, path words without digits, query keys."""
    host, path = host_and_path(url)
    prefixed = lambda kind, parts: F.transform(parts, lambda p: F.concat(F.lit(kind), p))
    labels = F.split(host, r"\.")
    keys = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    words = F.concat(F.split(host, r"[.-]"), F.filter(F.split(F.lower(path), r"[/._-]+"), lambda p: ~p.rlike("[0-9]")))
    return F.array_distinct(F.filter(F.concat(prefixed("host:", labels), prefixed("word:", words), prefixed("query:", keys)),
                                     lambda t: ~t.endswith(":")))


def _known_tokens(baskets: DataFrame, tokens: DataFrame) -> DataFrame:
    """``items`` and ``bad`` of the baskets, without tokens that are missing in ``tokens`` and without emptied baskets."""
    numbered = baskets.withColumn("basket", F.monotonically_increasing_id())
    return (numbered.select("basket", "bad", F.explode("items").alias("token")).join(tokens.select("token"), "token")
            .groupBy("basket", "bad").agg(F.sort_array(F.collect_set("token")).alias("items")).drop("basket"))


def mine_rules(pages: DataFrame, min_bad_pages: int = 5, min_confidence: float = 0.6) -> DataFrame:
    """Token combinations of ``url`` that mark a bad page, from rows with a boolean ``bad``.

    A rule needs ``min_bad_pages`` bad pages, however many pages there are, and ``min_confidence`` among all labelled
    pages. Single tokens are judged first: rare ones can be in no rule, and one that is a rule makes longer ones with it
    needless. FP-growth combines the rest over the bad pages alone; equal remains of all labelled pages are then counted together.
    Returns ``items`` and ``token``, the rarest of them, by which a rule is looked up. Without bad pages there are no rules.
    """
    baskets = stage_table(pages.filter("bad IS NOT NULL").select(url_tokens(F.col("url")).alias("items"), "bad"), "address-tokens")
    tokens = stage_table(baskets.select(F.explode("items").alias("token"), "bad").groupBy("token")
                         .agg(F.count("*").alias("pages"), F.count_if("bad").alias("bad_pages"))
                         .filter(F.col("bad_pages") >= min_bad_pages), "address-token-counts")
    sure = F.col("bad_pages") >= min_confidence * F.col("pages")
    single = tokens.filter(sure).select(F.array("token").alias("items"), "token")
    open_tokens = tokens.filter(~sure)
    remains = stage_table(_known_tokens(baskets, open_tokens), "address-remains")
    bad = remains.filter("bad").select("items")
    total = bad.count()
    if total < min_bad_pages:
        return single
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = FPGrowth(itemsCol="items", minSupport=(min_bad_pages - 0.5) / total, numPartitions=tasks).fit(bad)
    rarest = (model.freqItemsets.filter(F.size("items") > 1).select(F.sort_array("items").alias("rule"), F.col("freq").alias("found"))
              .withColumn("token", F.explode("rule")).join(open_tokens, "token")
              .groupBy("rule", "found").agg(F.min_by("token", F.struct("pages", "token")).alias("token")))
    held = (remains.groupBy("items").agg(F.count("*").alias("pages")).withColumn("token", F.explode("items"))
            .join(rarest, "token").filter(F.size(F.array_except("rule", "items")) == 0))
    combined = held.groupBy("rule", "found", "token").agg(F.sum("pages").alias("pages")).filter(
        F.col("found") >= min_confidence * F.col("pages"))
    return stage_table(single.unionByName(combined.select(F.col("rule").alias("items"), "token")), "address-rules")


def matching_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The different values of ``url`` that hold all tokens of some rule; each token leads to the rules kept under it."""
    held = urls.select("url").distinct().withColumn("held", url_tokens(F.col("url"))).withColumn("token", F.explode("held"))
    return held.join(rules, "token").filter(F.size(F.array_except("items", "held")) == 0).select("url").distinct()


def judge_urls(pages: DataFrame, listed: list[UrlRule], mined: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``, replacing columns of these names.

    The longest listed rule that fits decides; where none fits, ``rule`` is null and a mined
    combination (see ``mine_rules``) blocks. Null and malformed addresses have empty parts and are allowed.
    """
    blocked = matching_urls(pages, mined).select(F.col("url").alias("blocked"))
    judged = pages.select(F.struct("*").alias("page")).join(blocked, F.col("page.url") == F.col("blocked"), "left")
    host, path = host_and_path(F.col("page.url"))
    found, verdict = F.lit(None).cast("string"), F.when(F.col("blocked").isNotNull(), "block").otherwise("allow")
    for rule in sorted(listed, key=lambda r: (len(r.site), r.site)):
        found = F.when(rule.fits(host, path), rule.site).otherwise(found)
        verdict = F.when(rule.fits(host, path), rule.verdict).otherwise(verdict)
    added = {"host": host, "path": path, "rule": found, "verdict": verdict}
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in added]
    return judged.select(*kept, *[column.alias(name) for name, column in added.items()])
