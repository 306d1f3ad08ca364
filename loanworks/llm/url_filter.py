"""Judge pages by their URL: fixed rules first, then the reputation of the host.

A host's reputation is learned from labelled outcomes of its pages. Rates of
good pages are shrunk step by step: a public suffix towards the overall rate, a
registered domain towards its suffix, and a host towards its domain. A host
with few labelled pages is so judged mostly by its surroundings. How strongly
each level shrinks follows from how much rates differ between its groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanworks.operators.skew import DEFAULT_FRACTION
from loanworks.plans.models import logistic_pipeline
from loanworks.session import work_dir

LABELLED = 5_000  # labelled documents that page quality is learned from
SHARES = {"symbols": "#*$%&|<>", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "marks": "!?.,;:", "spaces": " \n\t"}
HOSTS = "host string, good long, n long"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(groups: DataFrame, good: str, n: str, prior: str) -> tuple[Column, Column]:
    """Posterior mean and weight of each group's rate, given its prior mean.

    The prior's weight comes from the moments of the groups' rates: their
    spread beyond what chance alone gives says how much the groups differ.
    """
    p, size = F.col(prior), F.col(n)
    chance = p * (1 - p)
    row = groups.agg(
        F.sum(size * (F.col(good) / size - p) ** 2).alias("spread"), F.sum(chance).alias("chance"), F.sum(size * chance).alias("most")
    ).first()
    beyond = max((row.spread or 0) - (row.chance or 0), 0)
    rho = min(max(beyond / row.most if row.most else 0, 0.001), 0.5)
    weight = 1 / rho - 1
    return (F.col(good) + weight * p) / (size + weight), size + weight


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior share of good pages for each host, from ``host`` and ``good`` (0 or 1).

    A registered domain is one label and the public suffix, which is the last
    label, or the last two if ``suffixes`` has them, as in ``co.uk``. Returns ``host``,
    ``n`` (its outcomes), ``mean`` and ``deviation``. Rows with an empty or null
    host, or a null outcome, are ignored. No outcomes give no rows.
    """
    path = f"{work_dir(outcomes.sparkSession, 'hosts')}/counts"
    counts = outcomes.where("host != '' and good is not null").groupBy("host").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    counts.write.parquet(path)  # every level of the prior reads them
    last = lambda n: F.substring_index("host", ".", -n)
    two = last(2).isin(*suffixes) if suffixes else F.lit(False)
    hosts = outcomes.sparkSession.read.schema(HOSTS).parquet(path)
    hosts = hosts.withColumns({"suffix": F.when(two, last(2)).otherwise(last(1)), "domain": F.when(two, last(3)).otherwise(last(2))})
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    overall = (total[0] + 1) / (total[1] + 2) if total[1] else 0.5
    tops = hosts.groupBy("suffix").agg(F.sum("good").alias("s_good"), F.sum("n").alias("s_n")).withColumn("prior", F.lit(overall))
    tops = tops.select("suffix", _shrunk(tops, "s_good", "s_n", "prior")[0].alias("s_mean"))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("good").alias("d_good"), F.sum("n").alias("d_n")).join(tops, "suffix")
    domains = domains.select("domain", _shrunk(domains, "d_good", "d_n", "s_mean")[0].alias("d_mean"))
    hosts = hosts.join(domains, "domain")
    mean, weight = _shrunk(hosts, "good", "n", "d_mean")
    return hosts.select("host", "n", mean.alias("mean"), F.sqrt(mean * (1 - mean) / (weight + 1)).alias("deviation"))


def visible_text(html: Column) -> Column:
    """What a reader sees of a page: no scripts, styles, comments and tags."""
    text = F.regexp_replace(html, r"(?s)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>", " ")
    return F.replace(F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))


def _with_shares(table: DataFrame) -> DataFrame:
    """Add the share of a text's characters that are of each kind."""
    size = F.length("text")
    return table.withColumns({name: F.coalesce((size - F.length(F.translate("text", chars, ""))) / F.nullif(size, F.lit(0)), F.lit(0.0)) for name, chars in SHARES.items()})


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Label each page good (1) or bad (0) as people labelled documents, by the kinds of characters in its visible text.

    ``pages`` has ``url`` and ``html``, ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1).
    Learns from at most LABELLED labelled documents, chosen by hash. Returns ``host`` and ``good``, which is
    null if the labels do not have both kinds.
    """
    some = labels.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED).select("doc_id", F.col("quality").cast("double").alias("label"))
    known = _with_shares(docs.select("doc_id", "text").join(some, "doc_id")).select("label", *SHARES)
    seen = pages.select(url_host(F.col("url")).alias("host"), F.coalesce(visible_text(F.col("html")), F.lit("")).alias("text"))
    if known.select("label").distinct().count() < 2:
        return seen.select("host", F.lit(None).cast("int").alias("good"))
    return logistic_pipeline(list(SHARES), regParam=0.001).fit(known).transform(_with_shares(seen)).select("host", F.col("prediction").cast("int").alias("good"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], min_good: float = 0.5, deviations: float = 2.0, suffixes: Sequence[str] = ()
) -> DataFrame:
    """Allow or block each page.

    ``pages`` has ``page_id`` and ``url``, ``outcomes`` has ``host`` and
    ``good``; other columns are ignored. The longest rule that fits a page
    decides. Other pages are blocked where even the upper bound of their host's
    share of good pages, ``deviations`` standard deviations above the mean, is
    below ``min_good``. Hosts without outcomes are allowed.

    Returns one row per page: ``page_id``, ``host``, ``path``, ``rule`` (null if
    none fits), ``verdict``, and the host's ``mean`` and ``deviation``. A null URL,
    or one without ``://``, has an empty host and path, fits no rule and is allowed.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("fit", _fitting_rule(rules))
    path = f"{work_dir(pages.sparkSession, 'hosts')}/reputation"
    host_reputation(outcomes, suffixes).write.parquet(path)
    known = pages.sparkSession.read.schema("host string, n long, mean double, deviation double").parquet(path)
    # Hosts with a large share of all outcomes are few and go to every task. Their pages, and those without a host, stay spread.
    hot = F.col("n") > known.agg(F.sum("n")).scalar() * DEFAULT_FRACTION
    named = lambda table, mark: table.select(*[F.col(c).alias(f"{mark}_{c}") for c in ("host", "mean", "deviation")])
    judged = judged.join(F.broadcast(named(known.where(hot), "hot")), F.col("host") == F.col("hot_host"), "left")
    key = F.when(F.col("hot_host").isNull() & (F.col("host") != ""), F.col("host")).otherwise(F.concat(F.lit("/"), F.col("page_id").cast("string")))
    judged = judged.withColumn("key", key).join(named(known.where(~hot), "own"), F.col("key") == F.col("own_host"), "left")
    judged = judged.withColumns({c: F.coalesce(f"hot_{c}", f"own_{c}") for c in ("mean", "deviation")})
    bad = F.coalesce(F.col("mean") + deviations * F.col("deviation") < min_good, F.lit(False))
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"), "mean", "deviation",
    )
