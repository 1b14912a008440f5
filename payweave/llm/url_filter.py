"""URL filtering by rules, and by gradient-boosted trees where no rule fits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.llm.common import stored, table

# Labelled URLs the trees learn from, at most.
SAMPLE = 20_000


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host with its subdomains, below a path."""

    verdict: str
    place: str

    def fits(self) -> Column:
        host, slash, path = self.place.partition("/")
        return (((F.col("host") == host) | F.endswith("host", F.lit("." + host)))
                & F.startswith("path", F.lit(slash + path)))


RULES = [Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
         Rule("block", "net/es/"), Rule("block", "net/fr/")]
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# What the trees see of a URL, by name.
FEATURES = {
    "length": "length(url)", "host_length": "length(host)", "path_length": "length(path)",
    "depth": "length(path) - length(replace(path, '/', ''))",
    "labels": "length(host) - length(replace(host, '.', ''))",
    "hyphens": "length(host) - length(replace(host, '-', ''))",
    "digit_ratio": "length(regexp_replace(url, '[^0-9]', '')) / greatest(length(url), 1)",
    "parameters": "if(contains(url, '?'), 1 + length(url) - length(replace(url, '&', '')), 0)",
    "entropy": """aggregate(
        transform(array_distinct(split(url, '')), c -> 1 - length(replace(url, c, '')) / greatest(length(url), 1)),
        0D, (s, p) -> s - if(p > 0, p * ln(p), 0))""",
}


def split_url(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``, both empty if ``url`` is null or has no ``://``."""
    upper = "".join(map(chr, range(65, 91)))
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(url, PARTS, 1), upper, upper.lower()),
                              "path": F.regexp_extract(url, PARTS, 2)})


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` with the longest of the ``rules`` that fits as ``fit`` (length, rule, verdict), or null."""
    fits = [F.when(r.fits(), F.struct(F.lit(len(r.place)).alias("length"), F.lit(r.place).alias("rule"),
                                      F.lit(r.verdict).alias("verdict"))) for r in rules]
    return pages.withColumn("fit", F.array_max(F.array(*fits)))


def with_features(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``pages`` with the columns of FEATURES and what labelled URLs with the same last host label were."""
    rows = pages.withColumn("url", F.coalesce("url", F.lit(""))).withColumns({k: F.expr(v) for k, v in FEATURES.items()})
    rows = rows.withColumn("entropy", F.coalesce("entropy", F.lit(0.0))).join(F.broadcast(suffixes), "suffix", "left")
    return rows.fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})


def with_unknown_suffixes(rows: DataFrame) -> DataFrame:
    """What the trees learn from: labelled ``rows`` with features, by known and by unknown suffix.

    Every URL counts once as if its suffix were unknown, so that an unknown suffix stands for no verdict.
    Both labels weigh the same on either side.
    """
    unknown = rows.withColumns({"suffix_blocked": F.lit(0.5), "suffix_seen": F.lit(0.0)})
    both = rows.where("suffix_seen > 0").unionByName(unknown).withColumn("known", F.col("suffix_seen") > 0)
    counts = both.groupBy("known", "label").agg((1000 / F.count("*")).alias("weight"))
    return both.join(F.broadcast(counts), ["known", "label"])


def judge_urls(pages: DataFrame, rules: list[Rule], sample: int = SAMPLE) -> DataFrame:
    """A verdict on each row of ``pages`` (page_id, url): page_id, host, path, rule and verdict.

    The longest rule that fits decides. For other URLs gradient-boosted trees do, which learn from URLs
    that rules decide: up to ``sample`` of them, drawn by hash. The trees see lengths, depth, shares of
    digits, entropy, counts of parameters and how often labelled URLs with the same suffix were blocked.
    The table of suffixes comes from the sample and so has at most as many rows. A suffix whose labels all
    carry one verdict counts as unknown: they show which URLs a rule names, not how it judges the rest.

    A null url counts as empty and is left to the trees. Unless rules both allow and block URLs of the
    sample, all others are allowed.
    Repeated rows get equal verdicts; an empty table gives an empty result; other columns are ignored.
    """
    rows = with_rule(split_url(pages.select("page_id", "url")), rules).withColumn(
        "suffix", F.substring_index("host", ".", -1))
    labelled = stored(rows.where("fit is not null").orderBy(F.xxhash64("url"), "page_id").limit(sample)
                      .select("url", "host", "path", "suffix", (F.col("fit.verdict") == "block").cast("double")
                              .alias("label")), "labelled-urls")
    verdict = F.lit("allow")
    if labelled.select("label").distinct().count() == 2:
        suffixes = (labelled.groupBy("suffix")
                    .agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"),
                         F.log1p(F.count("*")).alias("suffix_seen"), F.count_distinct("label").alias("verdicts"))
                    .where("verdicts = 2").drop("verdicts"))
        assembled = VectorAssembler(inputCols=[*FEATURES, "suffix_blocked", "suffix_seen"], outputCol="features")
        trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=3, weightCol="weight")
        taught = with_unknown_suffixes(with_features(labelled, suffixes))
        model = trees.fit(assembled.transform(taught).select("features", "label", "weight"))
        rows = model.transform(assembled.transform(with_features(rows, suffixes)))
        verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                       F.coalesce("fit.verdict", verdict).alias("verdict"))


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return judge_urls(table(spark, folder, "pages"), RULES)
