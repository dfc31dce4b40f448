"""Filtering of web pages by URL.

Rules name hosts and paths that are allowed or blocked.  URLs that no rule
fits are judged by a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from importlib import resources

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.expressions import let

ALLOW, BLOCK = "allow", "block"

#: Verdicts by rule: a host and the start of a path.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null.  A rule fits its host and all
    subdomains if the path starts with the rule's.  Of equally long rules that
    with the longer host wins."""
    by_length = sorted(rules, key=lambda rule: (-len(rule), -rule.index("/"), rule))
    found = F
    for rule in by_length:
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = found.when(fits, F.lit(rule))
    return found.otherwise(None) if by_length else F.lit(None).cast("string")


def character_grams(text: Column, tag: str, size: int) -> Column:
    """All runs of ``size`` characters of ``text``, its ends marked, each after
    ``tag``."""
    return let(
        F.concat(F.lit("^"), text, F.lit("$")),
        lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t) - size + 1, F.lit(1))),
            lambda i: F.concat(F.lit(tag), F.substring(t, i, F.lit(size))),
        ),
    )


def _with_grams(urls: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    grams = [character_grams(F.col(part), part[0], size) for part in ("host", "path") for size in sizes]
    return urls.withColumn("grams", F.concat(*grams))


def train_url_model(
    labelled: DataFrame, features: int = 1 << 14, sizes: tuple[int, ...] = (3, 4), penalty: float = 1e-3
) -> PipelineModel:
    """Fit the regression on ``labelled``: columns ``host``, ``path`` and
    ``blocked`` (1.0 or 0.0)."""
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(labelCol="blocked", weightCol="weight", regParam=penalty, maxIter=50),
    ]
    # Both kinds weigh the same, however many URLs each has.
    counts = {row["blocked"]: row["count"] for row in labelled.groupBy("blocked").count().collect()}
    weight = F.lit(1.0) / F.when(F.col("blocked") == 1, counts[1.0]).otherwise(counts[0.0])
    weighted = labelled.withColumn("weight", weight * sum(counts.values()) / 2)
    return Pipeline(stages=stages).fit(_with_grams(weighted, sizes))


def block_probability(model: PipelineModel, urls: DataFrame, sizes: tuple[int, ...] = (3, 4)) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) with the column ``probability``."""
    scored = model.transform(_with_grams(urls, sizes))
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop("grams", "features", "rawPrediction", "prediction")


def shipped_labels(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with this package: ``url`` and ``blocked``.  The
    hosts are invented; their words are those of real sites of each kind."""
    with resources.files(__package__).joinpath("labelled_urls.csv").open(encoding="utf-8") as file:
        rows = [(F.lit(row["url"]), F.lit(row["blocked"] == "1")) for row in csv.DictReader(file)]
    entries = F.array(*[F.struct(url.alias("url"), blocked.alias("blocked")) for url, blocked in rows])
    return spark.range(1).select(F.inline(entries))


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    labelled: DataFrame | None = None,
    block_above: float = 0.7,
    url_column: str = "url",
) -> DataFrame:
    """The columns of ``pages`` with ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` (allow or block) and ``probability`` of the model.

    ``labelled`` (``url``, ``blocked``) trains the model, by default
    :func:`shipped_labels`.  It blocks URLs with a probability over ``block_above``; at
    0.7 it errs about as often either way on held-out URLs.  With labels of one kind only, or none, every URL without
    a rule gets that kind, or allow.  A null URL has an empty host and path.
    """
    rules = RULES if rules is None else rules
    own = pages.select(F.struct("*").alias("_all"), F.col(url_column).cast("string").alias("url"))
    split = own.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    verdicts = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], F.lit(None))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("rule_verdict", verdicts)
    labelled = shipped_labels(pages.sparkSession) if labelled is None else labelled
    training = labelled.select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("double")
    ).where(F.col("blocked").isNotNull())
    kinds = [row[0] for row in training.select("blocked").distinct().collect()]
    if len(kinds) > 1:
        scored = block_probability(train_url_model(training), ruled)
    else:
        scored = ruled.withColumn("probability", F.lit(kinds[0] if kinds else 0.0))
    judged = F.when(F.col("probability") > block_above, BLOCK).otherwise(ALLOW)
    mine = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule"),
        "verdict": F.coalesce("rule_verdict", judged),
        "probability": F.col("probability"),
    }
    kept = [F.col("_all")[name].alias(name) for name in pages.columns if name not in mine]
    return scored.select(*kept, *[column.alias(name) for name, column in mine.items()])
