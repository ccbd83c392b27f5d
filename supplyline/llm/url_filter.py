"""Allow or block web pages by their address: listed rules first, a trained model for the rest."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.llm.common import ascii_lower, bound

#: Rules that are always in force: host and path prefix. A rule covers the host's subdomains.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
NGRAMS = (3, 4, 5)
FEATURES = 1 << 14
#: At most so many labelled addresses train the model; those with the smallest hashes are taken.
TRAINING_ROWS = 50_000


def host(url: Column) -> Column:
    """Lower-case host between the first ``://`` and the path; empty if there is none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """The path behind the host, without query and fragment; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; else null.

    A rule fits its host and every subdomain, if the path starts with the rule's path. Of two
    equal rules the first counts. The list is part of the plan, so it should stay a short list.
    """
    found = None
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + prefix)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("struct<verdict:string,rule:string>") if found is None else found


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by the part they come from."""

    def of(mark: str, part: Column, n: int) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        return bound(
            padded,
            lambda s: F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - n + 1, F.lit(1))), lambda i: F.concat(F.lit(mark), F.substring(s, i, F.lit(n)))),
        )

    return F.array_distinct(F.concat(*(of(mark, part, n) for mark, part in (("h", host), ("p", path)) for n in NGRAMS)))


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit the logistic regression to addresses (``host``, ``path``) with a ``blocked`` flag.

    Rows with a null flag are ignored. Returns None if either kind is missing, as there is
    nothing to learn then.
    """
    rows = labelled.where("blocked IS NOT NULL").select("host", "path", F.col("blocked").cast("double").alias("label")).distinct()
    rows = rows.orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(TRAINING_ROWS)
    rows = rows.select("label", ngrams(F.col("host"), F.col("path")).alias("grams")).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(hashing.transform(rows))
        return PipelineModel([hashing, model])
    finally:
        rows.unpersist()


def judge(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Judge each page's ``url``: the longest fitting rule decides, else the trained model.

    ``labelled`` is a small table of known addresses (``url``, ``blocked``). Without it the
    addresses that the rules decide serve as labelled rows. Each row of ``pages`` gives one
    row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and
    ``block_score`` (the model's probability, null where a rule decides). Null addresses and
    those without ``://`` have an empty host and path and are judged by the model. If there is
    nothing to learn from, the model allows.
    """
    rules = tuple(rules)
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = ruled.where("fit IS NOT NULL").select("host", "path", (F.col("fit.verdict") == "block").alias("blocked"))
    else:
        known = labelled.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "blocked")
    model = train(known)
    if model is None:
        score = F.lit(0.0)
    else:
        ruled = model.transform(ruled.withColumn("grams", F.when(F.col("fit").isNull(), ngrams(F.col("host"), F.col("path"))).otherwise(F.array().cast("array<string>"))))
        score = vector_to_array("probability")[1]
    score = F.when(F.col("fit").isNull(), score)
    verdict = F.coalesce("fit.verdict", F.when(score >= 0.5, "block").otherwise("allow"))
    return ruled.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), score.alias("block_score"))
