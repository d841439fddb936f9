"""URL filtering by host and path rules, and by logistic regression where no rule fits.

The regression sees hashed character n-grams of host and path. Everything runs as DataFrame
operations and Spark ML stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

# (verdict, host and path); a rule holds for its host and all subdomains.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
GRAMS = (3, 4)
FEATURES = 1 << 14
BLOCK_ABOVE = 0.7

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(pages: DataFrame) -> DataFrame:
    """Add host and path; both are empty for a null url or one without `://`."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), "path": F.regexp_extract(url, _PARTS, 2)})


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; nulls if none does."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith("path", F.lit(slash + path))
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, action).otherwise(verdict)
    return found, verdict


def _with_grams(pages: DataFrame) -> DataFrame:
    address = F.concat(F.lit("^"), "host", "path", F.lit("$"))

    def grams(width: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(address) - width + 1))
        return F.transform(starts, lambda at: F.substring(address, at, F.lit(width)))

    return pages.withColumn("grams", F.concat(*map(grams, GRAMS)))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the regression on a small table of url and blocked (0 or 1)."""
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01)]
    return Pipeline(stages=stages).fit(_with_grams(with_parts(labelled)).withColumn("label", F.col("blocked").cast("double")))


def judged(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """All rows with host, path, rule, verdict (allow or block) and block_score.

    Without a rule, the page is blocked if the regression's probability is over BLOCK_ABOVE. Repeated
    rows are judged alike; a page without an address has no n-grams but the end marks.
    """
    rule, verdict = matching_rule(rules)
    pages = with_parts(pages.drop("host", "path", "rule", "verdict", "block_score"))
    taken = ("grams", "features", "rawPrediction", "probability", "prediction")
    own = {c: f"_own_{c}" for c in pages.columns if c in taken}
    scored = model.transform(_with_grams(pages.withColumnsRenamed(own)))
    scored = scored.withColumn("block_score", vector_to_array("probability")[1]).drop(*taken).withColumnsRenamed({v: k for k, v in own.items()})
    by_score = F.when(F.col("block_score") > BLOCK_ABOVE, "block").otherwise("allow")
    return scored.withColumns({"rule": rule, "verdict": F.coalesce(verdict, by_score)})
