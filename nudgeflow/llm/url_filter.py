"""Allow or block pages by their url.

Rules on hosts and paths decide first. Other urls are judged by logistic
regression on hashed character n-grams of host and path, trained from a small
labelled url table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgeflow.llm.storage import table
from nudgeflow.llm.url_examples import labelled_urls

#: Verdict, then host and path prefix. A rule covers the host and its subdomains; the longest match wins.
RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
GRAM_SIZES = (3, 4)
BUCKETS = 1 << 13
#: A url is blocked only when this likely to belong to a blocked site.
BLOCK_FROM = 0.75
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host, A to Z in lower case; empty for null or where there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct ``(verdict, rule)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda pair: len(pair[1])):
        at, slash, below = rule.partition("/")
        inside = (host == at) | F.endswith(host, F.lit(f".{at}"))
        fits = inside & F.startswith(path, F.lit(slash + below))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def train_url_model(examples: DataFrame) -> PipelineModel:
    """Fit the regression on ``(address, label)`` rows, where label 1 means blocked."""
    stages = [RegexTokenizer(inputCol="address", outputCol="chars", pattern=r"(?s).", gaps=False)]
    for n in GRAM_SIZES:
        stages.append(NGram(n=n, inputCol="chars", outputCol=f"grams{n}"))
        stages.append(HashingTF(numFeatures=BUCKETS, binary=True, inputCol=f"grams{n}", outputCol=f"hashed{n}"))
    stages.append(VectorAssembler(inputCols=[f"hashed{n}" for n in GRAM_SIZES], outputCol="features"))
    stages.append(LogisticRegression(regParam=0.01, maxIter=40, standardization=False))
    return Pipeline(stages=stages).fit(examples)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the method's ``blocked_probability``.

    A null url, and one without ``://``, has an empty host and path; no rule
    fits it, and the method judges the empty address. Repeated rows are judged
    one by one.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    scored = model.transform(ruled.withColumn("address", F.concat("host", "path")))
    chance = vector_to_array("probability")[1]
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", F.when(chance >= BLOCK_FROM, "block").otherwise("allow")).alias("verdict"),
        chance.alias("blocked_probability"),
    )


def page_url_verdicts(spark, folder: str) -> DataFrame:
    """The verdict on every page's url."""
    examples = spark.createDataFrame(labelled_urls(), "url string, label int").coalesce(1)
    examples = examples.select(F.concat(url_host(F.col("url")), url_path(F.col("url"))).alias("address"), "label")
    return judge_urls(table(spark, folder, "pages"), RULES, train_url_model(examples))
