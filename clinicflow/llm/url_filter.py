"""URL filter: rules for hosts and paths, and boosted trees for all other URLs.

A rule such as "block example.org/es/" fits its host and all subdomains where the path
starts with the rule's path; the longest fitting rule decides.  URLs that no rule fits are
judged by gradient-boosted trees on lexical features, trained from labelled URLs.
"""

from __future__ import annotations

import math
import string
from collections import Counter

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clinicflow.llm.common import table

#: Rules as (verdict, host and path).
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

#: Labelled URLs that the trees are trained on, chosen by a hash of the URL.
SAMPLE_URLS = 10_000

TREES, DEPTH = 20, 4

LEXICAL = ["url_chars", "host_chars", "labels", "depth", "digit_share", "entropy", "parameters", "suffix_blocked"]


def host(url: Column) -> Column:
    """What lies between the first "://" and the next "/", "?" or "#", A-Z in lower case; else empty."""
    found = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to "?" or "#"; empty for a null URL or one without "://"."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def _fits(rule: str, host: Column, path: Column) -> Column:
    name, slash, rest = rule.partition("/")
    return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def apply_rules(urls: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Add host, path, rule and rule_verdict; the last two are null where no rule fits."""
    parsed = urls.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    ordered = sorted(rules, key=lambda r: -len(r[1]))
    fits = [(F.when(_fits(rule, F.col("host"), F.col("path")), F.lit(rule)), verdict) for verdict, rule in ordered]
    verdicts = [F.when(rule.isNotNull(), F.lit(verdict)) for rule, verdict in fits]
    return parsed.withColumns({"rule": F.coalesce(F.lit(None), *(r for r, _ in fits)), "rule_verdict": F.coalesce(F.lit(None), *verdicts)})


@F.pandas_udf(DoubleType())
def _entropy(urls: pd.Series) -> pd.Series:
    def bits(url: str) -> float:
        return -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())

    return urls.map(bits)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features of LEXICAL but the last to a table with url, host and path, and its suffix."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns(
        {
            "url_chars": F.length(url).cast("double"),
            "host_chars": F.length("host").cast("double"),
            "labels": F.size(F.split("host", r"\.")).cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
            "digit_share": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
            "entropy": _entropy(url),
            "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


class UrlClassifier:
    """Boosted trees with the blocked share of each host suffix, or one verdict for all."""

    def __init__(self, labelled: DataFrame, sample_urls: int = SAMPLE_URLS) -> None:
        """Fit on url, host, path and label (1 for block), using at most sample_urls rows.

        Without labels of both kinds every URL gets the one that there is, or allow.
        """
        sample = labelled.select("url", "host", "path", "label").orderBy(F.xxhash64("url"), "url").limit(sample_urls)
        rows = lexical_features(sample).toPandas()
        self.prior = float(rows["label"].mean()) if len(rows) else 0.0
        by_suffix = rows.groupby("suffix")["label"].agg(["sum", "count"])
        self.suffixes = ((by_suffix["sum"] + 10 * self.prior) / (by_suffix["count"] + 10)).to_dict()
        self.spark = labelled.sparkSession
        self.model = None
        if rows["label"].nunique() == 2:
            rows["suffix_blocked"] = rows["suffix"].map(self.suffixes)
            trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, checkpointInterval=-1)
            stages = [VectorAssembler(inputCols=LEXICAL, outputCol="features"), trees]
            known = self.spark.createDataFrame(rows[[*LEXICAL, "label"]]).coalesce(1)
            self.model = Pipeline(stages=stages).fit(known)

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add block_score, the probability that a URL with host and path is to be blocked."""
        if self.model is None:
            return urls.withColumn("block_score", F.lit(self.prior))
        known = self.spark.createDataFrame(list(self.suffixes.items()), "suffix string, suffix_blocked double")
        features = lexical_features(urls).join(F.broadcast(known), "suffix", "left").fillna(self.prior, ["suffix_blocked"])
        scored = self.model.transform(features)
        return scored.withColumn("block_score", vector_to_array("probability")[1]).select(*urls.columns, "block_score")


def filter_urls(urls: DataFrame, rules: list[tuple[str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and block_score to a table with a url column.

    The trees learn from labelled, a table with url and label (1 for block), and judge the URLs
    that no rule fits.  Without it, the URLs that a rule decides are the labelled ones.  A null URL has an empty host and path, fits no rule and is judged as an empty text.
    """
    added = ["host", "path", "rule", "verdict", "block_score"]
    row = F.struct(*(c for c in urls.columns if c not in added)).alias("row")
    ruled = apply_rules(urls.select(row, "url"), rules)
    if labelled is None:
        labelled = ruled.filter("rule_verdict is not null").withColumn("label", (F.col("rule_verdict") == "block").cast("double"))
    else:
        labelled = apply_rules(labelled.select("url", F.col("label").cast("double").alias("label")), rules)
    judged = UrlClassifier(labelled).judge(ruled)
    learnt = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("rule_verdict", learnt)).select("row.*", *added)


def query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")
