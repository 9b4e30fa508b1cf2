"""URL filter: rules for hosts and paths, and boosted trees for all other URLs.

The trees see only how a URL is written: its length and depth, its digits, how
mixed its characters are, its parameters, and what is known of its suffix, the
last label of the host.  They learn from labelled URLs; where only a list of
rules is at hand, URLs that no rule fits are taken for good ones, as a rule against
a few pages of a host or suffix is none against the others.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.session import as_table

MAX_LABELLED = 20_000  # distinct labelled URLs that the trees are fitted to
TREES, DEPTH = 20, 4
PRIOR = 20  # labelled URLs of a suffix that weigh as much as the share among all suffixes

FEATURES = ["length", "host_length", "host_labels", "hyphens", "depth", "digit_ratio", "entropy", "parameters", "suffix_urls", "suffix_blocked"]


def host_of(url: Column) -> Column:
    """What follows the first ``://``, in small letters; empty where there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (host and start of path, like ``example.org/fr/``) that fits; null if none does."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fitting.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _entropy(text: Column) -> Column:
    """Bits for each character of ``text``, from how often each occurs in it."""
    characters = F.array_sort(F.split(text, ""))
    empty = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("total"))
    closed = lambda s: s["total"] + F.when(s["run"] > 0, s["run"] * F.log2(F.greatest(s["run"], F.lit(1.0)))).otherwise(0.0)
    step = lambda s, c: F.when(s["last"] == c, F.struct(c.alias("last"), (s["run"] + 1).alias("run"), s["total"].alias("total"))).otherwise(
        F.struct(c.alias("last"), F.lit(1.0).alias("run"), closed(s).alias("total"))
    )
    n = F.greatest(F.length(text), F.lit(1)).cast("double")
    return F.log2(n) - F.aggregate(characters, empty, step, closed) / n


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``urls`` (url, host, path, suffix) with the columns of FEATURES."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    n = F.length(url).cast("double")
    own = {
        "length": n,
        "host_length": F.length(host).cast("double"),
        "host_labels": _count(host, r"\."),
        "hyphens": _count(host, "-"),
        "depth": _count(path, "[^/]+"),
        "digit_ratio": _count(url, "[0-9]") / F.greatest(n, F.lit(1.0)),
        "entropy": _entropy(url),
        "parameters": _count(F.regexp_extract(url, r"\?([^#]*)", 1), "[^&]+"),
    }
    known = urls.withColumns(own).join(suffixes, "suffix", "left")
    return known.fillna({"suffix_urls": 0.0, "suffix_blocked": 0.5})


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """For each suffix how many URLs have it (logarithm) and which share of the labelled ones is blocked.

    A suffix with few labels is drawn towards one half.
    """
    found = urls.groupBy("suffix").agg(F.count("*").alias("n"), F.count("blocked").alias("labelled"), F.sum(F.coalesce("blocked", F.lit(0))).alias("blocked"))
    share = (F.col("blocked") + PRIOR / 2) / (F.col("labelled") + PRIOR)
    return found.select("suffix", F.log2(F.col("n") + 1.0).alias("suffix_urls"), share.alias("suffix_blocked"))


def train(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> GBTClassificationModel | None:
    """Trees for the columns of FEATURES and ``blocked``.  None if all labels are alike."""
    sample = as_table(labelled.orderBy(F.xxhash64("url"), "url").limit(max_labelled), "labelled-urls")
    if sample.select("blocked").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7)
    return trees.fit(rows.select("features", F.col("blocked").cast("double")))


def judge_urls(
    pages: DataFrame,
    block: list[str],
    allow: list[str],
    labelled: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    threshold: float = 0.5,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) of every row.

    A rule fits its host with all subdomains where the path starts as the
    rule's; the longest wins.  URLs without a rule are blocked if the trees give
    them a probability (``score``) of ``threshold`` or more.  The trees learn from
    ``labelled`` (``url``, ``blocked`` 1 or 0), and without it from the URLs of
    ``pages``, bad ones being those that a rule blocks; of these at most
    ``max_labelled`` distinct ones, picked by a hash.  If all labels are alike
    there is nothing to learn, the score is null and what has no rule is allowed.

    A null URL, or one without ``://``, has an empty host and path and is judged
    like any other.  Repeated rows stay repeated.
    """
    parts = lambda df, url: df.select("*", host_of(url).alias("host"), path_of(url).alias("path")).withColumn("suffix", F.substring_index("host", ".", -1))
    urls = parts(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")), F.col("url"))
    urls = urls.withColumn("rule", rule_for(F.col("host"), F.col("path"), block + allow))
    urls = urls.withColumn("blocked", F.coalesce(F.col("rule").isin(block), F.lit(False)).cast("int"))

    known = urls if labelled is None else parts(labelled.select("url", F.col("blocked").cast("int")), F.col("url"))
    every = urls.select("suffix", "blocked") if labelled is None else urls.select("suffix", F.lit(None).cast("int").alias("blocked")).unionByName(known.select("suffix", "blocked"))
    suffixes = as_table(suffix_statistics(every), "suffixes")
    known = known.where("blocked is not null and url is not null").groupBy("url", "host", "path", "suffix").agg(F.max("blocked").alias("blocked"))
    model = train(with_features(known, suffixes), max_labelled)

    if model is None:
        scored = urls.withColumn("score", F.lit(None).cast("double"))
    else:
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(urls, suffixes))
        scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    bad = F.when(F.col("rule").isNotNull(), F.col("blocked") == 1).otherwise(F.coalesce(F.col("score") >= threshold, F.lit(False)))
    return scored.select(F.col("page_id").alias(id_col), "host", "path", "rule", "score", F.when(bad, "block").otherwise("allow").alias("verdict"))
