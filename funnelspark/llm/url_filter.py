"""URL filter: listed hosts decide first; gradient-boosted trees on lexical features judge all other URLs."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from funnelspark.llm.common import written

# Whole words in the host names of sites that block lists carry as spam, gambling, adult or tracking sites.
BLOCKED_TERMS = ("spam", "casino", "pills", "adult", "bets", "track")

FEATURES = ("url_length", "host_length", "host_labels", "path_depth", "digit_ratio", "hyphens", "entropy",
            "parameters", "longest_label", "suffix_block_rate", "suffix_share")


@dataclass(frozen=True)
class Rule:
    """`prefix` is host/path; it fits the host with all its subdomains where the URL's path starts with /path."""

    prefix: str
    allow: bool


def host_of(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (prefix, allow) of the longest rule that fits, null where none does. For short lists of rules."""
    found = F.lit(None).cast("struct<prefix:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: (len(r.prefix), r.prefix)):
        name, _, start = rule.prefix.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.allow).alias("allow"))
                       ).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that a URL shows by itself. Needs columns url, host and path."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    labels = F.split("host", r"\.")
    characters = F.split("host", "")

    def surprise(x: Column) -> Column:
        share = F.size(F.filter(characters, lambda y: y == x)) / F.size(characters)
        return -share * F.log2(share)

    entropy = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, x: total + surprise(x))
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "host_labels": F.size(labels),
        "path_depth": F.size(F.split("path", "/")) - 1,
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "hyphens": F.length(F.regexp_replace("host", "[^-]", "")), "entropy": entropy,
        "parameters": F.size(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "=")) - 1,
        "longest_label": F.array_max(F.transform(labels, F.length))})


@dataclass(frozen=True)
class Suffixes:
    """Labelled URLs per host suffix: `table` has suffix, suffix_urls and suffix_blocked, over `urls` URLs in all, of
    which the share `blocked` is blocked."""

    table: DataFrame
    urls: int
    blocked: float


@dataclass(frozen=True)
class UrlModel:
    trees: GBTClassificationModel
    suffixes: Suffixes


def suffix_of(host: Column) -> Column:
    """The last two labels of a host, such as example.com: the site that its subdomains belong to."""
    return F.substring_index(host, ".", -2)


def with_suffix_statistics(urls: DataFrame, suffixes: Suffixes, labelled: bool = False) -> DataFrame:
    """Add each host suffix's smoothed block rate and its share of the labelled URLs; the mean for unseen ones.

    With `labelled`, each URL's own label (`blocked`) is left out of both, so that no row shows its own answer.
    """
    joined = urls.join(suffixes.table, suffix_of(urls["host"]) == suffixes.table["suffix"], "left")
    own = F.col("blocked").cast("int") if labelled else F.lit(0)
    n = F.coalesce("suffix_urls", F.lit(0)) - int(labelled)
    blocked = F.coalesce("suffix_blocked", F.lit(0)) - own
    return joined.withColumns({"suffix_block_rate": (blocked + 20 * suffixes.blocked) / (n + 20),
                               "suffix_share": n / suffixes.urls}).drop(*suffixes.table.columns)


def learn_url_model(labelled: DataFrame, max_rows: int = 20_000, trees: int = 10, depth: int = 4) -> UrlModel | None:
    """Fit the trees on labelled URLs (url, host, path, blocked: boolean).

    Suffix statistics count all labelled URLs; the trees see at most about `max_rows` of each class, chosen by a
    hash of the URL, with weights that balance the classes. None where one of the classes is missing. Repeated rows
    count each time.
    """
    counts = {r["blocked"]: r["count"] for r in labelled.groupBy("blocked").count().collect()}
    bad, good = counts.get(True, 0), counts.get(False, 0)
    if not bad or not good:
        return None
    suffixes = Suffixes(written(labelled.groupBy(suffix_of(F.col("host")).alias("suffix")).agg(
        F.count("*").alias("suffix_urls"), F.count_if("blocked").alias("suffix_blocked")), "suffixes"),
        bad + good, bad / (bad + good))
    chosen = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < F.when(
        F.col("blocked"), max_rows / bad).otherwise(max_rows / good) * (1 << 20))
    rows = with_suffix_statistics(lexical_features(chosen), suffixes, labelled=True).select(
        *[F.col(c).cast("double") for c in FEATURES], F.col("blocked").cast("double").alias("label"),
        F.when(F.col("blocked"), 1.0 / min(bad, max_rows)).otherwise(1.0 / min(good, max_rows)).alias("weight"))
    rows = written(rows.withColumn("weight", F.col("weight") * min(bad + good, max_rows)), "url-features")
    fitted = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxIter=trees, maxDepth=depth,
                           maxBins=32, seed=7).fit(VectorAssembler(inputCols=FEATURES, outputCol="features")
                                                   .transform(rows))
    return UrlModel(fitted, suffixes)


def labelled_by_terms(urls: DataFrame, terms: tuple[str, ...] = BLOCKED_TERMS) -> DataFrame:
    """(url, blocked): URLs with a host, blocked where one of `terms` is a whole word of it, as in free-bets.example."""
    return urls.where("host != ''").select("url", F.col("host").rlike(
        rf"(?<![^.-])(?:{'|'.join(terms)})(?![^.-])").alias("blocked"))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, allow, score) for every row of `pages`.

    `rule` is the longest rule that fits and then decides; all other URLs are blocked where the trees give them a
    `score` above 0.5. The trees learn from `labelled` (url: string, blocked: boolean); without it, from the URLs that no
    rule decides, labelled by `labelled_by_terms`. A null URL, or one without ://, has an empty host and path and is
    judged by the trees like any other, and so are URLs of any length. Repeated rows each get the same verdict. Where the
    labels have one class only, nothing but the rules blocks. An empty table gives an empty result.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = labelled_by_terms(urls.where("rule is null"))
    model = learn_url_model(labelled.where("url is not null and blocked is not null").select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "blocked"))
    if model is None:
        judged = urls.withColumn("score", F.lit(0.0))
    else:
        ready = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(
            with_suffix_statistics(lexical_features(urls), model.suffixes))
        judged = model.trees.transform(ready).withColumn("score", vector_to_array("probability")[1])
    return judged.select("id", "host", "path", F.col("rule.prefix").alias("rule"),
                         F.coalesce(F.col("rule.allow"), F.col("score") <= 0.5).alias("allow"), "score")
