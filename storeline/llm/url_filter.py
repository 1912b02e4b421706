"""Decide by rules and by a learned model which URLs to crawl.

A rule names a host, with all its subdomains, and the start of a path. URLs
that a rule decides are the labelled examples from which gradient-boosted trees
learn from lexical features alone: lengths, depth, digits, entropy, parameters,
and how often the labelled URLs with the same host ending were blocked.

Defined results: a null URL, or one without ``://``, has an empty host and path
and meets no rule; the model judges it like any other. If labelled URLs all
agree, or there are none, what no rule decides is allowed or gets their common
label. The longest rule wins, and of equally long ones the first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.store import written


@dataclass(frozen=True)
class Rule:
    """``host_and_path`` such as ``example.net/en/`` and what to do with URLs below it."""
    host_and_path: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substr({0}, instr({0}, '://') + 3)".format("url")))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.coalesce(F.translate(host, upper, lower), F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of rule and verdict."""
    found = F
    for rule in sorted(rules, key=lambda r: -len(r.host_and_path)):
        host, slash, path = rule.host_and_path.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path))
        found = found.when(fits, F.struct(F.lit(rule.host_and_path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return found


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Bits per character of the distribution of a text's characters."""
    characters = F.split(text, "")
    length = F.greatest(F.size(characters), F.lit(1))
    share = lambda c: F.size(F.filter(characters, lambda other: other == c)) / length
    return F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that depend on one URL only."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit(r"\.")), "path_depth": F.regexp_count(path, F.lit("/")),
        "digits": _share(url, "[0-9]"), "hyphens": F.regexp_count(host, F.lit("-")), "host_entropy": _entropy(host),
        "parameters": F.when(F.instr(url, "?") > 0, F.regexp_count(url, F.lit("&")) + 1).otherwise(0),
        "is_https": F.startswith(url, F.lit("https://")).cast("int"),
        "suffix": F.substring_index(host, ".", -2),
    })


FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digits", "hyphens",
            "host_entropy", "parameters", "is_https", "suffix_blocked"]


def judge_urls(pages: DataFrame, rules: Sequence[Rule], training_rows: int = 20_000, trees: int = 10,
               depth: int = 4) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    The trees learn from ``training_rows`` labelled URLs at most, the same ones on every run.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    urls = written(lexical_features(urls).withColumn("match", matching_rule(rules)), "url-features")
    labelled = urls.where("match is not null").withColumn("label", (F.col("match.verdict") == "block").cast("double"))
    suffixes = labelled.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))
    urls = urls.join(suffixes, "suffix", "left").fillna(0.5, ["suffix_blocked"])
    as_vector = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    sample = (urls.where("match is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(training_rows)
              .withColumn("label", (F.col("match.verdict") == "block").cast("double")))
    # A sample of bounded size trains fastest in a few partitions.
    sample = written(as_vector.transform(sample).select("features", "label").coalesce(1), "url-sample")
    labels = [row.label for row in sample.select("label").distinct().collect()]
    if len(labels) == 2:
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, maxBins=32).fit(sample)
        judged = model.transform(as_vector.transform(urls))
        learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        judged, learned = urls, F.lit("block" if labels == [1.0] else "allow")
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", learned).alias("verdict"))
