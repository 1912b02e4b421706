"""The operators applied to a folder of tables: ``documents`` and ``pages``.

Every function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document or page.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.byte_pairs import decode_documents, encode_documents, rank_file
from storeline.llm.disclosure import find_personal_data
from storeline.llm.exact_copies import exact_copies
from storeline.llm.language import identify_languages
from storeline.llm.mixture import mix_sources
from storeline.llm.quality import score_quality
from storeline.llm.repetition import judge_repetition
from storeline.llm.search import search
from storeline.llm.secret_scan import find_secrets
from storeline.llm.similarity import similar_texts
from storeline.llm.token_counts import over_limit
from storeline.llm.token_counts import token_counts as count_tokens
from storeline.llm.url_filter import Rule, judge_urls


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return judge_repetition(documents(spark, data_dir))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays for every document, equal texts counted without white space."""
    return exact_copies(documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of 0.9 or more on three-word shingles."""
    return similar_texts(documents(spark, data_dir), percent=90, width=3)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document so that sources meet their weights."""
    mix = mix_sources(documents(spark, data_dir), weights=(5, 2, 1), share=1.5, max_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    counts = count_tokens(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return over_limit(counts, 1024)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = rank_file()
    decoded = decode_documents(encode_documents(documents(spark, data_dir), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    third = lambda: F.crc32(F.col("doc_id").cast("string")) % 3
    found = identify_languages(documents(spark, data_dir), learn_from=third() != 1)
    return found.select("doc_id", (third() == 1).alias("held_out"), "lang_pred", "score")


URL_RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
             Rule("org/fr/", "allow"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl every page's URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def span_digests(found: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of these spans, and all spans as text."""
    written_out = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*base_kinds))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base_kinds]
    return found.select("doc_id", *counts, F.sha2(written_out(base), 256).alias("base_sha256"),
                        written_out(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return span_digests(find_secrets(documents(spark, data_dir)), ("assign", "access", "hex"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and words that disclose it."""
    return span_digests(find_personal_data(documents(spark, data_dir)), ("email", "ip", "card", "phone"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), top=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    quarter = lambda: F.crc32(F.col("doc_id").cast("string")) % 4
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(quarter() != 2)
    return score_quality(documents(spark, data_dir), labels.select("doc_id", F.col("quality").alias("label"))).select(
        "doc_id", (quarter() == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
