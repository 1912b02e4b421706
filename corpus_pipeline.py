"""Turn a table of documents into tokenised training text.

Five stages, each applied to what the stage before it kept: repetitive texts
go, then exact copies, then near copies; sources are mixed to their weights;
the rest is encoded to token ids. Every stage's result is written to the shared
folder as Parquet and read back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeline.llm.byte_pairs import encode_documents, rank_file
from storeline.llm.exact_copies import drop_exact_copies
from storeline.llm.mixture import mixed_documents
from storeline.llm.repetition import keep_good_texts
from storeline.llm.similarity import keep_one_of_similar
from storeline.llm.store import written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    return keep_good_texts(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all texts that are equal but for white space."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of similar texts: Jaccard 0.8 or more on five-word shingles."""
    return keep_one_of_similar(docs, percent=80, width=5)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight, repeating documents of sources that are too small."""
    return mixed_documents(docs, weights=(5, 2, 1), share=1.5, max_repeats=2)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text to token ids."""
    return encode_documents(docs, rank_file())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
