"""Exact copies, found from recipes of content-defined chunks.

A text without its white space is cut where a rolling hash of the last bytes
meets a condition, so equal passages give equal chunks wherever they stand.
A chunk is known by a short fingerprint, which is verified over the corpus:
where two different chunks share one, both are known by their full digest
instead. Texts are equal when their ordered lists of chunk identifiers are,
so no text ever leaves the task that read it.

Defined results: null counts as an empty text, and empty texts are copies of
each other. Of equal texts the one with the most code points stays, then the
smallest ``doc_id``. Rows that repeat a ``doc_id`` stay or go together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.arrays import SPACES, text_slices
from storeline.llm.store import written

WINDOW = 16
MEAN_CHUNK = 4096
MIN_CHUNK, MAX_CHUNK = 1024, 16384
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end, from a hash of the last ``WINDOW`` bytes."""
    if len(data) <= MIN_CHUNK:
        return [len(data)] if data else []
    values = _GEAR[np.frombuffer(data, np.uint8)]
    rolling, width = values, 1
    while width < WINDOW:  # doubles the window: older bytes are shifted out to the left
        wider = rolling.copy()
        wider[width:] += rolling[:-width] << np.uint32(width)
        rolling, width = wider, width * 2
    ends, start = [], 0
    for cut in (np.flatnonzero(rolling >> np.uint32(20) == 0) + 1).tolist() + [len(data)]:
        while cut - start > MAX_CHUNK:
            start += MAX_CHUNK
            ends.append(start)
        if cut - start >= MIN_CHUNK or cut == len(data) and cut > start:
            ends.append(cut)
            start = cut
    return ends


RECIPE = "n_points long, text_sha256 string, chunks array<struct<short: long, full: binary>>"


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_type = pa.list_(pa.struct([("short", pa.int64()), ("full", pa.binary())]))
    for batch in text_slices(batches):
        points, digests, recipes = [], [], []
        for text in batch.column("text").to_pylist():
            data = (text or "").encode().translate(None, SPACES)
            points.append(len(text or ""))
            digests.append(hashlib.sha256(data).hexdigest())
            chunks, start = [], 0
            for end in chunk_ends(data):
                full = hashlib.sha256(data[start:end]).digest()
                chunks.append({"short": int.from_bytes(full[:8], "little", signed=True), "full": full})
                start = end
            recipes.append(chunks)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(points, pa.int64()), pa.array(digests), pa.array(recipes, chunk_type)],
            ["doc_id", "n_points", "text_sha256", "chunks"])


def ambiguous_chunks(recipes: DataFrame) -> DataFrame:
    """Short fingerprints that stand for more than one chunk."""
    chunks = recipes.select(F.explode("chunks").alias("chunk"))
    return (chunks.groupBy(F.col("chunk.short").alias("short"))
            .agg(F.min(F.hex("chunk.full")).alias("least"), F.max(F.hex("chunk.full")).alias("most"))
            .where("least <> most").select("short"))


def exact_copies(documents: DataFrame) -> DataFrame:
    """One row per document: the copy that stays, how many there are, and whether it is this one."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    recipes = written(documents.select("doc_id", "text").mapInArrow(_recipes, f"doc_id {id_type}, {RECIPE}"),
                      "chunk-recipes")
    verified = written(ambiguous_chunks(recipes), "ambiguous-chunks")
    if verified.isEmpty():
        recipe = F.transform("chunks", lambda chunk: F.hex(chunk["short"]))
    else:
        # Two different chunks under one fingerprint: compare full digests throughout.
        recipe = F.transform("chunks", lambda chunk: F.hex(chunk["full"]))
    listed = recipes.select("doc_id", "n_points", "text_sha256", F.array_join(recipe, " ").alias("recipe"))
    best = F.struct(-F.col("n_points"), F.col("doc_id").isNull(), "doc_id")
    groups = (listed.groupBy("recipe").agg(F.min(best)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")))
    return (listed.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = exact_copies(documents).where("kept").select(F.col("doc_id").alias("kept_id"))
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
