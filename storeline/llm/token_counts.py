"""Count the tokens of texts of any length exactly as a tokenizer's library does.

Huge texts are encoded in overlapping chunks. In the overlap of two chunks the
first place is sought at which both encodings start a new word. The earlier
chunk has seen what precedes this place and what follows it, and the tokenizer
looks only ahead from the start of a word, so everything after it is encoded as
in the whole text: there the chunks are spliced. Without such a place the
overlap is doubled, at worst until the chunk covers the rest of the text.

Ordinary texts are counted piece by piece between places where the tokenizer
always starts a word, every distinct piece once.

Defined results: null counts as an empty text with 0 tokens. Special tokens
written in a text are recognised, as is the library's default; none are added.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.arrays import text_slices, utf8
from storeline.llm.pieces import cut_pieces, distinct_pieces

CHUNK = 1 << 15
OVERLAP = 1 << 9


@cache
def load_tokenizer(path: str):
    """A ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path.endswith(".model"):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_file=path)
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_byte_level(tokenizer) -> bool:
    """Whether words start as ``pieces`` assumes: byte-level split by pattern, nothing normalised."""
    before = str(tokenizer.pre_tokenizer)
    return (tokenizer.normalizer is None and before.startswith("ByteLevel(")
            and "add_prefix_space=False" in before and "use_regex=True" in before)


def _word_starts(encoding) -> dict[int, int]:
    """Character offset of every new word, and how many tokens come before it."""
    starts, last = {}, None
    for k, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        # Special tokens have no word number; each starts anew.
        if word is None or word != last:
            starts.setdefault(start, k)
        last = word
    return starts


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a long text from overlapping chunks."""
    # A special token cut off by the end of a chunk is not recognised there.
    margin = max([len(token.content) for token in tokenizer.get_added_tokens_decoder().values()], default=0) + 1
    encode = lambda start, end: tokenizer.encode(text[start:end], add_special_tokens=False)
    start, total, skipped = 0, 0, 0
    current = encode(0, chunk)
    end = min(chunk, len(text))
    while end < len(text):
        known = {start + at: k for at, k in _word_starts(current).items() if start + at < end - margin}
        width = overlap
        while True:
            begin = max(end - width, start + 1)
            stop = min(begin + max(chunk, 2 * width), len(text))
            following = encode(begin, stop)
            joins = {begin + at: k for at, k in _word_starts(following).items()}
            common = [at for at in joins if at in known and at > begin and known[at] > skipped]
            if common:
                break
            if begin == start + 1:
                # No common place in the whole chunk: it grows.
                following, stop = encode(start, min(2 * (end - start) + start, len(text))), min(2 * end - start, len(text))
                common = None
                break
            width *= 2
        if common is None:
            current, end = following, stop
            continue
        at = min(common)
        total += known[at] - skipped
        skipped = joins[at]
        current, start, end = following, begin, stop
    return total + len(current) - skipped


class PieceCounts:
    """Token counts of distinct pieces, remembered by a worker up to a number of pieces."""

    def __init__(self, tokenizer, remembered: int = 1_000_000):
        self.tokenizer, self.remembered, self.known = tokenizer, remembered, {}

    def of(self, pieces: list[bytes]) -> np.ndarray:
        new = [piece for piece in pieces if piece not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self.known, new = {}, pieces
        for begin in range(0, len(new), 4096):
            part = new[begin:begin + 4096]
            encodings = self.tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False)
            self.known.update(zip(part, map(len, encodings)))
        return np.array([self.known[piece] for piece in pieces], np.int64)


@cache
def _piece_counts(path: str) -> PieceCounts:
    return PieceCounts(load_tokenizer(path))


def count_texts(texts: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text."""
    tokenizer = load_tokenizer(path)
    if path.endswith(".model"):
        return np.array([len(tokenizer.encode(text or "")) for text in texts.to_pylist()], np.int64)
    lengths = np.array([len(text or "") for text in texts.to_pylist()])
    counts = np.zeros(len(texts), np.int64)
    long = np.flatnonzero(lengths > CHUNK)
    for k in long.tolist():
        counts[k] = count_in_chunks(tokenizer, texts[k].as_py())
    rest = np.flatnonzero(lengths <= CHUNK)
    if not _is_byte_level(tokenizer):
        batch = [texts[k].as_py() or "" for k in rest.tolist()]
        counts[rest] = [len(e) for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
    elif len(rest):
        data, offsets = utf8(texts.take(pa.array(rest)))
        pieces = cut_pieces(data, offsets)
        distinct, number = distinct_pieces(data, pieces)
        of_piece = _piece_counts(path).of(distinct)
        counts[rest] = np.bincount(pieces.text, of_piece[number], len(rest)).astype(np.int64)
    return counts


def token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document; all executors must be able to read the file."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=8 << 20):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(utf8(texts)[1])), pa.array(count_texts(texts, tokenizer_file))],
                ["doc_id", "n_bytes", "n_tokens"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")


def over_limit(counts: DataFrame, limit: int = 1024) -> DataFrame:
    """Mark documents that don't fit in a context of ``limit`` tokens."""
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
