"""Byte-level byte-pair encoding and decoding by a table of ranks.

Texts are split into words; for every distinct word of a batch the pair of
neighbouring pieces with the lowest rank is merged, again and again, for all
words at once. Texts then take over the ids of their words. Decoding
concatenates the bytes of the ids' pieces.

Defined results: null counts as an empty text, which has no ids; strings that
look like special tokens are ordinary text. Repeated rows get equal ids.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from storeline.llm.arrays import text_slices, utf8
from storeline.llm.pieces import cut_pieces, distinct_pieces

# How the public rank files split a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_RANK = 1 << 30
LONG_WORD = 64


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class RankedMerges:
    """Ranks of byte pieces, and of all pairs of pieces that merge into one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pieces = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for piece, rank in ranks.items():
            pieces[rank] = piece
            for cut in range(1, len(piece)):
                if piece[:cut] in ranks and piece[cut:] in ranks:
                    pairs[ranks[piece[:cut]] << 32 | ranks[piece[cut:]]] = rank
        self.pieces = pa.array(pieces, pa.large_binary())
        self.pair_ranks = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_values = np.array([pairs[key] for key in self.pair_keys.tolist()], np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_values[at], NO_RANK)

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word."""
        ids: list = [None] * len(words)
        merging = []
        for k, word in enumerate(words):
            if word in self.ranks:
                ids[k] = [self.ranks[word]]
            elif len(word) > LONG_WORD:
                ids[k] = self.encode_long_word(word)
            else:
                merging.append(k)
        if merging:
            for k, found in zip(merging, self._merge_together([words[k] for k in merging])):
                ids[k] = found
        return ids

    def _merge_together(self, words: list[bytes]) -> list[list[int]]:
        lengths = np.array([len(word) for word in words])
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        done: list = [None] * len(words)

        def ranked(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(ids) - 1)
            return np.where((word[after] == word[at]) & (after > at), self.pair_rank(ids[at], ids[after]), NO_RANK)

        rank = ranked(np.arange(len(ids)))
        while len(ids):
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            # The lowest rank of each word, and the first place that has it.
            best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), begins)
            finished = best >> 32 >= NO_RANK
            ends = np.append(begins[1:], len(ids))
            tokens = ids.tolist() if finished.any() else []
            for k, begin, end in zip(word[begins[finished]].tolist(), begins[finished].tolist(), ends[finished].tolist()):
                done[k] = tokens[begin:end]
            at = best[~finished] & 0xFFFFFFFF
            ids[at] = best[~finished] >> 32
            keep = np.repeat(~finished, ends - begins)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            ids, word, rank = ids[keep], word[keep], rank[keep]
            if len(at):
                rank[at] = ranked(at)
                before = at[at > 0] - 1
                rank[before] = ranked(before)
        return done

    def encode_long_word(self, word: bytes) -> list[int]:
        """One word by a queue of its pairs, for words of any length."""
        ids = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair = lambda i: self.pair_ranks.get(ids[i] << 32 | ids[after[i]], NO_RANK) if after[i] < len(ids) else NO_RANK
        queue = [(pair(i), i) for i in range(len(ids))]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            if rank == NO_RANK:
                break
            if ids[i] is None or pair(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, None, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            heapq.heappush(queue, (pair(i), i))
            if before[i] >= 0:
                heapq.heappush(queue, (pair(before[i]), before[i]))
        return [k for k in ids if k is not None]

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        data, offsets = utf8(texts)
        pieces = cut_pieces(data, offsets)
        distinct, number = distinct_pieces(data, pieces)
        split = [WORDS.findall(piece.decode()) for piece in distinct]
        words = {word: None for found in split for word in found}
        ids_of = dict(zip(words, self.encode_words([word.encode() for word in words])))
        ids = [[k for word in found for k in ids_of[word]] for found in split]
        lengths = np.array([len(k) for k in ids], np.int64)
        flat = np.fromiter((k for found in ids for k in found), np.int32, int(lengths.sum()))
        begins = np.cumsum(lengths) - lengths
        counts = lengths[number]
        ends = np.cumsum(counts)
        places = np.arange(int(counts.sum())) + np.repeat(begins[number] - (ends - counts), counts)
        text_ends = np.append(0, ends)[pieces.first]
        return pa.ListArray.from_arrays(pa.array(text_ends, pa.int32()), pa.array(flat[places]))

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """The concatenated pieces of each list; null counts as an empty list."""
        found = self.pieces.take(ids.flatten())
        piece_ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(found), 0).to_numpy()))
        list_ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
        offsets = piece_ends[list_ends].astype(np.int64)
        data = found.buffers()[2] or pa.py_buffer(b"")
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), data]).cast(pa.binary())


@cache
def load_ranks(path: str) -> RankedMerges:
    with open(path, "rb") as lines:
        return RankedMerges({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, token_ids`` of every document; all executors must be able to read the rank file."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = load_ranks(ranks)
        for batch in text_slices(batches, max_bytes=4 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), merges.encode_texts(batch.column("text"))],
                                             ["doc_id", "token_ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, token_ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, token_ids, decoded``: the bytes that the ids stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = load_ranks(ranks)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, merges.decode_lists(part.column("token_ids"))],
                                                 ["doc_id", "token_ids", "decoded"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(
        decode, f"doc_id {id_type}, token_ids array<int>, decoded binary")
