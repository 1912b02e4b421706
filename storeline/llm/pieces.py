"""Cut texts where every byte-level tokenizer of this family cuts them too.

Such tokenizers first split a text into words that may begin with one space:
a space followed by a visible character always starts a new word, whatever
comes before it. Between two such places tokens don't depend on the rest of the
text, so equal pieces need to be encoded only once.
"""

from __future__ import annotations

import numpy as np

from storeline.llm.arrays import Words, word_hashes

# First bytes of characters that are surely no white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[0xE1:0xE4] = False


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Pieces that together cover all bytes of all texts."""
    cut = np.zeros(len(data), bool)
    cut[:-1] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
    filled = np.diff(offsets) > 0
    cut[offsets[1:][filled] - 1] = False
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    return Words(starts, np.append(starts[1:], len(data)), np.searchsorted(offsets, starts, side="right") - 1,
                 np.searchsorted(starts, offsets))


def distinct_pieces(data: np.ndarray, pieces: Words) -> tuple[list[bytes], np.ndarray]:
    """The distinct pieces, and for each piece the number of its distinct one."""
    _, example, number = np.unique(word_hashes(data, pieces), return_index=True, return_inverse=True)
    whole = data.tobytes()
    spans = zip(pieces.starts[example].tolist(), pieces.ends[example].tolist())
    return [whole[start:end] for start, end in spans], number
