"""Cut texts where a tokenizer cuts too, and encode each distinct piece once."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa

from fundlens.llm.blocks import byte_view


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a JSON file, single-threaded as Spark already runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encode(path: str, pieces: pa.Array) -> list[list[int]]:
    """Token ids of each piece, without added begin or end tokens."""
    found = load_tokenizer(path).encode_batch_fast(
        pieces.cast(pa.large_string()).to_pylist(), add_special_tokens=False
    )
    return [x.ids for x in found]


@lru_cache(maxsize=2)
def _remembered(path: str) -> dict[bytes, bytes]:
    return {}


def encode_again(path: str, pieces: pa.Array, most: int = 400_000) -> tuple[np.ndarray, np.ndarray]:
    """(number of tokens of each distinct piece, all their ids), as :func:`encode` finds them.

    A worker remembers the first ``most`` pieces from block to block and from task to task.
    """
    known, texts = _remembered(path), pieces.to_pylist()
    ids = [known.get(t) for t in texts]
    new = [i for i, x in enumerate(ids) if x is None]
    for i, tokens in zip(new, encode(path, pieces.take(pa.array(new, pa.int64())))):
        ids[i] = array("I", tokens).tobytes()
    known.update((texts[i], ids[i]) for i in islice(new, max(most - len(known), 0)))
    return np.array([len(x) // 4 for x in ids], np.int64), np.frombuffer(b"".join(ids), np.uint32)


def _wide_space(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """True where two bytes may begin one of Unicode's spaces beyond ASCII."""
    return (
        (first == 0xC2) & ((second == 0x85) | (second == 0xA0))
        | (first == 0xE1) & (second == 0x9A)
        | (first == 0xE2) & ((second == 0x80) | (second == 0x81))
        | (first == 0xE3) & (second == 0x80)
    )


# After an ASCII letter or digit these begin a piece of their own in BPE vocabularies, and no special token has them there.
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?#$%&*)")] = True
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def pretokens(texts: pa.Array, at_marks: bool = False) -> tuple[pa.Array, np.ndarray]:
    """(pieces, offsets): text i consists of ``pieces[offsets[i]:offsets[i + 1]]``.

    A cut is made before a single white-space character between two others.
    Byte-level and word-level BPE never merge across it, so the tokens of a text
    are those of its pieces. Longer runs of white space stay inside a piece.
    With ``at_marks`` words are also cut from the punctuation behind them, so that
    fewer different pieces come up.
    """
    data, offsets = byte_view(texts)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    # Control characters that some rules take for white space count as such here.
    near = space | ((data >= 28) & (data <= 31))
    inside = np.ones(len(data) + 1, bool)
    inside[offsets] = False
    at = np.flatnonzero(space)
    at = at[inside[at] & inside[at + 1]]
    at = at[~near[at - 1] & ~near[at + 1]]
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(2, np.uint8)])
    byte = lambda shift: padded[at + 3 + shift]
    wide = _wide_space(byte(1), byte(2)) | _wide_space(byte(-3), byte(-2)) | _wide_space(byte(-2), byte(-1))
    first = np.zeros(len(data), bool)
    first[at[~wide]] = True
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    if at_marks:
        first[1:] |= _MARK[data[1:]] & _PLAIN[data[:-1]] & inside[1:-1]
    starts = np.flatnonzero(first)
    edges = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data.tobytes())]
    )
    return pieces, np.searchsorted(starts, offsets)
