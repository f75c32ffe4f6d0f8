"""Split texts at guaranteed GPT-2 pre-tokenisation boundaries, so that each distinct word is encoded only once.

The GPT-2 pattern starts a new match at every space before a word and at punctuation after a letter.
Both boundaries can be detected from the adjacent UTF-8 bytes, vectorised over a whole batch of texts.
"""

import string

import numpy as np
import pyarrow as pa

from logkeep.llm.arrays import offsets

_OTHER, _LETTER, _PUNCTUATION, _MAYBE_SPACE, _SPACE = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
# Control characters and the UTF-8 lead bytes of non-ASCII whitespace.
_BYTE_CLASSES[[*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE
_BYTE_CLASSES[ord(" ")] = _SPACE


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's start offset into it, followed by the final end offset."""
    text_offsets, data = _to_buffers(texts)
    byte_classes = _classify_bytes(data)
    is_boundary = _word_start_mask(byte_classes, text_offsets)
    is_boundary[1:] |= (byte_classes[:-2] == _LETTER) & (
        byte_classes[1:-1] == _PUNCTUATION
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return _from_buffers(word_offsets, data), np.searchsorted(
        word_offsets, text_offsets
    )


def join_word_chunks(words: pa.Array, max_words: int = 64) -> list[str]:
    """Concatenate words into chunks of up to ``max_words``, joining only where the pattern will split them again."""
    word_offsets, data = _to_buffers(words)
    is_chunk_start = ~_word_start_mask(_classify_bytes(data), word_offsets)[
        word_offsets
    ]
    is_chunk_start[::max_words] = True
    return _from_buffers(word_offsets[is_chunk_start], data).to_pylist()


def group_ids_by_word(
    words: pa.Array, ids: np.ndarray, token_lengths: np.ndarray
) -> pa.ListArray:
    """Group a flat array of token ids by word, using each token's length in bytes."""
    word_offsets, _ = _to_buffers(words)
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets(token_lengths[ids]), word_offsets).astype(np.int32), ids
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of each byte after padding ``data`` with two trailing newlines."""
    return np.frombuffer(
        (data.tobytes() + b"\n\n").translate(_BYTE_CLASSES.tobytes()), np.uint8
    )


def _word_start_mask(
    byte_classes: np.ndarray, string_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the spaces followed by a known non-whitespace byte in the same string."""
    mask = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] < _MAYBE_SPACE)
    mask[string_offsets - 1] = False
    return mask


def _to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (rebased to zero) and data buffer of an Arrow string array as NumPy arrays."""
    texts = texts.cast(pa.string())
    _, string_offsets, data = texts.buffers()
    string_offsets = np.frombuffer(
        string_offsets, np.int32, len(texts) + 1, 4 * texts.offset
    )
    return (
        string_offsets - string_offsets[0],
        np.frombuffer(data or b"", np.uint8)[string_offsets[0] : string_offsets[-1]],
    )


def _from_buffers(string_offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(string_offsets) - 1, pa.py_buffer(string_offsets), pa.py_buffer(data)
    )
