"""Helpers for processing a task's text blocks as flat arrays of bytes, words or code points."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from specimill.llm.arrays import sizes_to_offsets, concat_ranges

# Sentinel above the Unicode range, so it never matches a real character.
GAP_CODE_POINT = 0x110000


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, which must have no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def make_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def is_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace bytes or code points: space, and tab through carriage return."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


class TokenizedTexts:
    """Texts tokenized on ASCII whitespace, with words indexed consecutively across all texts.

    ``starts`` holds each word's byte offset, and ``offsets`` the index of each text's first word.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = to_byte_buffer(texts)
        self._solid = ~is_whitespace(self.data)
        follows_boundary = np.concatenate([[True], ~self._solid])
        follows_boundary[self.text_offsets] = True
        self._first = self._solid & follows_boundary[:-1]
        self.starts = np.flatnonzero(self._first)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        word_bytes = self.data[self._solid]
        word_starts = np.flatnonzero(self._first[self._solid])
        return from_byte_buffer(word_bytes, np.append(word_starts, len(word_bytes)))

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encoded words: ``dictionary`` is the vocabulary, ``indices`` the word ids."""
        return self.strings().dictionary_encode()


def join_with_spaces(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the space-joined words, with a leading and trailing space, and each space's offset."""
    joined = pc.binary_join(make_list_array(np.array([0, len(words)]), words), " ")
    line = b"".join([b" ", joined[0].as_buffer(), b" "])
    return line, sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)


class NormalizedCodePoints:
    """Code points of lowercased texts, with each run of whitespace collapsed to one space.

    ``starts`` holds each text's offset in ``codes``. Texts are padded on both sides with ``margin``
    copies of ``filler``.
    """

    def __init__(self, texts: pa.Array, margin: int, filler: int = GAP_CODE_POINT):
        data, _ = to_byte_buffer(pc.utf8_lower(texts))
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        self._written_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        is_space = is_whitespace(code_points)
        follows_space = np.concatenate([[True], is_space])
        follows_space[self._written_offsets] = True
        self._kept = np.flatnonzero(~(is_space & follows_space[:-1]))
        self._kept_offsets = np.searchsorted(self._kept, self._written_offsets)

        self.sizes = np.diff(self._kept_offsets)
        self.offsets = sizes_to_offsets(self.sizes + 2 * margin)
        self.starts = self.offsets[:-1] + margin
        self.codes = np.full(self.offsets[-1], filler, np.uint32)
        self.codes[concat_ranges(self.starts, self.sizes)] = np.where(
            is_space, 0x20, code_points
        )[self._kept]

    def as_written(self, text_idx: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Map positions in ``codes`` to indices in the original text, clamped to its bounds."""
        clamped = np.clip(position - self.starts[text_idx], 0, self.sizes[text_idx] - 1)
        return (
            self._kept[self._kept_offsets[text_idx] + clamped]
            - self._written_offsets[text_idx]
        )
