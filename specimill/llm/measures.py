"""Text metrics for quality rules. Each takes a batch of texts and returns one count per text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from specimill.llm import arrays
from specimill.llm.texts import TokenizedTexts, to_byte_buffer, is_whitespace

# Markup and decorative characters that are rare in prose.
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 8


def n_words(texts: pa.Array) -> np.ndarray:
    return np.diff(TokenizedTexts(texts).offsets)


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count non-whitespace code points."""
    data, offsets = to_byte_buffer(texts)
    return pc.utf8_length(texts).to_numpy() - arrays.count_per_sequence(
        is_whitespace(data), offsets
    )


def n_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    return arrays.count_per_sequence(
        np.logical_or.reduce([data == byte for byte in _SYMBOLS]), offsets
    )


def n_capitals(texts: pa.Array) -> np.ndarray:
    """Count uppercase ASCII letters."""
    return _count_bytes_in_range(texts, "A", "Z")


def n_digits(texts: pa.Array) -> np.ndarray:
    return _count_bytes_in_range(texts, "0", "9")


def n_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines."""
    return np.bincount(_non_blank_lines(texts)[0], minlength=len(texts))


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    text_indices, lines = _non_blank_lines(texts)
    keys = np.sort(text_indices << 32 | lines.dictionary_encode().indices.to_numpy())
    return np.bincount(keys[~arrays.run_start_mask(keys)] >> 32, minlength=len(texts))


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by an 8-gram repeated within the text, including its first occurrence."""
    words = TokenizedTexts(texts)
    # Keys are equal only for the same word in the same text.
    word_keys = (
        arrays.parent_indices(words.offsets) << 32 | words.encoded.indices.to_numpy()
    )
    starts = arrays.window_starts(words.offsets, _REPEAT_WORDS)
    hashes = arrays.rolling_hashes(word_keys.view(np.uint64), _REPEAT_WORDS)[starts]
    sorted_hashes = np.sort(hashes)
    starts = starts[
        arrays.find_in_sorted(
            hashes, sorted_hashes[~arrays.run_start_mask(sorted_hashes)]
        )
        >= 0
    ]

    # Hashes can collide, so verify the candidates word by word.
    ngram_ids = np.zeros(len(starts), np.int64) + (word_keys[starts] >> 32)
    for offset in range(_REPEAT_WORDS):
        prefix_keys = ngram_ids << 32 | word_keys[starts + offset] & 0xFFFFFFFF
        _, ngram_ids, counts = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
    starts = starts[counts[ngram_ids] > 1]
    is_repeated = arrays.coverage_mask(starts, starts + _REPEAT_WORDS, len(words))
    return arrays.count_per_sequence(is_repeated, words.offsets)


def _count_bytes_in_range(texts: pa.Array, first: str, last: str) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    return arrays.count_per_sequence(
        (data >= ord(first)) & (data <= ord(last)), offsets
    )


def _non_blank_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the parent text index of each non-blank line, and the lines themselves."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    return lines_by_text.value_parent_indices().filter(
        is_non_blank
    ).to_numpy(), lines.filter(is_non_blank)
