"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy."""

import json
import re
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from specimill.llm import arrays
from specimill.llm.corpus import map_text_blocks, with_struct_fields
from specimill.llm.texts import (
    to_byte_buffer,
    from_byte_buffer,
    is_whitespace,
    make_list_array,
    make_struct_array,
)
from specimill.runtime import files

_BLOCK_BYTES = 2 << 20
_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 160

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_ALPHABET = [
    chr(256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b) for b in range(256)
]
# First code point of the single-character placeholders used for added tokens during merging.
_FIRST_ADDED = 0x200

# Mask of the bytes that can end a UTF-8 whitespace character.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def encode(docs: DataFrame, codec: "BytePairCodec", decoded: bool = False) -> DataFrame:
    """Add a ``token_ids`` column and, optionally, a ``decoded`` column with the round-trip text.

    No BOS/EOS tokens, truncation or padding are applied. A null text produces no tokens.
    """

    def encode_block(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return make_struct_array(
            token_ids=ids, **({"decoded": codec.decode(ids)} if decoded else {})
        )

    fields = "token_ids array<int>" + (", decoded string" if decoded else "")
    return with_struct_fields(
        docs, map_text_blocks(encode_block, fields, block_bytes=_BLOCK_BYTES)
    )


def decode(df: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, skipping null and unknown ids."""
    ids_expr = "coalesce(token_ids, array())"
    return df.withColumn("decoded", map_text_blocks(codec.decode, "string", ids_expr))


class MergeTable:
    """BPE merge rules, stored as sorted pair keys and their ranks."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = keys[order]
        self._merged = merged
        self._never = len(keys)
        self._ranks = np.append(order, self._never).astype(np.int32)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[
            arrays.find_in_sorted(left.astype(np.int64) << 32 | right, self._keys)
        ]

    def apply(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated non-empty words and return the new symbols and sizes.

        Each iteration merges all occurrences of each word's lowest-ranked pair. Ranks are looked
        up again only for newly created pairs, and finished words are removed from the array.
        """
        n_words = len(sizes)
        word_ids = np.arange(n_words)
        done_word_ids = [sizes[:0]]
        done_symbols = [symbols[:0]]
        ranks = self._ranks_of(symbols, np.roll(symbols, -1))
        while len(word_ids):
            offsets = arrays.sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = self._never
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks < self._never
            merge_idx = _select_non_overlapping(
                np.flatnonzero(
                    ranks == np.repeat(np.where(is_active, min_ranks, -1), sizes)
                )
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]

            keep_mask = np.repeat(is_active, sizes)
            done_word_ids.append(np.repeat(word_ids[~is_active], sizes[~is_active]))
            done_symbols.append(symbols[~keep_mask])
            keep_mask[merge_idx + 1] = False
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_idx] = True
            word_ids = word_ids[is_active]
            sizes = (sizes - np.diff(np.searchsorted(merge_idx, offsets)))[is_active]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            new_idx = np.flatnonzero(is_new[keep_mask])
            stale_idx = np.concatenate([new_idx - 1, new_idx])
            ranks[stale_idx] = self._ranks_of(
                symbols[stale_idx], symbols.take(stale_idx + 1, mode="wrap")
            )

        symbol_word_ids = np.concatenate(done_word_ids)
        ordered_symbols = np.concatenate(done_symbols)[
            np.argsort(symbol_word_ids, kind="stable")
        ]
        return ordered_symbols, np.bincount(symbol_word_ids, minlength=n_words)


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in "aaaa", by selecting every other one from the left."""
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(arrays.run_start_mask(positions - index), index, 0)
    )
    return positions[(index - run_start) % 2 == 0]


class BytePairCodec:
    """Byte-level BPE codec for a vocabulary in the ``tokenizers`` JSON format.

    Texts are split into chunks before whitespace, and each task caches the encoded chunks. Chunks
    are split into words by the file's own normalizer and pre-tokenizer, so the Unicode tables match
    those the vocabulary was built with. This class implements merging and decoding.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        decoder = definition["decoder"]
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        vocab = model["vocab"] | added_tokens
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merge_ids = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64
        )
        self._merges = MergeTable(*merge_ids.reshape(-1, 3).T)
        self._splitter = json.dumps(
            definition
            | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
        _check_supported(definition, merges, self._splitter)

        # Token id per character: row 0 within a word, row 1 at the end of a word.
        self._symbols = np.zeros((2, _FIRST_ADDED + len(added_tokens)), np.int32)
        suffix = model.get("end_of_word_suffix") or ""
        for character in _ALPHABET:
            self._symbols[:, ord(character)] = (
                vocab[character],
                vocab[character + suffix],
            )
        self._symbols[:, _FIRST_ADDED:] = list(added_tokens.values())
        self._added = {
            token: chr(_FIRST_ADDED + i) for i, token in enumerate(added_tokens)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._separator = b"" if decoder else b" "
        char_to_byte = {character: byte for byte, character in enumerate(_ALPHABET)}
        tokens = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = decoder and char_to_byte.keys() >= set(token)
            tokens[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._tokens = pa.array(tokens, pa.binary())
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a vocabulary. It is serialized with the job, so executors need no file access."""
        return cls(json.loads(files.read_bytes(path)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_byte_buffer(texts)
        space_idx = np.flatnonzero(is_whitespace(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_idx[~_MAY_END_SPACE[data[space_idx - 1]]]] = is_boundary[
            text_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = from_byte_buffer(data, boundaries).dictionary_encode()

        encoded = self._encode_chunks(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = to_byte_buffer(encoded.take(chunks.indices))
        return make_list_array(
            offsets[np.searchsorted(boundaries, text_offsets)] // 4, ids.view(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = arrays.sizes_to_offsets(id_lists.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = arrays.sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            make_list_array(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Return the token ids of each chunk as packed int32 bytes."""
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        uncached = [chunk for chunk in chunks if chunk not in self._known]
        chunk_words = list(map(self._words_of, uncached))
        words = list(chain.from_iterable(chunk_words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        is_word_end = np.zeros(len(code_points), np.intp)
        is_word_end[np.cumsum(sizes) - 1] = 1

        ids, sizes = self._merges.apply(self._symbols[is_word_end, code_points], sizes)
        offsets = (
            4
            * arrays.sizes_to_offsets(sizes)[
                arrays.sizes_to_offsets(list(map(len, chunk_words)))
            ]
        )
        packed = ids.tobytes()
        self._known.update(
            zip(
                uncached,
                (packed[start:end] for start, end in pairwise(offsets.tolist())),
            )
        )
        self._known_bytes += (
            _CACHE_ENTRY_BYTES * len(uncached) + sum(map(len, uncached)) + len(packed)
        )
        return pa.array(list(map(self._known.get, chunks)), pa.binary())

    @cached_property
    def _split(self):
        return _build_pre_tokenizer(self._splitter)

    def _words_of(self, chunk: str) -> list[str]:
        parts = self._added_pattern.split(chunk)
        words = self._split(parts[0])
        for added_token, trailing_text in zip(parts[1::2], parts[2::2]):
            words += [self._added[added_token], *self._split(trailing_text)]
        return words


def _build_pre_tokenizer(definition: str):
    """Return a function that normalizes text and splits it into byte-level words."""
    tokenizer = Tokenizer.from_str(definition)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def _check_supported(
    definition: dict, merges: list[list[str]], pre_tokenizer_json: str
) -> None:
    """Raise ``ValueError`` if the tokenizer uses features this codec cannot reproduce."""
    model = definition["model"]
    decoder = definition["decoder"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(definition["normalizer"]),
    )
    merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    sample_chunks = ["It's", " 1", " 2.", "\n\n  été", "\tend"]
    pre_tokenize = (
        _build_pre_tokenizer(pre_tokenizer_json)
        if definition["pre_tokenizer"]
        else lambda text: [text]
    )
    words = pre_tokenize("".join(sample_chunks))
    checks = {
        f"one of {', '.join(unsupported_options)}": any(
            map(model.get, unsupported_options)
        ),
        "added tokens that depend on their surroundings": any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        ),
        "a decoder other than ByteLevel": decoder and decoder["type"] != "ByteLevel",
        "merges that use a token before it is made": any(
            merge_ranks.get(part, -1) >= rank
            for rank, pair in enumerate(merges)
            for part in pair
        ),
        "words that are not written as bytes": not set("".join(words))
        <= set(_ALPHABET),
        "words that run on into white space": words
        != list(chain(*map(pre_tokenize, sample_chunks))),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"unsupported tokenizer: it has {'; '.join(errors)}")
