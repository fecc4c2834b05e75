"""A pair of tokenizers and their token-to-bytes mappings."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from specimill.llm import arrays
from specimill.llm.texts import to_byte_buffer, from_byte_buffer, make_list_array
from specimill.runtime import files

_SPACE_BYTE = ord(" ")
# SentencePiece's whitespace marker.
_SENTENCEPIECE_SPACE = "▁"
_PHRASE_BATCH_SIZE = 8192
_KNOWN_BYTES = 32 << 20


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE in the ``tokenizers`` format (A) and a SentencePiece model (B).

    Stores the file contents, so executors need no access to the files. ``spellings`` holds the
    bytes of every token of A and of B. ``by_phrase`` is true if neither tokenizer lets a token span
    a word and the following space, so that a repeated word needs to be encoded only once.
    """

    a_json: str
    b_model: bytes
    spellings: tuple[pa.Array, pa.Array]
    by_phrase: bool

    @classmethod
    def from_files(cls, a_path: str, b_path: str) -> "TokenizerPair":
        a_json = files.read_bytes(a_path).decode()
        b_model = files.read_bytes(b_path)
        a_config = json.loads(a_json)
        b_processor = SentencePieceProcessor(model_proto=b_model)
        pre_tokenizer = a_config["pre_tokenizer"] or {}
        if pre_tokenizer.get("type") != "ByteLevel":
            raise ValueError(f"{a_path} is not a byte-level tokenizer")
        pieces = [
            _piece_to_bytes(b_processor, token_id)
            for token_id in range(b_processor.get_piece_size())
        ]
        by_phrase = (
            a_config["normalizer"] is None
            and pre_tokenizer.get("use_regex", True)
            and not any(b" " in piece.lstrip(b" ") for piece in pieces)
        )
        token_bytes = (
            _decode_byte_level_vocab(Tokenizer.from_str(a_json)),
            pa.array(pieces, pa.binary()),
        )
        return cls(a_json, b_model, token_bytes, by_phrase)

    @property
    def id_type(self) -> np.dtype:
        """The narrowest dtype that fits the token ids of both tokenizers."""
        return np.dtype("<u2" if max(map(len, self.spellings)) <= 1 << 16 else "<u4")

    def encoder(self) -> Callable[[pa.Array], list[pa.Array]]:
        """Return a function that prepends a space to each text and encodes it to packed A and B ids.

        Special tokens are treated as plain text. A text that does not round-trip byte for byte
        through both tokenizers gets no ids from either.
        """
        return _CachingEncoder(self).encode


class _CachingEncoder:
    """Per-task tokenizers with a size-limited cache of token ids by phrase."""

    def __init__(self, pair: TokenizerPair):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._pair = pair
        self._b = SentencePieceProcessor(model_proto=pair.b_model)
        self._a = Tokenizer.from_str(pair.a_json)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._known = self._tokenized(pa.array([" "]))

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        phrases, offsets = self._phrases(texts)
        encodings, phrase_ids = (
            self._looked_up(phrases.dictionary),
            phrases.indices.to_numpy(),
        )
        is_lossy = ~encodings["faithful"].to_numpy(zero_copy_only=False)[phrase_ids]
        sizes = np.diff(offsets) * (arrays.count_per_sequence(is_lossy, offsets) == 0)
        phrase_ids, offsets = phrase_ids[
            arrays.concat_ranges(offsets[:-1], sizes)
        ], arrays.sizes_to_offsets(sizes)
        return [
            self._packed(encodings[column].take(phrase_ids), offsets) for column in "ab"
        ]

    def _looked_up(self, phrases: pa.Array) -> pa.RecordBatch:
        """Return the same result as ``_tokenized``, tokenizing only the cache misses."""
        indices = pc.index_in(phrases, self._known["phrase"])
        misses = phrases.filter(indices.is_null())
        batches = (
            misses[start : start + _PHRASE_BATCH_SIZE]
            for start in range(0, len(misses), _PHRASE_BATCH_SIZE)
        )
        combined = pa.concat_batches([self._known, *map(self._tokenized, batches)])
        new_indices = pa.array(np.arange(len(self._known), len(combined)), indices.type)
        if combined.nbytes <= _KNOWN_BYTES:
            self._known = combined
        return combined.take(
            pc.replace_with_mask(indices, indices.is_null(), new_indices)
        )

    def _tokenized(self, phrases: pa.Array) -> pa.RecordBatch:
        """Encode each ``phrase`` to ``a`` and ``b`` ids; ``faithful`` is true if both round-trip."""
        strings = phrases.to_numpy(zero_copy_only=False).tolist()
        a_ids = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(strings, add_special_tokens=False)
        ]
        b_ids = self._b.encode([phrase[1:] for phrase in strings], num_threads=1)
        ids = [pa.array(id_lists, pa.list_(pa.int32())) for id_lists in (a_ids, b_ids)]
        is_lossless = pc.and_(
            *map(_check_round_trip, ids, self._pair.spellings, [phrases] * 2)
        )
        return pa.record_batch(
            [phrases, *ids, is_lossless], ["phrase", "a", "b", "faithful"]
        )

    def _phrases(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Prepend a space to each text and split it into phrases that start with a space.

        Returns the dictionary-encoded phrases and the offset of each text's first phrase.
        """
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        is_start = np.zeros(len(data) + 1, bool)
        if self._pair.by_phrase:
            # A space next to a printable character cannot be in the middle of a whitespace token.
            is_printable = (data > _SPACE_BYTE) & (data < 0x7F)
            is_first_space = (data[1:-1] == _SPACE_BYTE) & (data[:-2] != _SPACE_BYTE)
            is_start[1:-2] = is_first_space & (is_printable[:-2] | is_printable[2:])
            # Don't split off a trailing space, which B would treat as an empty text.
            is_start[offsets[1:] - 1] = False
        is_start[offsets] = True
        boundaries = np.flatnonzero(is_start)
        return from_byte_buffer(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _packed(self, ids: pa.ListArray, offsets: np.ndarray) -> pa.Array:
        data = ids.flatten().to_numpy().astype(self._pair.id_type).view(np.uint8)
        token_offsets = ids.offsets.to_numpy()[offsets].astype(np.int64)
        return from_byte_buffer(
            data, token_offsets * self._pair.id_type.itemsize, pa.binary()
        )


def _check_round_trip(
    ids: pa.ListArray, token_bytes: pa.Array, phrases: pa.Array
) -> pa.Array:
    """Return a mask of the phrases whose tokens decode back to the original bytes."""
    decoded = make_list_array(ids.offsets.to_numpy(), token_bytes.take(ids.flatten()))
    return pc.equal(pc.binary_join(decoded, b""), phrases.cast(pa.binary()))


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> pa.Array:
    """Decode each token of a byte-level vocabulary to its raw bytes.

    Printable non-space bytes map to themselves, and the rest to code points starting at U+0100.
    """
    code_points = count(0x100)
    char_to_byte = {
        chr(
            byte
            if chr(byte).isprintable() and byte != _SPACE_BYTE
            else next(code_points)
        ): bytes([byte])
        for byte in range(256)
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    decoded = [
        b"".join(char_to_byte.get(char) or char.encode() for char in token)
        for token in tokens
    ]
    return pa.array(decoded, pa.binary())


def _piece_to_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    if model.is_byte(token_id):
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
