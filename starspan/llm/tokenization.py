"""Encode texts within a Spark task using the ``tokenizers`` or SentencePiece library."""

import os
import unicodedata
from abc import ABC, abstractmethod
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
from pyarrow.compute import equal
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starspan.llm.arrays import (
    from_binary_array,
    sizes_to_offsets,
    slices_by_size,
    concat_ranges,
    segment_sums,
    to_binary_array,
)

# Cache size limit in entries, about 200 MB.
_MOST_REMEMBERED = 1_350_000
_PIECES_PER_CALL = 128
_BYTES_PER_BATCH = 1 << 17

# Bit flags for the character classes before which a text may be split.
_BLANK, _PUNCTUATION = 1, 2
_BYTE_CLASS_TABLE = bytes(
    _BLANK * (chr(byte) in " \n") | _PUNCTUATION * (chr(byte) in ",.;:!?")
    for byte in range(256)
)
# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
# ``normalizer_spec {add_dummy_prefix: false}``; overrides that setting when appended to a model.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# The concatenated token ids of a batch of texts, and the token count per text.
Encoded = tuple[np.ndarray, np.ndarray]


class Vocabulary(ABC):
    """A tokenizer with its decoded token bytes and guaranteed token boundaries.

    Attributes:
        spellings: The decoded bytes of each token id; None if tokens do not reconstruct the text.
        cuts_after: Maps the two bytes before a position to the character classes that always start
            a token there, regardless of context. None if no such boundaries are known.
    """

    spellings: pa.Array | None = None
    cuts_after: np.ndarray | None = None

    def encode(self, data: np.ndarray, sizes: np.ndarray) -> Encoded:
        """Encode whole texts, given their concatenated bytes and byte lengths."""
        texts = to_binary_array(data, sizes).cast(pa.string())
        ids, counts = [np.zeros(0, np.uint32)], []
        for row_slice in slices_by_size(sizes, _BYTES_PER_BATCH):
            batch_ids = self._encode_each(texts[row_slice].to_pylist())
            counts += map(len, batch_ids)
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
        return np.concatenate(ids), np.array(counts, np.int64)

    def spells(self, encoded: Encoded, texts: pa.Array) -> np.ndarray:
        """Return whether each text's tokens decode to exactly its original bytes."""
        ids, counts = encoded
        data, sizes = from_binary_array(self.spellings.take(ids))
        return np.asarray(
            equal(to_binary_array(data, segment_sums(sizes, counts)), texts)
        )

    @abstractmethod
    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text."""


class JsonVocabulary(Vocabulary):
    """A ``tokenizers`` JSON definition, used without special tokens, truncation or padding.

    In a plain byte-level tokenizer, no token spans a word and the space or punctuation after it.
    For any other tokenizer, decoded token bytes and safe split points are unknown.

    Args:
        specials_are_text: Whether to encode special token strings in the input as ordinary text.
    """

    def __init__(self, definition: str, specials_are_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_are_text
        if _is_plain_byte_level(self._tokenizer):
            self.spellings = _decode_byte_level_vocab(self._tokenizer)
            self.cuts_after = _build_word_boundary_table()

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encoded]


class PieceVocabulary(Vocabulary):
    """A SentencePiece model with its dummy prefix (the added leading space) disabled.

    A token can only span two bytes that are adjacent in some vocabulary piece. This determines the
    safe split points, unless the model normalizes whitespace.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model + _NO_DUMMY_PREFIX)
        self.spellings = pa.array(
            map(self._spell, range(len(self._model))), pa.binary()
        )
        if self._model.normalize("  ") == 2 * _SPACE_MARK:
            data, sizes = from_binary_array(self.spellings)
            interior = concat_ranges(sizes_to_offsets(sizes)[:-1] + 1, sizes - 1)
            boundary_table = np.full(256, _BLANK | _PUNCTUATION, np.uint8)
            np.bitwise_and.at(
                boundary_table, data[interior - 1], ~_classify_bytes(data[interior])
            )
            # Literal whitespace markers in the input are treated as spaces.
            boundary_table[_SPACE_MARK.encode()[-1]] &= boundary_table[ord(" ")]
            self.cuts_after = np.tile(boundary_table, 256)

    def _spell(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class TextEncoder:
    """A caching encoder that returns the same ids as whole-text encoding, several times faster.

    Texts are split where every vocabulary guarantees a token boundary. Each distinct piece is
    encoded once and stored in a bounded cache.
    """

    def __init__(self, *vocabularies: Vocabulary):
        self.vocabularies = vocabularies
        boundary_tables = [vocabulary.cuts_after for vocabulary in vocabularies]
        can_split = all(table is not None for table in boundary_tables)
        self._cuts_after = np.bitwise_and.reduce(boundary_tables) if can_split else None
        self._forget()

    def encode(self, texts: pa.Array) -> list[Encoded]:
        """Encode the texts with each vocabulary."""
        data, sizes = from_binary_array(texts)
        if self._cuts_after is None:
            return [vocabulary.encode(data, sizes) for vocabulary in self.vocabularies]

        is_split_point = self.safe_cuts(data)
        is_split_point[sizes_to_offsets(sizes)] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = to_binary_array(data, np.diff(split_points)).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        pieces_per_text = np.diff(
            np.searchsorted(split_points, sizes_to_offsets(sizes))
        )
        encoded = []
        for ids, offsets in self._known:
            starts = offsets[cache_indices]
            counts = (offsets[cache_indices + 1] - starts)[piece_indices]
            positions = concat_ranges(starts[piece_indices], counts)
            encoded.append((ids[positions], segment_sums(counts, pieces_per_text)))
        return encoded

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return, for each offset including the end, whether both sides encode independently."""
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._cuts_after is not None:
            byte_classes = _classify_bytes(data)
            candidates = np.flatnonzero(byte_classes[1:] > 0) + 1
            prev_bytes = (
                data[candidates - 2].astype(np.uint16) << 8 | data[candidates - 1]
            )
            is_split_point[candidates] = (
                byte_classes[candidates] & self._cuts_after[prev_bytes]
            )
        return is_split_point

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._known = [
            (np.zeros(0, np.uint32), np.zeros(1, np.int64)) for _ in self.vocabularies
        ]

    def _remember(self, distinct: pa.Array) -> np.ndarray:
        """Encode and cache any new pieces, and return the cache index of every piece."""
        if len(self._numbers) > _MOST_REMEMBERED:
            self._forget()
        pieces = distinct.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._numbers.get, pieces, repeat(-1)), np.int64, len(pieces)
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._numbers) + np.arange(is_new.sum())
        self._numbers.update(zip(pieces[is_new], count(len(self._numbers))))

        data, sizes = from_binary_array(distinct.filter(is_new))
        piece_offsets = sizes_to_offsets(sizes)
        must_split = ~self.safe_cuts(data)[piece_offsets]
        must_split[::_PIECES_PER_CALL] = True
        for i, vocabulary in enumerate(self.vocabularies):
            ids, offsets = self._known[i]
            new_ids, ends = _encode_pieces(vocabulary, data, piece_offsets, must_split)
            self._known[i] = np.append(ids, new_ids), np.append(
                offsets, len(ids) + ends
            )
        return cache_indices


def _encode_pieces(
    vocabulary: Vocabulary,
    data: np.ndarray,
    piece_offsets: np.ndarray,
    must_split: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the pieces delimited by ``piece_offsets``; return the ids and each piece's end index.

    Pieces between ``must_split`` boundaries are encoded as one text, and token lengths are used to
    recover where each piece ends. If that text does not round-trip, its pieces are re-encoded
    individually.
    """
    bounds = np.flatnonzero(must_split)
    sizes = np.diff(piece_offsets[bounds])
    piece_counts = np.diff(bounds)
    ids, counts = encoded = vocabulary.encode(data, sizes)
    needs_fallback = ~vocabulary.spells(encoded, to_binary_array(data, sizes)) & (
        piece_counts > 1
    )
    if needs_fallback.any():
        fallback_splits = np.append(needs_fallback.repeat(piece_counts), True)
        return _encode_pieces(
            vocabulary, data, piece_offsets, must_split | fallback_splits
        )

    id_offsets = sizes_to_offsets(counts)
    token_ends = sizes_to_offsets(from_binary_array(vocabulary.spellings)[1][ids])
    offset_deltas = token_ends[id_offsets[:-1]] - piece_offsets[bounds[:-1]]
    ends = np.searchsorted(
        token_ends, piece_offsets[1:] + offset_deltas.repeat(piece_counts)
    )
    ends[bounds[1:] - 1] = id_offsets[1:]
    return ids, ends


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)


def _build_word_boundary_table() -> np.ndarray:
    """Build `Vocabulary.cuts_after` for the byte-level pre-tokenizer regex.

    A space or newline starts a token unless it follows whitespace. Punctuation starts a token after
    a letter or digit.
    """
    boundary_table = np.full((256, 256), _BLANK, np.uint8)
    for char in map(chr, range(0x3001)):
        *leading_bytes, last_byte = char.encode()
        table_index = (leading_bytes[-1] if leading_bytes else slice(None), last_byte)
        # The tokenizer may use a different Unicode version, so Unicode 3.2 and the current version
        # must agree.
        category = unicodedata.ucd_3_2_0.category(char)
        if char.isspace() or category[0] == "Z" or category == "Cf":
            boundary_table[table_index] = 0
        elif len(leading_bytes) < 2 and char.isalnum() and category[0] in "LN":
            boundary_table[table_index] |= _PUNCTUATION
    return boundary_table.ravel()


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    unsupported_options = ("continuing_subword_prefix", "end_of_word_suffix", "dropout")
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(getattr(model, name, True) for name in unsupported_options)
        and all(char in vocabulary for char in ByteLevel.alphabet())
        and all(token.content.isascii() for token in added_tokens)
        and not any(
            _BYTE_CLASS_TABLE[ord(char)]
            for token in added_tokens
            for char in token.content
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token, indexed by id.

    Printable bytes represent themselves; the rest are mapped to code points starting at U+0100.
    """
    alphabet = set(ByteLevel.alphabet())
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    decoded = (
        id_to_token.get(token_id, "").translate(byte_decoder)
        for token_id in range(max(id_to_token) + 1)
    )
    return pa.array((token.encode("latin-1") for token in decoded), pa.binary())
