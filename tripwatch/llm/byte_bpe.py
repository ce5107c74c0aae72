"""Byte-level BPE using sentencepiece, with a model serialised directly from vocabulary ranks.

sentencepiece merges characters in descending score order. Mapping each byte to a unique character
and scoring each piece by its negative rank reproduces the vocabulary's merges without training.
"""

from __future__ import annotations

import codecs
import struct
from array import array
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripwatch.llm.documents import annotate_batches, to_utf8_bytes

# Pre-tokenisation regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_BYTES = 64 << 20

# Byte b maps to code point U+0100 + b, a range with no special meaning in sentencepiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

_Kernel = Callable[[pa.Array], list[pa.Array]]


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a sentencepiece ``ModelProto`` in which each token's id is its rank."""
    if sorted(ranks.values()) != list(range(len(ranks))) or b"" in ranks:
        raise ValueError(
            "ranks must count up from 0 without gaps, and no token may be empty"
        )
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    # Field numbers and enum values come from sentencepiece_model.proto.
    pieces = [
        _encode_protobuf_field(1, _bytes_to_chars(token).encode())
        + _encode_protobuf_field(2, -float(ranks[token]))
        for token in sorted(ranks, key=ranks.get)
    ]
    unk_piece = _encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(3, 2)
    trainer_spec = _encode_protobuf_field(3, 2)
    no_dummy_prefix = _encode_protobuf_field(3, 0)
    keep_spaces = _encode_protobuf_field(4, 0)
    no_escaping = _encode_protobuf_field(5, 0)
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + no_dummy_prefix
        + keep_spaces
        + no_escaping
    )
    vocabulary = b"".join(
        _encode_protobuf_field(1, piece) for piece in (*pieces, unk_piece)
    )
    return (
        vocabulary
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normalizer_spec)
    )


def encode_documents(
    docs_df: DataFrame,
    model: bytes,
    pattern: str = SPLIT_PATTERN,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Add a ``token_ids`` column, encoding each match of ``pattern`` independently.

    There are no special tokens. Null or empty text produces an empty array, and invalid UTF-8 is
    replaced with U+FFFD. Each task caches encoded pre-tokens, up to about ``cache_bytes``.
    """
    make_encoder = partial(_make_encoder, model, pattern, cache_bytes)
    return annotate_batches(
        docs_df, to_utf8_bytes(), "token_ids array<int>", make_encoder
    )


def decode_documents(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a token sequence may end mid-character. An empty array decodes to
    empty bytes. A null array, a null id or an out-of-vocabulary id produces null.
    """
    ids = F.col("token_ids").cast("array<int>")
    return annotate_batches(
        encoded_df, ids, "decoded binary", partial(_make_decoder, model)
    )


def round_trip_documents(
    docs_df: DataFrame, model: bytes, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in the same worker to avoid transferring token ids to a second one."""

    def make_kernel() -> _Kernel:
        encode = _make_encoder(model, pattern, CACHE_BYTES)
        decode = _make_decoder(model)

        def round_trip(texts: pa.Array) -> list[pa.Array]:
            [ids] = encode(texts)
            return [ids, *decode(ids)]

        return round_trip

    return annotate_batches(
        docs_df, to_utf8_bytes(), "token_ids array<int>, decoded binary", make_kernel
    )


def _make_encoder(model: bytes, pattern: str, cache_bytes: int) -> _Kernel:
    pre_tokenise = regex.compile(pattern).findall
    cache = _PreTokenCache(model, cache_bytes)

    def encode(text: bytes) -> np.ndarray:
        pre_tokens = pre_tokenise(text.decode(errors="replace"), concurrent=False)
        return np.frombuffer(b"".join(map(cache.__getitem__, pre_tokens)), np.int32)

    return lambda texts: [
        pa.array(list(map(encode, texts.to_pylist())), pa.list_(pa.int32()))
    ]


def _make_decoder(model: bytes) -> _Kernel:
    processor = SentencePieceProcessor(model_proto=model)
    vocab_size = processor.unk_id()
    pieces = processor.id_to_piece(list(range(vocab_size)))
    vocabulary = pa.array(
        [
            *(
                piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                for piece in pieces
            ),
            None,
        ]
    )

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.values.fill_null(vocab_size).to_numpy()
        tokens = vocabulary.take(
            np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size)
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens), b""
        )
        return [pc.if_else(id_lists.is_valid(), decoded, None)]

    return decode


class _PreTokenCache(dict):
    """Cache that maps a pre-token to its packed int32 token ids, encoding it on a cache miss."""

    _ENTRY_BYTES = 160

    def __init__(self, model: bytes, max_bytes: int) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.unk_id()
        self._max_bytes, self._held = max_bytes, 0

    def __missing__(self, pre_token: str) -> bytes:
        if self._held > self._max_bytes:
            self.clear()
            self._held = 0
        chars = _bytes_to_chars(pre_token.encode())
        # A pre-token in the vocabulary maps to one id, even if no merge sequence produces it.
        piece_id = self._processor.piece_to_id(chars)
        ids = self._processor.encode(chars) if piece_id == self._unknown else [piece_id]
        packed_ids = self[pre_token] = array("i", ids).tobytes()
        self._held += self._ENTRY_BYTES + len(chars) + len(packed_ids)
        return packed_ids


def _bytes_to_chars(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
