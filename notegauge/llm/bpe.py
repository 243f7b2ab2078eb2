"""Byte-pair encoding and decoding of full texts, matching the ``tokenizers`` library.

Both are map-side operations. Each partition is processed in blocks of bounded size, and each
distinct pre-token in a block is encoded once, using the pair occurrence index in ``pair_index``.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from notegauge.llm.columns import to_valid_utf8, with_struct_fields
from notegauge.llm.pair_index import MergeTable, PairIndex
from notegauge.llm.pretokens import BYTE_ALPHABET, broadcast_tokenizer, splitter_of
from notegauge.llm.workers import (
    get_bytes_and_offsets,
    map_texts,
    offsets_from_sizes,
    text_slices,
)

ID_BYTES = 4

# Bytes of text per pair index. Larger blocks re-encode common words less often but use more memory.
INDEX_BLOCK_BYTES = 8 << 20


class Encoder:
    """BPE encoder that holds a tokenizer file's vocabulary and merges as arrays of token ids."""

    def __init__(self, description: str) -> None:
        model = json.loads(description)["model"]
        if model["continuing_subword_prefix"] or model.get("ignore_merges"):
            raise ValueError("subword prefixes and ignore_merges are not supported")
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._splitter = splitter_of(description)
        self._inner_bytes = np.array([vocab[byte] for byte in BYTE_ALPHABET], np.int32)
        self._final_bytes = np.array(
            [vocab[byte + word_suffix] for byte in BYTE_ALPHABET], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._table = MergeTable(np.array(merges, np.int32).reshape(-1, 3))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(words)
        symbols = self._inner_bytes[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_bytes[data[last_positions]]
        ids, id_offsets = PairIndex(self._table, symbols, offsets).merge_all()
        encoded = pa.ListArray.from_arrays(id_offsets, ids)

        special_ids = self._splitter.special_ids
        special_indices = pc.index_in(words, pa.array(list(special_ids), pa.string()))
        special_encodings = pa.array(
            [[token_id] for token_id in special_ids.values()], encoded.type
        )
        return pc.coalesce(special_encodings.take(special_indices), encoded)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        chunks = [
            self._splitter.split_all(texts[row_slice])
            for row_slice in text_slices(texts)
        ]
        pre_tokens = pa.concat_arrays(chunks)
        words = pre_tokens.values.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )


class Decoder:
    """BPE decoder that maps token ids to bytes and joins them as the tokenizer file specifies."""

    def __init__(self, description: str) -> None:
        config = json.loads(description)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (config["model"]["vocab"] | added_tokens).items()
        }
        if config["decoder"] is None:
            self._separator, char_to_byte = b" ", {}
        elif config["decoder"]["type"] == "ByteLevel":
            self._separator, char_to_byte = b"", {
                c: byte for byte, c in enumerate(BYTE_ALPHABET)
            }
        else:
            raise ValueError(f"this decoder is not supported: {config['decoder']}")

        def token_to_bytes(token: str) -> bytes:
            is_in_alphabet = set(token) <= char_to_byte.keys()
            return (
                bytes(map(char_to_byte.get, token))
                if is_in_alphabet
                else token.encode()
            )

        pieces = {
            token_id: token_to_bytes(token) for token_id, token in id_to_token.items()
        }
        # The last entry is a null sentinel for all out-of-vocabulary ids.
        self._pieces = pa.array(
            list(map(pieces.get, range(max(pieces) + 2))), pa.binary()
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the text for each sequence of ids delimited by ``offsets``."""
        pieces = self._pieces.take(
            ids.astype(np.uint64).clip(max=len(self._pieces) - 1)
        )
        if pieces.null_count:
            pieces, offsets = (
                pieces.drop_null(),
                offsets_from_sizes(np.asarray(pieces.is_valid()))[offsets],
            )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@lru_cache(maxsize=1)
def _get_encoder(description: str) -> Encoder:
    return Encoder(description)


@lru_cache(maxsize=1)
def _get_decoder(description: str) -> Decoder:
    return Decoder(description)


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    buffers = [ids.offsets.to_numpy() * ID_BYTES, ids.values.to_numpy().astype("<u4")]
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )


def _unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(ids.type):
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        return ids.flatten().fill_null(-1).to_numpy(), offsets_from_sizes(sizes)
    data, offsets = get_bytes_and_offsets(ids)
    if (offsets % ID_BYTES).any():
        raise ValueError(f"packed ids must have {ID_BYTES} bytes each")
    return data.view("<u4"), offsets // ID_BYTES


def packed_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(token_ids) / ID_BYTES).cast("long")


def encode(docs: DataFrame, tokenizer_file: str, packed: bool = False) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without adding special tokens or truncating.

    The ids are an array or, if ``packed``, the little-endian uint32 binary format that training
    jobs read. Special tokens that appear literally in the text map to their ids. Null or empty text
    yields no ids. Rows are encoded independently, including duplicates, and empty input returns an
    empty result. An existing ``token_ids`` column is overwritten.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(tokenizer.value).encode(texts)
        return _pack_ids(ids) if packed else ids

    result_type = "binary" if packed else "array<int>"
    ids = map_texts(
        docs.sparkSession,
        encode_batch,
        to_valid_utf8("text"),
        result_type,
        INDEX_BLOCK_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode packed or array ``token_ids`` into a ``decoded`` column, keeping special tokens.

    Null or empty ids decode to ''. As in ``tokenizers``, out-of-vocabulary ids are skipped, invalid
    UTF-8 becomes U+FFFD, and tokens are joined with spaces if the file defines no decoder.
    """
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_file)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _get_decoder(tokenizer.value).decode(*_unpack_ids(ids))

    texts = map_texts(df.sparkSession, decode_batch, col("token_ids"), "string")
    return df.withColumn("decoded", texts)


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run a packed ``encode`` and then ``decode``, in one Python worker per task instead of two."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        encoder = _get_encoder(tokenizer.value)
        decoder = _get_decoder(tokenizer.value)
        ids = _pack_ids(encoder.encode(texts))
        chunks = [
            decoder.decode(*_unpack_ids(ids[row_slice]))
            for row_slice in text_slices(ids)
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.concat_arrays(chunks)], ["token_ids", "decoded"]
        )

    result_type = "token_ids binary, decoded string"
    text = to_valid_utf8("text")
    return with_struct_fields(
        docs,
        map_texts(
            docs.sparkSession, round_trip_batch, text, result_type, INDEX_BLOCK_BYTES
        ),
    )
