"""Encode text to BPE token ids and decode it back, matching the `tokenizers` library.

Each task splits its texts on whitespace and processes only the distinct chunks. `bpe_words` splits the
chunks into words, `bpe_trie` encodes the words, and Arrow reassembles the ids in text order. Encoding
itself requires no shuffle.
"""

from __future__ import annotations

import gc
import json
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    texts_to_buffer,
)
from tillhouse.llm.bpe_trie import MergeRules, TrieEncoder
from tillhouse.llm.bpe_words import BYTE_TO_SYMBOL, WordPreTokenizer
from tillhouse.llm.execution import Columns, with_arrow_columns, spread

_BATCH_BYTES = 4 << 20
_CHUNK_CACHE_SIZE = 400_000

_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in BYTE_TO_SYMBOL.items()}

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# A supported tokenizer must produce the same words for this text with and without chunking.
_PROBE_TEXT = "One two,  three.\n\nFour's 56 \n ?! seven\u00a0 é "


class BpeCodec:
    """A byte-level BPE tokenizer, read from a local `tokenizer.json` file and sent along with tasks."""

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        _check_supported(config)
        model = config["model"]
        pre_tokenizer = WordPreTokenizer(tokenizer_json)
        self._words = pre_tokenizer.words
        self._special = pre_tokenizer.special_ids

        probe_chunks = _split_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
        if [
            word for chunk in probe_chunks for word in self._words(chunk.decode())
        ] != self._words(_PROBE_TEXT):
            raise ValueError("the tokenizer's words must end at white space")

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._encoder = TrieEncoder(
            MergeRules(model["vocab"], merges, model["end_of_word_suffix"] or "")
        )
        self._chunk_ids: dict[bytes, bytes] = {}
        self._word_ids: dict[str, bytes] = {}

        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        id_to_bytes = {
            token_id: to_bytes(text)
            for text, token_id in (model["vocab"] | self._special).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 2)], pa.binary()
        )
        self._separator = b"" if config["decoder"] else b" "

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text."""
        chunks, offsets = _split_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        if len(self._chunk_ids) > _CHUNK_CACHE_SIZE:
            self._chunk_ids.clear()
            self._word_ids.clear()
        with _gc_disabled():
            self._learn(
                [chunk for chunk in distinct_chunks if chunk not in self._chunk_ids]
            )

        packed_ids = pa.array(
            [self._chunk_ids[chunk] for chunk in distinct_chunks], pa.large_binary()
        )
        _, byte_offsets, data = packed_ids.take(dict_encoded.indices).buffers()
        return to_list_array(
            np.frombuffer(data, np.int32),
            np.frombuffer(byte_offsets, np.int64)[offsets] // 4,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if token_bytes.null_count:
            offsets = counts_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            token_bytes = token_bytes.drop_null()
        return pc.binary_join(to_list_array(token_bytes, offsets), self._separator)

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode new chunks and cache their token ids as packed 32-bit integers."""
        word_cache = self._word_ids
        word_cache.update(
            {
                token_id: array("i", [token_id]).tobytes()
                for token_id in self._special.values()
            }
        )
        chunk_words = [self._words(chunk.decode()) for chunk in chunks]
        new_words = {
            word for words in chunk_words for word in words if word not in word_cache
        }
        word_cache.update(
            (word, array("i", ids).tobytes())
            for word, ids in self._encoder.encode(new_words)
        )
        for chunk, words in zip(chunks, chunk_words, strict=True):
            self._chunk_ids[chunk] = b"".join([word_cache[word] for word in words])


def encode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add `token_ids` for `text`, without extra tokens, truncation or padding. Null text yields no tokens."""
    return with_arrow_columns(
        spread(docs),
        [F.make_valid_utf8("text")],
        "token_ids array<int>",
        lambda texts: [codec.encode(texts)],
        _BATCH_BYTES,
    )


def decode(df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add a `decoded` column with the text of `token_ids`, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    return _decode_utf8(
        with_arrow_columns(
            df, ["token_ids"], "decoded binary", lambda ids: [codec.decode(ids)]
        )
    )


def encode_and_decode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Run `encode` and `decode` in one pass to show each text as a model will see it."""

    def round_trip(texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    schema = "token_ids array<int>, decoded binary"
    return _decode_utf8(
        with_arrow_columns(
            spread(docs), [F.make_valid_utf8("text")], schema, round_trip, _BATCH_BYTES
        )
    )


def _decode_utf8(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or newline that follows a character known not to be whitespace."""
    data, text_offsets = texts_to_buffer(texts)
    values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = ((values[1:] == ord(" ")) | (values[1:] == ord("\n"))) & (
        values[:-1] > ord(" ")
    )
    after_multibyte = 2 + np.flatnonzero(is_boundary[2:] & (values[1:] >= 0x80))
    is_boundary[after_multibyte] = ~np.isin(
        values[after_multibyte - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause garbage collection to avoid repeated scans while allocating millions of short-lived containers."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


def _token_to_bytes(token: str) -> bytes:
    if _SYMBOL_TO_BYTE.keys() >= set(token):
        return bytes(map(_SYMBOL_TO_BYTE.get, token))
    return token.encode()


def _check_supported(config: dict) -> None:
    model = config["model"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    is_byte_level = '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
    has_supported_decoder = (
        config["decoder"] is None or config["decoder"]["type"] == "ByteLevel"
    )
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or not has_supported_decoder
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    if not _SYMBOL_TO_BYTE.keys() <= model["vocab"].keys():
        raise ValueError("the vocabulary must have a token for every byte")
