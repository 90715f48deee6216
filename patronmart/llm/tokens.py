"""Tokenise documents into chunks of token ids with a byte-level BPE from `tokenizers`."""

import functools
import itertools
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronmart.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    sizes_to_offsets,
    rebatch_by_size,
    concat_ranges,
)
from patronmart.llm.documents import text_or_empty
from patronmart.llm.words import (
    TOKEN_ID_DTYPE,
    WordEncoder,
    cache_per_worker,
    resolve_vocabulary_path,
)

# Bytes that can start UTF-8 whitespace: ASCII up to the space, plus multi-byte lead bytes.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_TEXT_BYTES_PER_BATCH = 8 << 20
_WORDS_PER_CALL = 256


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str = "byte_bpe_50k.json",
    capacity: int = 1024,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenise each document, append `eos_id` and split into chunks of at most `capacity` ids.

    Only documents over `capacity` are split, and only their first chunk may be short. Each row has
    `doc_id`, the chunk index `piece`, its token offset `start`, its `length`, and its `ids` packed
    as little-endian uint32. A null or empty text yields one chunk containing only `eos_id`.
    """
    definition = Path(resolve_vocabulary_path(tokenizer_file)).read_text("utf-8")
    _validate_byte_level_tokenizer(json.loads(definition))
    get_encoder = cache_per_worker(
        docs.sparkSession, functools.partial(_build_encoder, definition)
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            ends = (
                doc_lengths[row_indices]
                - (chunk_counts[row_indices] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            packed_ids = to_binary_array(
                ids, sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _validate_byte_level_tokenizer(definition: dict) -> None:
    """Check that the tokenizer preserves bytes and splits before spaces, as per-word encoding needs."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    has_extra_steps = any(
        definition.get(step) for step in ("normalizer", "truncation", "padding")
    )
    added_tokens = definition["added_tokens"]
    spans_whitespace = any(
        t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added_tokens
    )
    if (
        has_extra_steps
        or spans_whitespace
        or not required.items() <= pre_tokenizer.items()
    ):
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE without a normaliser"
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces followed by non-whitespace, where a token always starts."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[~_MAY_START_WHITESPACE[data[spaces + 1]]]


def _build_encoder(definition: str) -> WordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    token_sizes = np.array(
        [len(tokenizer.id_to_token(n)) for n in range(tokenizer.get_vocab_size())]
    )
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_sizes[token_id] = len(token.content.encode())

    def encode_batch(words: list[str]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return tokenizer.encode_batch_fast([words], **options)[0].ids

    def encode_words(words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            texts[n : n + _WORDS_PER_CALL]
            for n in range(0, len(texts), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(map(encode_batch, batches)), TOKEN_ID_DTYPE
        )
        id_offsets = np.searchsorted(
            sizes_to_offsets(token_sizes[ids]), to_bytes_and_offsets(words)[1]
        )
        return to_binary_array(ids, id_offsets * TOKEN_ID_DTYPE.itemsize)

    return WordEncoder(_find_word_boundaries, encode_words)
