"""Cache tokenisation per distinct word, since a few million words make up most of a corpus."""

import os
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from patronmart.llm.arrays import to_binary_array, to_bytes_and_offsets, rebatch_by_size

# Token ids are packed into binary values as little-endian uint32.
TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_BYTES_PER_BATCH = 1 << 18

Tool = TypeVar("Tool")


def resolve_vocabulary_path(name: str) -> str:
    """Resolve `name` against `$TOKENIZER_DIR`, leaving absolute paths unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter for tasks that lazily calls `factory` once per Python worker.

    `factory` is broadcast with its captured state, which must be fixed in size (e.g. a vocabulary).
    """
    cache = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Tool:
        if "tool" not in cache.value:
            cache.value["tool"] = cloudpickle.loads(cache.value["build"])()
        return cache.value["tool"]

    return get_or_create


class WordEncoder:
    """Encodes texts word by word, caching results until the cache reaches `max_cache_bytes`.

    `find_boundaries` returns the UTF-8 byte offsets that no token can span, and `encode_words` the
    token ids of the words split at those offsets. Words missing from the cache are re-encoded.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
        max_cache_bytes: int = 48 << 20,
    ):
        self.find_cuts = find_boundaries
        self.encode_words = encode_words
        self.memory = max_cache_bytes
        self.words = self.ids = pa.chunked_array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text."""
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[self.find_cuts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return words
        positions = pc.index_in(self.words, value_set=words)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self.ids.filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        batches = rebatch_by_size(
            [pa.record_batch({"word": words.take(miss_indices)})],
            "word",
            _WORD_BYTES_PER_BATCH,
        )
        new_ids = [self.encode_words(batch["word"]) for batch in batches]
        if new_ids and self.words.nbytes + self.ids.nbytes < self.memory:
            self.words = pa.chunked_array(
                [*self.words.chunks, words.take(miss_indices)]
            )
            self.ids = pa.chunked_array([*self.ids.chunks, pa.concat_arrays(new_ids)])
        order = np.argsort(np.concatenate((hit_indices, miss_indices)))
        return pa.concat_arrays([*cached_ids.chunks, *new_ids]).take(order)
