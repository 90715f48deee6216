"""SentencePiece encoding and decoding for BPE models with byte fallback and no normalisation.

Each task concatenates the uncached words in its batch, builds a suffix array over them, and
binary-searches it for every vocabulary piece. The occurrences form the edges of a lattice, which
are sorted by position and relaxed. The resulting ids match those of the `sentencepiece` library,
which is used only to load and validate the model file.
"""

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from patronmart.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    sizes_to_offsets,
    rebatch_by_size,
)
from patronmart.llm.documents import text_or_empty
from patronmart.llm.piece_lattice import SPACE_MARK, PieceLattice
from patronmart.llm.words import WordEncoder, cache_per_worker, resolve_vocabulary_path

DEFAULT_MODEL = "piece_bpe_32k.model"
_TEXT_BYTES_PER_BATCH = 3 << 20
_IDS_PER_BATCH = 1 << 20
# Encodes differently with a normaliser, a unigram model or a model without byte fallback.
_PROBE_TEXT = "  Unsurprisingly,  tokenisers ｄｉｆｆｅｒ:\tnaïveté 2024 𝔘\n"


def encode(
    docs: DataFrame, model_file: str = DEFAULT_MODEL, verify: bool = False
) -> DataFrame:
    """Tokenise each document and return `doc_id` and `ids`. Null or empty text yields no ids.

    If `verify` is set, add a `round_trip` column indicating whether the ids decode back to the
    text. They do unless the text contains U+2581, which SentencePiece treats as a space.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, _load(resolve_vocabulary_path(model_file))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": get_codec().encode(batch["text"]),
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    get_codec().decode(columns["ids"]), batch["text"]
                )
            yield pa.record_batch(columns)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = "doc_id long, ids array<int>" + (", round_trip boolean" if verify else "")
    return texts.mapInArrow(encode_batches, schema)


def decode(df: DataFrame, model_file: str = DEFAULT_MODEL) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`. Null or empty lists yield empty text.

    Control ids are skipped, null and out-of-vocabulary ids decode as the unknown token, and each
    invalid UTF-8 byte becomes U+FFFD.
    """
    get_codec = cache_per_worker(
        df.sparkSession, _load(resolve_vocabulary_path(model_file))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "ids", _IDS_PER_BATCH):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    id_lists = df.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return id_lists.mapInArrow(decode_batches, "doc_id long, text string")


class _Codec:
    def __init__(self, lattice: PieceLattice, piece_bytes: list[bytes]):
        self.lattice = lattice
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.words = WordEncoder(_find_space_run_starts, lattice.encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        # Add a dummy prefix space to non-empty texts so the first word is encoded like any other.
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        ids, offsets = self.words.encode(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.view(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < self.lattice.size), ids, self.lattice.unknown
        )
        data, token_offsets = to_bytes_and_offsets(self.spellings.take(ids))
        text_offsets = token_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        # Strip the leading space unless it comes from a byte token or the unknown token.
        first_ids = np.append(ids, -1)[
            np.searchsorted(token_offsets, text_offsets[:-1], side="right") - 1
        ]
        literal_space_ids = [self.lattice.byte_ids[ord(" ")], self.lattice.unknown]
        prefixes = np.where(np.isin(first_ids, literal_space_ids), b"", b" ").tolist()
        raw_texts = to_binary_array(data, text_offsets).to_pylist()
        return pa.array(
            map(_decode_utf8, map(bytes.removeprefix, raw_texts, prefixes)), pa.string()
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]", "\ufffd", content.decode(errors="surrogateescape")
        )


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of runs of spaces.

    These are safe split points because no piece contains a space after a non-space character.
    """
    is_space = data == ord(" ")
    return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1


@functools.cache
def _load(path: str) -> functools.partial:
    """Load a model file, validate that the model is supported, and return a codec factory."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(n).replace(SPACE_MARK, " ")
        for n in range(model.get_piece_size())
    ]

    def id_to_bytes(piece_id: int) -> bytes:
        if model.is_byte(piece_id):
            return bytes.fromhex(pieces[piece_id][3:5])
        is_special = model.is_control(piece_id) or model.is_unknown(piece_id)
        return (model.decode([piece_id]) if is_special else pieces[piece_id]).encode()

    build_codec = functools.partial(
        _Codec, PieceLattice(model), list(map(id_to_bytes, range(len(pieces))))
    )
    matches_reference = build_codec().encode(pa.array([_PROBE_TEXT])).to_pylist() == [
        model.encode(_PROBE_TEXT)
    ]
    if not matches_reference or any(" " in piece.lstrip(" ") for piece in pieces):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and without normalisation"
        )
    return build_codec
