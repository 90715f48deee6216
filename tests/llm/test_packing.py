"""Test token chunking against the reference tokenizer, and packing against sequential best fit."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from patronmart.llm import packing
from patronmart.llm.packing import pack_best_fit, pack_documents, build_packed_sequences
from patronmart.llm.reports import packing_report
from patronmart.llm.tokens import token_pieces
from patronmart.llm.words import TOKEN_ID_DTYPE, WordEncoder, resolve_vocabulary_path
from tests.llm.corpora import edge_case_rows, normalize_rows


@pytest.fixture(scope="module")
def cut():
    """Return a function that yields the expected (doc_id, piece, start, length, ids) chunks."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))

    def generate_chunks(rows, capacity: int = 1024):
        for doc_id, text in rows:
            ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
                TOKEN_ID_DTYPE,
            )
            ends = list(range(len(ids), 0, -capacity))[::-1]
            for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
                yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()

    return generate_chunks


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(rows, capacity: int) -> None:
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity
    assert (
        len(seq_lengths)
        <= 1.01 * sequential_best_fit([row.length for row in rows], capacity) + 1
    )


def test_report_packs_every_chunk(spark, sample, sample_texts, cut):
    rows = packing_report(spark, sample).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in cut(sample_texts.items())
    ]
    assert normalize_rows(row[:5] for row in rows) == normalize_rows(expected)
    assert_well_packed(rows, 1024)


def test_pretokenization_preserves_token_ids(corpus, cut):
    rng = random.Random(0)
    parts = [
        *"   \n\t\r\x1c\x85\xa0\u1680\u2003\u3000aé1.'漢😀",
        "'s",
        "ll",
        "<|endoftext|>",
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(("".join(rng.choices(parts, k=30)) for _ in range(1500)), 100),
    ]
    assert normalize_rows(
        token_pieces(corpus(rows), capacity=16).collect()
    ) == normalize_rows(cut(rows, 16))


def test_rejects_tokenizer_with_normalizer(nothing):
    with pytest.raises(ValueError, match="byte-level"):
        token_pieces(nothing, "word_bpe_49k.json")


@pytest.mark.parametrize(("memory", "encoded"), [(0, 4), (1000, 3)])
def test_word_cache_avoids_reencoding_and_preserves_output(memory, encoded):
    seen = []

    def encode_bytes(words: pa.Array) -> pa.Array:
        seen.extend(words)
        ids = [
            np.array(list(word), TOKEN_ID_DTYPE).tobytes() for word in words.to_pylist()
        ]
        return pa.array(ids, pa.large_binary())

    encoder = WordEncoder(lambda data: np.flatnonzero(data == 32), encode_bytes, memory)
    for text in (" a bc a", " d bc"):
        assert encoder.encode(pa.array([text]))[0].tolist() == list(text.encode())
    assert len(seen) == encoded


@pytest.mark.parametrize(
    "spans",
    [
        [(1, 1024, 3000), (1, 1, 3000)],
        [(600, 600, 300), (20, 30, 5100)],
        [(1, 300, 6000)],
        [(1, 1, 5000)],
    ],
)
def test_packs_varied_length_distributions_tightly_in_few_sweeps(
    spark, monkeypatch, spans
):
    rng = random.Random(0)
    calls = []
    original_sweep = packing._sweep
    monkeypatch.setattr(
        packing, "_sweep", lambda *args: calls.append(args) or original_sweep(*args)
    )
    lengths = [
        rng.randint(low, high) for low, high, count in spans for _ in range(count)
    ]
    rows = pack_best_fit(
        spark.createDataFrame(pa.table({"length": lengths})), 1024
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths) and len(calls) <= 10
    assert_well_packed(rows, 1024)


def test_rejects_item_exceeding_capacity(spark):
    with pytest.raises(Exception, match="from 1 to 8"):
        pack_best_fit(spark.range(8, 10).toDF("length"), 8)


def test_packed_sequences_preserve_token_ids_for_edge_cases(odd, nothing, cut):
    actual = []
    for row in build_packed_sequences(odd).collect():
        chunks = np.split(
            np.frombuffer(row.ids, TOKEN_ID_DTYPE), np.cumsum(row.lengths)[:-1]
        )
        actual += [(doc_id, ids.tobytes()) for doc_id, ids in zip(row.doc_ids, chunks)]
    assert normalize_rows(actual) == normalize_rows(
        (chunk[0], chunk[4]) for chunk in cut(edge_case_rows())
    )
    assert pack_documents(nothing).isEmpty()
