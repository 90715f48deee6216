"""Test that token ids match the sentencepiece library and decode back to the original text."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from patronmart.llm.pieces import DEFAULT_MODEL, decode, encode
from patronmart.llm.reports import sentencepiece_report
from patronmart.llm.suffixes import find_occurrences
from patronmart.llm.words import resolve_vocabulary_path
from tests.llm.corpora import edge_case_rows, normalize_rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_vocabulary_path(DEFAULT_MODEL))


@pytest.mark.parametrize("letters", [2, 3000])
def test_finds_all_occurrences(letters):
    rng = np.random.default_rng(letters)
    text = rng.integers(0, letters + 1, 1500).astype(np.uint32)
    text = np.concatenate((text, text[:700], np.ones(40, np.uint32)))
    substrings = {
        tuple(text[start : start + 1 + start % 16]) for start in range(0, len(text), 7)
    }
    pieces = [piece for piece in substrings if all(piece)] + [(letters + 1,)]
    patterns = np.array(
        [np.pad(piece, (0, 16 - len(piece))) for piece in pieces], np.uint32
    )
    piece_ids = {piece: index for index, piece in enumerate(pieces)}
    symbols = tuple(text)
    windows = {
        (pos, symbols[pos : pos + size])
        for pos in range(len(text))
        for size in range(1, 17)
    }
    expected = sorted(
        (pos, piece_ids[window]) for pos, window in windows if window in piece_ids
    )
    assert sorted(zip(*find_occurrences(text, patterns))) == expected


def test_report_matches_sentencepiece(spark, sample, sample_texts, library):
    expected = {n: library.encode(text) for n, text in sample_texts.items()}
    rows = sentencepiece_report(spark, sample).collect()
    assert sorted(rows) == [
        (n, len(ids), ids, True) for n, ids in sorted(expected.items())
    ]


def test_encode_matches_sentencepiece_on_edge_cases_and_random_text(
    corpus, nothing, library
):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(n).replace("▁", " ")
        for n in range(259, library.vocab_size())
    ]
    pools = [
        pieces,
        [piece.strip() for piece in pieces[:900]],
        [*"ab -=\n\t▁𝔘", "  ", "<s>"],
    ]
    texts = ["".join(rng.choices(pool, k=60)) for pool in pools for _ in range(200)]
    rows = [
        *edge_case_rows(),
        *enumerate(texts + [" " * n + "x" * n for n in range(40)], 100),
    ]
    expected = [
        (n, library.encode(text or ""), "▁" not in (text or "")) for n, text in rows
    ]
    assert normalize_rows(
        encode(corpus(rows), verify=True).collect()
    ) == normalize_rows(expected)
    assert decode(encode(nothing)).isEmpty()


def test_edge_cases_round_trip(odd):
    expected = [(n, text or "") for n, text in edge_case_rows()]
    assert normalize_rows(decode(encode(odd)).collect()) == normalize_rows(expected)


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices(range(limit), k=5) for limit in (4, 300, 32000) for _ in range(100)
    ]
    id_lists += [[], [35, 264], [1, 264], [28705, 28705, 264]]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, 99_999, -5])]
    expected = {n: library.decode(ids) or "" for n, ids in enumerate(id_lists)}
    expected |= {-1: "", -2: library.decode([0] * 3)}
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    assert dict(decode(df).collect()) == expected


def test_rejects_non_bpe_model(nothing, library, tmp_path):
    # Appending this protobuf field sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        library.serialized_model_proto() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="not a BPE model"):
        encode(nothing, str(tmp_path / "unigram.model"))
