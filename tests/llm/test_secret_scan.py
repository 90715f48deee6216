"""Tests for secret detection in plain text and nested encodings. All secrets are fake."""

import base64
import bz2
import gzip
import hashlib
import itertools
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard

from patronmart.llm import layers
from patronmart.llm.reports import secret_report
from patronmart.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import edge_case_rows, normalize_rows

KEY = "AKIA" + "MADEUP0123456789"
ASSIGNMENT = "password = 'n0t-real'"

ENCODERS = {
    "url": lambda content: quote(content, safe="").encode(),
    "unicode": lambda content: "".join(f"\\u{byte:04x}" for byte in content).encode(),
    "entities": lambda content: "".join(f"&#{byte};" for byte in content).encode(),
    "base64": base64.b64encode,
    "wrapped": lambda content: base64.encodebytes(b"." * 50 + content).strip(),
    "gzip": lambda content: base64.b64encode(gzip.compress(content, mtime=0)),
    "zlib": lambda content: base64.urlsafe_b64encode(zlib.compress(content)),
    "bzip2": lambda content: base64.b64encode(bz2.compress(content)),
    "xz": lambda content: base64.b64encode(lzma.compress(content)),
    "zstandard": lambda content: quote(
        zstandard.compress(content * 9), safe=""
    ).encode(),
}


def reference_secret_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    rules += [("hex", "[0-9a-f]+", 0, 24)]
    spans = [
        (kind, *match.span(), match.start(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def scan(corpus):
    def collect_spans(texts: list[str], **options) -> list[list[tuple]]:
        rows = find_secrets(corpus(enumerate(texts)), **options).collect()
        return [[tuple(span) for span in row.spans] for row in sorted(rows)]

    return collect_spans


def test_report_summarizes_plaintext_spans(spark, sample, sample_texts):
    rows = secret_report(spark, sample).collect()
    assert len(rows) == len(sample_texts) and any(row.n_hex for row in rows)
    for row in rows:
        spans = reference_secret_spans(sample_texts[row.doc_id])
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ]


def test_plaintext_spans_use_code_point_offsets_and_respect_min_lengths(scan):
    texts = [
        f"😀 TOKEN: \"{'a1' * 12}\" {KEY} {KEY[:-1]} {'f' * 23}",
        "token=abc token=token=abcdef api_key:12345 apikey=123456",
        "to\u212aen=abcdefg \u017fecret=abcdefg token\t=abcdefg",
    ]
    assert scan(texts) == [
        [(*span, False) for span in reference_secret_spans(text)] for text in texts
    ]
    assert [span[0] for span in reference_secret_spans(texts[0])] == [
        "assign",
        "hex",
        "access",
    ]


def test_decodes_nested_encodings_and_maps_spans_to_source_blob(scan):
    encoder_chains = [
        *itertools.product(ENCODERS, repeat=2),
        ("base64",) * 12,
        ("url",) * 40,
    ]
    blobs = []
    for chain in encoder_chains:
        content = f" {ASSIGNMENT} ".encode()
        for name in chain:
            content = ENCODERS[name](content)
        blobs.append(content.decode())
    for chain, blob, spans in zip(
        encoder_chains, blobs, scan([f"sée: {blob} !" for blob in blobs])
    ):
        assert ("assign", True) in {
            (kind, encoded) for kind, *_, encoded in spans
        }, chain
        assert all(
            5 <= start < end <= 5 + len(blob) for _, start, end, *_ in spans
        ), chain


def test_escaped_secrets_map_to_exact_source_offsets(scan):
    obfuscated = [
        "n0t%2Dreal",
        "n0t%252Dreal",
        "n0t\\u002dreal",
        "ｎ０ｔ-real",
        "n0t\u200b-real",
    ]
    texts = [f"first line\n%C3%A9 secret%3D{value}&next" for value in obfuscated]
    actual = [
        text[start:end] for text, [(_, _, end, start, _)] in zip(texts, scan(texts))
    ]
    assert actual == obfuscated


def test_detects_base64_after_url_path_and_with_utf16_payload(scan):
    blob = base64.b64encode(KEY.encode()).decode()
    utf16_blob = base64.b64encode(KEY.encode("utf-16-le")).decode()
    texts = [f"example.org/a/{blob}", f"example.org/ab/{blob}", utf16_blob]
    assert [[span[0] for span in spans] for spans in scan(texts)] == [["access"]] * 3


def test_scans_intact_prefix_of_corrupt_stream(scan):
    # The checksum is corrupted on purpose.
    blob = base64.b64encode(gzip.compress(KEY.encode())[:-8] + b"????????").decode()
    assert scan([blob]) == [[("access", 0, len(blob), 0, True)]]


def test_decompression_bomb_over_budget_is_reported_as_opaque(scan):
    gzip_bomb = base64.b64encode(
        gzip.compress(gzip.compress(b" " * 3_000_000 + KEY.encode()))
    ).decode()
    assert scan([gzip_bomb], budget=100_000) == [
        [("opaque", 0, len(gzip_bomb), 0, True)]
    ]
    assert scan([gzip_bomb]) == [[("access", 0, len(gzip_bomb), 0, True)]]


def test_layer_decoding_terminates_on_cycle(monkeypatch):
    def reverse_layer(layer, limit):
        yield layers.Layer(layer.text[::-1], layer, lambda start, end: (0, 2))

    monkeypatch.setattr(layers, "_inner_layers", reverse_layer)
    assert [layer.text for layer, _ in layers.decode_layers("ab", 10**9)] == [
        "ab",
        "ba",
        "ab",
    ]


def test_redacts_all_secrets_and_preserves_other_text(corpus):
    blob = ENCODERS["gzip"](KEY.encode()).decode()
    redacted_df = redact_secrets(
        corpus([(1, f"{KEY} é token={'ab' * 12}, {blob} end")])
    )
    expected = "[REDACTED] é token=[REDACTED], [REDACTED] end"
    assert redacted_df.select("text", "n_chars").collect() == [
        (expected, len(expected))
    ]
    assert find_secrets(redacted_df).collect() == [(1, [])]


def test_edge_case_rows_have_no_secrets_and_are_unchanged(odd, nothing):
    assert normalize_rows(find_secrets(odd).collect()) == normalize_rows(
        (doc_id, []) for doc_id, _ in edge_case_rows()
    )
    assert normalize_rows(redact_secrets(odd).collect()) == normalize_rows(
        odd.collect()
    )
    assert (
        find_secrets(nothing).isEmpty()
        and redact_secrets(nothing).dtypes == nothing.dtypes
    )
