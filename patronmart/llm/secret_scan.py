"""Find and redact credentials in plain text and in arbitrarily nested encodings.

A span has a `kind`, a `start` and an exclusive `end`, measured in code points of the original text.
It covers the whole match, and the secret itself (the value, in an assignment) begins at
`secret_start`. `encoded` flags spans that are found only after decoding. Content that exceeds the
decoding budget is reported with the kind `opaque` rather than assumed to be clean.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from patronmart.llm.documents import wrap_docs, unwrap_docs, text_or_empty
from patronmart.llm.layers import decode_layers

# Maps each kind to a regex whose capture group is the secret, and the minimum secret length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
# Maps each kind to an ASCII translation table and all possible match prefixes after translation.
# Checking for these first lets most texts skip the much slower regexes.
_PREFILTERS = {
    "assign": (
        bytes(range(256)).lower(),
        (b"passw", b"secret", b"token", b"apikey", b"api_key"),
    ),
    "access": (None, (b"AKIA",)),
    "hex": (bytes.maketrans(b"0123456789abcdef", b"0" * 16), (b"0" * 24,)),
}
SECRET_KINDS = (*PATTERNS, "opaque")
PLACEHOLDER = "[REDACTED]"

# Limit on decoded characters per text: a base budget plus an allowance per input character.
BUDGET, BUDGET_PER_CHARACTER = 1 << 24, 16

_OFFSET_FIELDS = dict.fromkeys(("start", "end", "secret_start"), pa.int32())
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **_OFFSET_FIELDS, "encoded": pa.bool_()})
)


def find_secrets(docs: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Return `doc_id` and secret `spans` sorted by start and kind. Null or empty text has no spans."""

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_secret_spans(text.as_py(), budget) for text in texts], _SPANS_TYPE
        )

    return docs.select("doc_id", find_spans(_valid_utf8_text()).alias("spans"))


def redact_secrets(docs: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Replace each secret in `docs` with a placeholder. Rows without secrets are unchanged."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text.as_py(), budget) for text in texts], pa.string()
        )

    return unwrap_docs(
        wrap_docs(docs, redact(_valid_utf8_text()).alias("new_text")), "new_text"
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _find_matches(text: str) -> Iterator[tuple[str, int, int, int]]:
    ascii_bytes = text.encode("ascii", "replace")
    for kind, (pattern, min_length) in PATTERNS.items():
        translation_table, prefixes = _PREFILTERS[kind]
        normalised = ascii_bytes.translate(translation_table)
        if not any(prefix in normalised for prefix in prefixes):
            continue
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield kind, *match.span(), match.start(1)


def _find_secret_spans(text: str, budget: int) -> list[tuple[str, int, int, int, bool]]:
    findings = {}
    for layer, within_budget in decode_layers(
        text, budget + BUDGET_PER_CHARACTER * len(text)
    ):
        opaque_spans = [] if within_budget else [("opaque", 0, len(layer.text), 0)]
        for kind, start, end, secret_start in (
            *_find_matches(layer.text),
            *opaque_spans,
        ):
            span, is_encoded = (
                kind,
                *layer.origin(start, end),
            ), layer.parent is not None
            if not is_encoded or span not in findings:
                findings[span] = layer.origin(secret_start, end)[0], is_encoded
    sorted_spans = sorted(
        findings, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
    )
    return [(*span, *findings[span]) for span in sorted_spans]


def _redact_text(text: str, budget: int) -> str | None:
    parts, cursor = [], 0
    for start, end in sorted(
        (start, end) for _, _, end, start, _ in _find_secret_spans(text, budget)
    ):
        if start > cursor or not parts:
            parts += text[cursor:start], PLACEHOLDER
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if parts else None
