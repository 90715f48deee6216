"""Decode nested encodings in a text and map decoded offsets back to the original."""

import binascii
import bisect
import bz2
import functools
import html
import lzma
import re
import string
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import xxhash
import zstandard

Span = tuple[int, int]

# Matches percent and backslash escapes, HTML character references, the null bytes of
# UTF-16-encoded ASCII, and invisible or full-width characters.
_ESCAPE = re.compile(
    r"%[0-9A-Fa-f]{2}(?:%[89ABab][0-9A-Fa-f]){0,3}|%u[0-9A-Fa-f]{4}"
    r"|\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,6}\}|U[0-9A-Fa-f]{8}|[\"'/\\])"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"
    r"|(?<=[ -~])\x00(?=[ -~](?:\x00|$))|[\xad\u200b-\u200d\u2060\u3000\ufeff\uff01-\uff5e]"
)
_ESCAPE_START = re.compile(
    r"[%\\&\x00\xad\u200b-\u200d\u2060\u3000\ufeff\uff01-\uff5e]"
)
_INVISIBLE = "\x00\xad\u200b\u200c\u200d\u2060\ufeff"

# Standard or URL-safe base64, optionally wrapped into long lines. No secret fits in a shorter run.
_MIN_BASE64_LENGTH = 16
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
_BASE64_DIGITS = f"{string.ascii_letters}{string.digits}+/-_".encode()
_DIGITS_AS_ZERO = bytes.maketrans(_BASE64_DIGITS, b"0" * len(_BASE64_DIGITS))
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")

# Decompressor factories keyed by magic byte pattern: gzip, zlib, bzip2, xz and Zstandard.
_DECOMPRESSORS = {
    b"\x1f\x8b\x08": lambda: zlib.decompressobj(31),
    b"\x78[\x01\x5e\x9c\xda]": zlib.decompressobj,
    b"BZh[1-9]": bz2.BZ2Decompressor,
    b"\xfd7zXZ\x00": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
    b"\\\x28\xb5\x2f\xfd": lambda: _ZstdDecompressor(),
}
_COMPRESSION_MAGIC = re.compile(b"|".join(b"(%s)" % magic for magic in _DECOMPRESSORS))


class Layer(NamedTuple):
    """A decoded section of `parent`. Invalid UTF-8 bytes are stored as lone surrogates."""

    text: str
    parent: "Layer | None" = None
    in_parent: Callable[[int, int], Span] | None = None

    def origin(self, start: int, end: int) -> Span:
        """Return the span of the original text that this span was decoded from."""
        layer = self
        while layer.parent is not None:
            (start, end), layer = layer.in_parent(start, end), layer.parent
        return start, end


def decode_layers(text: str, budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield the text and all nested layers, each with a flag for whether decoders ran on it.

    Decoding continues until no new layers are found. A layer with the same content and origin as
    an earlier one is a cycle or duplicate and is skipped. To guard against decompression bombs,
    new layers are not decoded further once the total decoded exceeds `budget` characters.
    """
    pending, seen = deque([Layer(text)]), set()
    while pending:
        layer = pending.popleft()
        for child in _inner_layers(layer, max(budget, 0) + 1):
            digest = xxhash.xxh3_128_digest(child.text.encode(errors="surrogatepass"))
            if (dedup_key := (digest, child.origin(0, len(child.text)))) not in seen:
                seen.add(dedup_key)
                budget -= len(child.text)
                if budget < 0:
                    yield child, False
                else:
                    pending.append(child)
        yield layer, True


def _inner_layers(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    yield from _unescape_lines(layer)
    yield from _decode_base64_runs(layer)
    if layer.parent is not None:
        yield from _decompress_streams(layer, max_bytes)


def _unescape_lines(layer: Layer) -> Iterator[Layer]:
    """Yield each line that contains escapes, with one level of escaping decoded."""
    text, end = layer.text, 0
    while candidate := _ESCAPE_START.search(text, end):
        start = text.rfind("\n", 0, candidate.start()) + 1
        end = text.find("\n", candidate.end()) % (len(text) + 1)
        parts = []
        changes = [(0, 0, start, start)]
        cursor = start
        output_length = 0
        for escape in _ESCAPE.finditer(text, candidate.start(), end):
            if (decoded := _decode_escape(escape[0])) != escape[0]:
                output_length += escape.start() - cursor + len(decoded)
                parts += text[cursor : escape.start()], decoded
                changes.append(
                    (output_length - len(decoded), output_length, *escape.span())
                )
                cursor = escape.end()
        if parts and (line := "".join(parts) + text[cursor:end]):
            yield Layer(line, layer, functools.partial(_map_to_original_span, changes))


def _decode_escape(escape: str) -> str:
    if len(escape) == 1:
        return "" if escape in _INVISIBLE else unicodedata.normalize("NFKC", escape)
    if len(escape) == 2:
        return escape[1]
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[1] in "uU":
        code_point = int(escape[2:].strip("{}"), 16)
        return (
            chr(code_point)
            if code_point < 0xD800 or 0xDFFF < code_point <= 0x10FFFF
            else "\ufffd"
        )
    return _decode_utf8(bytes.fromhex(escape.replace("%", "").removeprefix("\\x")))


def _map_to_original_span(
    changes: list[tuple[int, int, int, int]], start: int, end: int
) -> Span:
    """Map a span back through `changes`, each a (new_start, new_end, old_start, old_end) tuple."""

    def get_source_span(offset: int) -> Span:
        _, new_end, old_start, old_end = changes[
            bisect.bisect_left(changes, (offset + 1,)) - 1
        ]
        if offset < new_end:
            return old_start, old_end
        return offset - new_end + old_end, offset - new_end + old_end + 1

    return get_source_span(start)[0], get_source_span(end - 1)[1]


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, as a path or word may directly precede it.

    Decoded spans map to the whole run, since part of a run cannot be removed cleanly.
    """
    # With one byte per code point, a substring search finds runs much faster than the regex.
    digit_mask = layer.text.encode("ascii", "replace").translate(_DIGITS_AS_ZERO)
    cursor = 0
    while (offset := digit_mask.find(b"0" * _MIN_BASE64_LENGTH, cursor)) >= 0:
        run = _BASE64.match(layer.text, offset)
        digits = run[0].translate(_TO_STANDARD_BASE64)
        cursor = run.end()
        for alignment in range(min(4, len(digits) - _MIN_BASE64_LENGTH + 1)):
            has_extra_digit = (len(digits) - alignment) % 4 == 1
            content = binascii.a2b_base64(
                digits[alignment : len(digits) - has_extra_digit] + "=="
            )
            yield Layer(
                _decode_utf8(content), layer, lambda start, end, span=run.span(): span
            )


def _decompress_streams(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Yield up to `max_bytes` from each stream's intact prefix. Spans map to the whole stream."""
    content = layer.text.encode(errors="surrogateescape")
    for magic in _COMPRESSION_MAGIC.finditer(content):
        factory = list(_DECOMPRESSORS.values())[magic.lastindex - 1]
        decompressed, consumed = _decompress(
            factory, memoryview(content)[magic.start() :], max_bytes
        )
        if decompressed:
            max_bytes = max(max_bytes - len(decompressed), 1)
            span = tuple(
                len(_decode_utf8(content[: magic.start() + n])) for n in (0, consumed)
            )
            yield Layer(
                _decode_utf8(decompressed), layer, lambda start, end, span=span: span
            )


def _decompress(
    factory: Callable, stream: memoryview, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress `stream` up to its end or first error. Return the output and bytes consumed."""

    def try_decompress(length: int) -> tuple[bytes, int] | None:
        decompressor = factory()
        try:
            return decompressor.decompress(stream[:length], max_bytes), length - len(
                decompressor.unused_data
            )
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            return None

    lengths = range(len(stream))
    return try_decompress(len(stream)) or try_decompress(
        bisect.bisect(lengths, False, key=lambda n: not try_decompress(n)) - 1
    )


class _ZstdDecompressor:
    """Adapts Zstandard to the standard library's size-limited decompressor interface."""

    unused_data = b""

    def decompress(self, stream: memoryview, max_bytes: int) -> bytes:
        decompressed = (
            zstandard.ZstdDecompressor().stream_reader(stream).read(max_bytes)
        )
        if len(decompressed) < max_bytes:
            decompressor = zstandard.ZstdDecompressor().decompressobj()
            decompressor.decompress(stream)
            self.unused_data = decompressor.unused_data
        return decompressed


def _decode_utf8(content: bytes) -> str:
    return content.decode(errors="surrogateescape")
