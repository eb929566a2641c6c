"""PII detection and redaction using validated regex matches as a base, plus a trained tagger.

The regexes match well-formed email addresses, IPv4 addresses, card numbers and international phone
numbers. The conditional random field in `shape_tagger` adds PII that they do not cover, such as
names after a title, street addresses, local phone numbers, mistyped card numbers and access tokens.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tickloom.llm.arrays import run_offsets
from tickloom.llm.batches import build_list_array, map_texts
from tickloom.llm.shape_tagger import ShapeTagger
from tickloom.llm.words import Words

BASE_KINDS = ("email", "ip", "card", "phone")

# Also match a leading run without the rest of the pattern, so the search skips it in linear time.
_EMAIL_PATTERN = re.compile(
    rb"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(rb"[0-9]++(?:(?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every valid match of the three numeric patterns lies within a match of this one.
_NUMERIC_CANDIDATE_PATTERN = re.compile(rb"[+0-9][ ().0-9+-]{6,}+")
_NUMBER_SEPARATORS = b" ().+-"
# Maps each digit to the digit sum of its double, for the Luhn checksum.
_LUHN_DOUBLE_TABLE = bytes.maketrans(b"0123456789", b"0246813579")

Span = tuple[str, int, int]


@dataclass(frozen=True)
class PiiDetector:
    """Column functions that detect and redact PII row by row. Null text is treated as empty."""

    tagger: ShapeTagger

    def spans(self, text: Column | str) -> Column:
        """Return an array of PII spans with `kind`, `start`, `end` and `base` fields.

        Offsets are in code points and `end` is exclusive. Regex spans come first, flagged as `base`
        and sorted in `BASE_KINDS` order, then by start. Tagger spans follow, sorted by kind and
        start, excluding any that are contained in a base span.
        """
        return_type = (
            "array<struct<kind: string, start: long, end: long, base: boolean>>"
        )
        return map_texts(text, self._span_lists, return_type)

    def redacted(self, text: Column | str) -> Column:
        """Replace each span, or group of overlapping spans, with a placeholder such as `[EMAIL]`."""
        return map_texts(text, self._redacted_texts, "string")

    def _span_lists(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        spans, base_count = self._find(words)
        kinds = [kind for kind, _, _ in spans]
        bounds = _get_span_bounds(spans)
        is_base = np.arange(len(spans)) < base_count
        ranks = list(map((BASE_KINDS + self.tagger.kinds).index, kinds))
        text_indices = np.searchsorted(words.text_offsets, bounds[0], "right") - 1
        order = np.lexsort((bounds[0], ranks, ~is_base, text_indices))
        continuation_offsets = np.flatnonzero(np.frombuffer(words.raw, np.int8) < -0x40)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        starts, ends = to_code_point_offsets(bounds) - to_code_point_offsets(
            words.text_offsets[text_indices]
        )
        return build_list_array(
            np.bincount(text_indices, minlength=len(texts)),
            kind=pa.array(kinds, pa.string()).take(order),
            start=starts[order],
            end=ends[order],
            base=is_base[order],
        )

    def _redacted_texts(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        spans = sorted(self._find(words)[0], key=lambda span: span[1])
        text_indices = (
            np.searchsorted(words.text_offsets, _get_span_bounds(spans)[0], "right") - 1
        )
        redacted = texts.cast(pa.binary()).to_numpy(False)
        runs = run_offsets(text_indices).tolist()
        for run_start, run_end in zip(runs, runs[1:]):
            cursor, next_text_start = words.text_offsets[
                text_indices[run_start] : text_indices[run_start] + 2
            ].tolist()
            parts = []
            for kind, start, end in spans[run_start:run_end]:
                if start >= cursor:
                    parts += [words.raw[cursor:start], f"[{kind.upper()}]".encode()]
                cursor = max(cursor, end)
            redacted[text_indices[run_start]] = b"".join(
                [*parts, words.raw[cursor : next_text_start - 1]]
            )
        return pa.array(redacted, pa.binary()).view(pa.string())

    def _find(self, words: Words) -> tuple[list[Span], int]:
        """Return all spans as byte offsets into `words.raw`, base spans first, and the base count."""
        base_spans = sorted(_find_pattern_spans(words), key=lambda span: span[1])
        starts, ends = _get_span_bounds(base_spans)
        max_ends = np.maximum.accumulate(np.append(0, ends))
        tagger_spans = self.tagger.spans(words)
        extra_spans = [
            span
            for span in tagger_spans
            if max_ends[starts.searchsorted(span[1], "right")] < span[2]
        ]
        return base_spans + extra_spans, len(base_spans)


def _find_pattern_spans(words: Words) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches of each kind that pass validation."""
    at_signs = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("@"))
    email_candidates = np.unique(np.searchsorted(words.ends, at_signs, "right"))
    for start, end in zip(
        words.starts[email_candidates].tolist(), words.ends[email_candidates].tolist()
    ):
        matches = _EMAIL_PATTERN.finditer(words.raw, start, end)
        yield from (("email", *match.span()) for match in matches if match[1])
    checks = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for candidate in _NUMERIC_CANDIDATE_PATTERN.finditer(words.raw):
        for kind, pattern, is_valid in checks:
            matches = pattern.finditer(words.raw, *candidate.span())
            yield from (
                (kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _is_ip(text: bytes) -> bool:
    octets = [octet.lstrip(b"0") or b"0" for octet in text.split(b".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(text: bytes) -> bool:
    digits = text.translate(None, _NUMBER_SEPARATORS)
    checksum = (
        sum(digits[::-2])
        + sum(digits[-2::-2].translate(_LUHN_DOUBLE_TABLE))
        - ord("0") * len(digits)
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(text: bytes) -> bool:
    return 8 <= len(text.translate(None, _NUMBER_SEPARATORS)) <= 15


def _get_span_bounds(spans: list[Span]) -> np.ndarray:
    """Return a (2, n) array of span start and end offsets."""
    return np.array([span[1:] for span in spans], np.int64).reshape(-1, 2).T
