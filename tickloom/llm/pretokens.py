"""Vectorized BPE pre-tokenization: finds split pattern match offsets for a batch of texts."""

import numpy as np
import regex

# The pre-tokenization pattern expected by GPT-2 family rank files, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# A character's class is the index of the capture group that matches it.
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITESPACE_CLASS = 1
_ASCII_CLASSES = bytes(
    _CHAR_CLASS_PATTERN.match(chr(byte)).lastindex for byte in range(128)
).ljust(256)


def find_pretoken_offsets(raw: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of `SPLIT_PATTERN` matches in concatenated UTF-8 texts.

    A match is a run of characters of the same class, with two exceptions. If text follows a
    whitespace run, the run's last character is split off and, if it is a space, prepended to that
    text. An apostrophe that starts a match also consumes the letters of a contraction.
    """
    data = np.frombuffer(raw, np.uint8)
    classes = _classify_bytes(raw)
    is_text_start = np.zeros(len(raw) + 1, bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    last_spaces = np.flatnonzero(
        (classes == _WHITESPACE_CLASS) & is_boundary[1:] & ~is_text_start[1:]
    )
    is_boundary[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_start[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True
    return np.flatnonzero(is_boundary)


def _classify_bytes(raw: bytes) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    data = np.frombuffer(raw, np.uint8)
    classes = np.frombuffer(raw.translate(_ASCII_CLASSES), np.uint8).copy()
    is_multibyte = data >= 0x80
    code_points = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), np.int32
    )
    class_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(class_lookup).tolist():
        class_lookup[code_point] = _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex
    classes[is_multibyte] = class_lookup[
        code_points[np.cumsum(data[is_multibyte] >= 0xC0) - 1]
    ]
    return classes
