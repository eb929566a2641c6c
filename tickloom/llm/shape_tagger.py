"""A conditional random field (CRF) span tagger that uses word shapes in a context window.

A word shape maps A-Z to `X`, each byte of any other letter to `x` and digits to `d`, and leaves
punctuation unchanged. Only a few cue words are matched literally. Features are computed once per
distinct shape in a chunk, so tagging costs a few lookups per word.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import crf
from tickloom.llm.arrays import segment_ids, concat_ranges, run_offsets
from tickloom.llm.batches import sanitize_text
from tickloom.llm.fitting import minimise
from tickloom.llm.words import Words

# Words that often appear in or just before personal data (PII).
CUES = {
    "title": "mr mrs ms dr prof herr frau madame monsieur señor señora",
    "greeting": "dear name regards sincerely signed",
    "street": "street road avenue lane boulevard drive",
    "telephone": "phone tel fax mobile call",
    "number": "card iban ssn passport account",
    "secret": "token password secret key api_key",
}

_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"X" * 26 + b"d" * 10 + b"x" * (26 + 128),
)
_CUE_FORMS = {
    (variant + suffix).encode(): [("cue", group), ("cue word", cue)]
    for group, cues in CUES.items()
    for cue in cues.split()
    for variant in (cue, cue.capitalize(), cue.upper())
    for suffix in ("", ".", ",", ":")
}
# Leading and trailing punctuation that is not part of the word itself.
_OPENERS, _CLOSERS = b"\"'[{<*", b"\"')]}>.,;:!?*#$%&"
_MAX_EXACT_SHAPE_LENGTH = 20
_REPEATED_CHAR_PATTERN = re.compile(rb"(.)\1++", re.DOTALL)


@dataclass(frozen=True)
class ShapeTagger:
    """A BIO tagger: label `2k + 1` begins a span of `kinds[k]`, and `2k + 2` continues it."""

    kinds: tuple[str, ...]
    features: dict[tuple, int]
    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, max_examples: int = 5000, penalty: float = 0.02
    ) -> "ShapeTagger":
        """Train on a small table of sentences by maximum likelihood with an L2 `penalty`.

        `examples` has `text` and `spans`, an array of `kind`, `start` and `end` in code points. The
        `max_examples` rows with the smallest hashes are used. Null texts and spans are treated as
        empty. A tagger trained without any spans predicts none.
        """
        spans = F.filter(
            "spans", lambda span: (span["kind"] != "") & (span["start"] < span["end"])
        )
        sample = examples.select(
            sanitize_text("text").alias("text"), spans.alias("spans")
        )
        sample = (
            sample.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
        )
        kinds = tuple(sorted({span.kind for row in sample for span in row.spans or ()}))
        words = Words(pa.array([row.text for row in sample], pa.string()))
        labels, (forms, context) = _spans_to_labels(words, sample, kinds), _contexts(
            words
        )
        features = {
            name: index for index, name in enumerate(sorted(set().union(*forms)))
        }
        incidence = _build_feature_indices(forms, features)
        n_labels = 1 + 2 * len(kinds)

        def build_tagger(weights: np.ndarray) -> "ShapeTagger":
            emissions = weights[n_labels * n_labels :].reshape(
                len(_CONTEXT_OFFSETS), n_labels, -1
            )
            return cls(
                kinds,
                features,
                emissions,
                weights[: n_labels * n_labels].reshape(n_labels, n_labels),
            )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            tagger = build_tagger(weights)
            scores = tagger._scores(incidence, len(forms), context)
            loss, score_grad, transition_grad = crf.negative_log_likelihood(
                scores, tagger.transitions, words.offsets, labels
            )
            emission_grads = [
                np.bincount(
                    incidence[1],
                    np.bincount(form_ids, column, len(forms))[incidence[0]],
                )
                for form_ids in context
                for column in score_grad.T
            ]
            gradient = np.concatenate([transition_grad.ravel(), *emission_grads])
            return loss + penalty * weights @ weights, gradient + 2 * penalty * weights

        n_weights = n_labels * (n_labels + len(_CONTEXT_OFFSETS) * len(features))
        return build_tagger(
            minimise(objective, n_weights, tolerance=1e-3).astype(np.float32)
        )

    def spans(self, words: Words) -> Iterator[tuple[str, int, int]]:
        """Yield the kind of each tagged span and its start and end offsets in `words.raw`."""
        forms, context = _contexts(words)
        scores = self._scores(
            _build_feature_indices(forms, self.features), len(forms), context
        )
        labels = crf.decode(scores, self.transitions, words.offsets)
        tagged_idx = np.flatnonzero(labels)
        kinds = (labels[tagged_idx] - 1) // 2
        span_ids = np.cumsum(labels[tagged_idx] % 2)
        text_idx = np.searchsorted(words.offsets, tagged_idx, "right")
        runs = run_offsets(
            kinds, span_ids, text_idx, tagged_idx - np.arange(len(tagged_idx))
        )
        starts = words.starts[tagged_idx[runs[:-1]]]
        ends = words.ends[tagged_idx[runs[1:] - 1]]
        for kind, start, end in zip(
            kinds[runs[:-1]].tolist(), starts.tolist(), ends.tolist()
        ):
            lstripped = words.raw[start:end].lstrip(_OPENERS)
            if stripped := lstripped.rstrip(_CLOSERS):
                yield self.kinds[kind], end - len(lstripped), end - len(
                    lstripped
                ) + len(stripped)

    def _scores(
        self, incidence: np.ndarray, n_forms: int, context: np.ndarray
    ) -> np.ndarray:
        """Compute the emission score of every word for every label."""
        scores = np.zeros(
            (context.shape[1], len(self.transitions)), self.emissions.dtype
        )
        for form_ids, weights in zip(context, self.emissions):
            form_scores = [
                np.bincount(incidence[0], row, n_forms)
                for row in weights[:, incidence[1]]
            ]
            scores += np.stack(form_scores, axis=1, dtype=scores.dtype).take(
                form_ids, axis=0
            )
        return scores


def _contexts(words: Words) -> tuple[list[list[tuple]], np.ndarray]:
    """Return the features of each distinct form, and the form ids at each context offset.

    A form is a cue word or a word shape. Form 0 is padding for positions outside the text.
    """
    shapes = words.strings(_SHAPE_TABLE).dictionary_encode()
    forms = [
        [("beyond the text",)],
        *_CUE_FORMS.values(),
        *map(_extract_shape_features, shapes.dictionary.to_pylist()),
    ]
    cue_ids = pc.index_in(words.strings(), value_set=pa.array(list(_CUE_FORMS)))
    word_form_ids = (
        1 + pc.coalesce(cue_ids, pc.add(shapes.indices, len(_CUE_FORMS))).to_numpy()
    )
    context = np.stack([np.roll(word_form_ids, -offset) for offset in _CONTEXT_OFFSETS])
    for form_ids, offset in zip(context, _CONTEXT_OFFSETS):
        pad_sizes = np.minimum(words.counts, abs(offset))
        form_ids[
            concat_ranges(
                words.offsets[:-1] if offset < 0 else words.offsets[1:] - pad_sizes,
                pad_sizes,
            )
        ] = 0
    return forms, context


def _extract_shape_features(shape: bytes) -> list[tuple]:
    stripped = _strip_punctuation(shape)
    short_shape = _REPEATED_CHAR_PATTERN.sub(rb"\1", stripped)
    features = [
        ("word",),
        ("outline", short_shape[:_MAX_EXACT_SHAPE_LENGTH]),
        ("alphabet", bytes(sorted(set(short_shape))), len(stripped).bit_length()),
        ("turns", len(short_shape).bit_length()),
        ("opened by", shape[: len(shape) - len(shape.lstrip(_OPENERS))][:1]),
        ("closed by", shape[len(shape.rstrip(_CLOSERS)) :][:1]),
    ]
    if stripped.strip(b"Xx"):
        features += [("has", byte) for byte in set(short_shape) - set(b"Xx")]
        features.append(("digits", min(stripped.count(b"d"), _MAX_EXACT_SHAPE_LENGTH)))
        features.append(
            ("shape", stripped if len(stripped) <= _MAX_EXACT_SHAPE_LENGTH else b"")
        )
    return features


def _strip_punctuation(word: bytes) -> bytes:
    return word.lstrip(_OPENERS).rstrip(_CLOSERS)


def _build_feature_indices(
    forms: list[list[tuple]], features: dict[tuple, int]
) -> np.ndarray:
    """Return a two-row array of (form id, feature id) pairs, skipping unknown features."""
    feature_ids = np.array(
        [features.get(feature, -1) for form in forms for feature in form]
    )
    return np.stack([segment_ids(list(map(len, forms))), feature_ids])[
        :, feature_ids >= 0
    ]


def _spans_to_labels(words: Words, sample: list, kinds: tuple[str, ...]) -> np.ndarray:
    """Assign BIO labels to the words that each span overlaps."""
    labels = np.full(len(words), crf.OUTSIDE)
    for row, text_offset in zip(sample, words.text_offsets.tolist()):
        for span in row.spans or ():
            start, end = (
                len(row.text[: max(pos, 0)].encode()) for pos in (span.start, span.end)
            )
            first_word = words.ends.searchsorted(text_offset + start, "right")
            span_labels = labels[
                first_word : words.starts.searchsorted(text_offset + end)
            ]
            span_labels[:] = 2 * kinds.index(span.kind) + 2
            span_labels[:1] -= 1
    return labels
