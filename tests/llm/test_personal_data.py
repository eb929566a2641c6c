"""Tests for regex and CRF-based PII detection. All names, numbers and tokens are synthetic."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.rows import read_table_rows
from tickloom.llm import crf
from tickloom.llm.personal_data import BASE_KINDS, PiiDetector
from tickloom.llm.personal_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from tickloom.llm.queries import build_default_pii_detector, personal_data_spans
from tickloom.llm.shape_tagger import ShapeTagger

OFFSETS = np.array([0, 4, 4, 5, 11, 14])
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def path_scores(scores, transitions) -> dict[tuple, float]:
    return {
        path: sum(row[label] for row, label in zip(scores, path))
        + sum(transitions[pair] for pair in pairwise((0, *path, 0)))
        for path in product(range(len(transitions)), repeat=len(scores))
    }


@pytest.fixture(scope="module")
def finder(spark):
    return build_default_pii_detector(spark)


def apply_to_texts(spark, column_fn, texts) -> list:
    df = with_clashing_columns(documents(spark, texts)).select(
        "doc_id", column_fn("text")
    )
    return [result for _, result in sorted(df.collect())]


@pytest.mark.parametrize("seed", range(12))
def test_decoding_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    scores = 2 * rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += seed % 4 * 2
    score_tables = [
        path_scores(scores[start:end], transitions) for start, end in pairwise(OFFSETS)
    ]
    expected = [label for table in score_tables for label in max(table, key=table.get)]
    assert crf.viterbi(scores, transitions, OFFSETS).tolist() == expected
    assert crf.decode(scores, transitions, OFFSETS).tolist() == expected


def test_negative_log_likelihood_and_gradients():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    labels, expected = rng.integers(3, size=14), 0
    for start, end in pairwise(OFFSETS):
        table = path_scores(scores[start:end], transitions)
        expected += (
            np.logaddexp.reduce(list(table.values())) - table[tuple(labels[start:end])]
        )
    loss, *gradients = crf.negative_log_likelihood(scores, transitions, OFFSETS, labels)
    assert loss == pytest.approx(expected)
    perturbations = [1e-6 * rng.normal(size=gradient.shape) for gradient in gradients]
    perturbed = scores + perturbations[0], transitions + perturbations[1]
    loss_delta = crf.negative_log_likelihood(*perturbed, OFFSETS, labels)[0] - loss
    assert loss_delta == pytest.approx(
        sum(map(np.vdot, gradients, perturbations)), rel=1e-3
    )


def test_base_spans_match_reference_regexes(spark, finder):
    rng = Random(2)
    fragments = [
        *"+.-@ ()é😀\n",
        "1",
        "25",
        "256",
        "007",
        "ab",
        "a.b",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    actual = [
        [s[:3] for s in spans if s.base]
        for spans in apply_to_texts(spark, finder.spans, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(BASE_KINDS)


def test_held_out_examples_are_tagged(spark, finder):
    rows = (
        generate_synthetic_examples(spark, 700, seed=1)
        .select("spans", finder.spans("text"))
        .collect()
    )
    exact_matches = sum(
        [s[1:3] for s in actual] == [s[1:] for s in expected]
        for expected, actual in rows
    )
    assert exact_matches >= 0.93 * len(rows)


def test_tagger_detects_pii_not_covered_by_regexes(spark, finder):
    cases = {
        "Über Dr. Jane Roe, who lives at 12 Maple Street in town.": (
            "Über Dr. [PERSON], who lives at [ADDRESS] in town."
        ),
        "ring (555) 010-9999 or write to jo@mail.example.org.": (
            "ring [TELEPHONE] or write to [EMAIL]."
        ),
        "paid with 4111111111111111 and not with 4111111111111112 today": (
            "paid with [CARD] and not with [ID_NUMBER] today"
        ),
    }
    non_pii = [
        "General Public License, version 3.",
        "On 2024-05-01 it rose by 12% to $40.50.",
    ]
    assert apply_to_texts(spark, finder.redacted, [*cases, *non_pii]) == [
        *cases.values(),
        *non_pii,
    ]


def test_edge_case_texts_are_not_redacted(spark, finder):
    assert (
        apply_to_texts(spark, finder.redacted, EDGE_CASE_TEXTS * 2)
        == [text or "" for text in EDGE_CASE_TEXTS] * 2
    )


def test_detects_pii_after_very_long_near_matches(spark, finder):
    text = f"{'a' * 300_000}@ {'1' * 300_000}.1.1.1 +{'1 ' * 100_000} at 10.0.0.1"
    (spans,) = apply_to_texts(spark, finder.spans, [text])
    assert [span[:3] for span in spans if span.base] == [
        ("ip", len(text) - 8, len(text))
    ]


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("a b", [None, (None, 0, 1)])]]
)
def test_only_regexes_apply_without_labelled_spans(spark, examples):
    detector = PiiDetector(
        ShapeTagger.fit(spark.createDataFrame(examples, EXAMPLE_SCHEMA))
    )
    assert apply_to_texts(spark, detector.redacted, ["Dr. Jane Roe 1.2.3.4"]) == [
        "Dr. Jane Roe [IP]"
    ]


def test_spans_match_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    for doc_id, *counts, digest, spans in collect_rows(
        personal_data_spans(spark, sample_dir)
    ):
        text = texts.pop(doc_id)
        base_spans = plain_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in base_spans)
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and spans.startswith(serialized)
        assert re.search("[0-9@]", text) or not spans
    assert not texts
