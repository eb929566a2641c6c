"""Tests for the toxicity classifier's held-out accuracy. All texts and insults are synthetic."""

import zlib
from random import Random

import pytest

from tests.compare import collect_rows
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    TABLES,
    documents,
    random_words,
    with_clashing_columns,
    write_corpus,
)
from tests.rows import create_df, read_table_rows
from tickloom.llm.queries import toxicity_scores
from tickloom.llm.toxicity import ToxicityModel

INSULTS = ["blorfing", "snargwit", "dräckmool"]


def generate_examples(
    seed: int, count: int, insults=INSULTS
) -> tuple[list[str], list[int]]:
    rng, texts, labels = Random(seed), [], []
    for _ in range(count):
        labels.append(int(rng.random() < 0.25))
        words = random_words(rng, rng.randrange(10, 120)) + rng.choices(
            insults, k=3 * labels[-1]
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts, labels


def score_texts(spark, model, texts) -> list[float]:
    df = with_clashing_columns(documents(spark, texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(collect_rows(df))]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_examples(1, 400)
    doc_rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "stray"),
        (900, None),
        (901, ""),
    ]
    label_rows = [
        *enumerate(labels),
        (0, labels[0]),
        (None, 1),
        (1, None),
        (900, 0),
        (999, 1),
    ]
    training_dfs = create_df(spark, doc_rows, DOCUMENTS), create_df(
        spark, label_rows, TABLES["labels"]
    )
    return ToxicityModel.fit(*map(with_clashing_columns, training_dfs))


@pytest.mark.parametrize(
    "insults", [INSULTS, ["BLORFINGS!", "un-snargwitted", "Dräckmools"]]
)
def test_unseen_texts_and_spellings_are_classified(spark, model, insults):
    texts, labels = generate_examples(2, 300, insults)
    assert [int(score >= 0.5) for score in score_texts(spark, model, texts)] == labels


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    long_text = " ".join(random_words(Random(3), 100_000))
    *clean, toxic = score_texts(
        spark,
        model,
        [*EDGE_CASE_TEXTS, long_text, " ".join([long_text, *INSULTS * 900])],
    )
    assert clean[0] == clean[1] and 0 <= min(clean) <= max(clean) < 0.5 < toxic <= 1


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([0] * 9, False), ([1] * 9, True)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, toxic):
    texts = generate_examples(4, 9)[0]
    labels_df = create_df(spark, enumerate(labels), TABLES["labels"])
    model = ToxicityModel.fit(documents(spark, texts), labels_df)
    assert {score >= 0.5 for score in score_texts(spark, model, [*texts, None])} == {
        toxic
    }


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    texts, labels = generate_examples(5, 120)
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(120)]
    results = []
    for input_labels in (
        labels,
        [label ^ is_held_out for label, is_held_out in zip(labels, held_out)],
    ):
        (run_dir := tmp_path / str(len(results))).mkdir()
        data_dir = write_corpus(
            run_dir, documents=enumerate(texts), labels=enumerate(input_labels)
        )
        results.append(sorted(collect_rows(toxicity_scores(spark, data_dir))))
    assert results[0] == results[1]
    assert [(row[1], row[3]) for row in results[0]] == list(zip(held_out, labels))


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    held_out_df = (
        toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    correct = [
        labels[doc_id] == predicted
        for doc_id, predicted in collect_rows(held_out_df)
        if doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0
