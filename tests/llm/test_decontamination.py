"""Test CGK index recall and leak detection against brute-force edit distances."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    TABLES,
    documents,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.rows import create_df, read_table_rows
from tickloom.llm.cgk import CgkEmbeddings
from tickloom.llm.decontamination import Decontaminator, find_closest_span
from tickloom.llm.queries import benchmark_leaks


def edit_distance(item: list, text: list, anywhere: bool = True) -> int:
    row = [0 if anywhere else pos for pos in range(len(text) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for pos, text_word in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[pos + 1] + 1,
                    prev_row[pos] + (item_word != text_word),
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["new"], ["new", words[pos]]])
    return words


def benchmark(spark, items):
    return with_clashing_columns(create_df(spark, items, TABLES["benchmark"]))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1),
    st.lists(st.integers(0, 3)),
    st.integers(0, 5),
)
def test_closest_span_has_minimum_edit_distance(item, text, max_edits):
    span = find_closest_span(np.array(item), np.array(text, int), max_edits)
    if (min_distance := edit_distance(item, text)) > max_edits:
        assert span is None
    else:
        assert (
            span[0]
            == min_distance
            == edit_distance(item, text[span[1] : span[2]], anywhere=False)
        )


def test_cgk_embeddings_realign_after_insertion():
    rng = np.random.default_rng(1)
    symbols = rng.integers(1 << 32, size=201, dtype=np.uint32) | 1
    embeddings = CgkEmbeddings(200, 99, rng).embed(
        np.stack([symbols[1:], symbols[:-1], symbols[:0:-1]])
    )
    shifted_distance, unrelated_distance = np.median(
        (embeddings[..., 1:] != embeddings[..., :1]).sum(axis=0), axis=0
    )
    assert shifted_distance < 20 and unrelated_distance > 350


@pytest.mark.parametrize("options", [{}, {"block_bytes": 1500, "target_recall": 0.95}])
def test_recall_against_brute_force(spark, options):
    rng = Random(2)
    items = [random_words(rng, count) for count in (4, 10, 15, 18, 25, 40, 43, 70)]
    texts = [
        random_words(rng, doc_id % 9)
        + apply_random_edits(rng, item, len(item) // 5 + rng.choice([0, 0, 0, 2]))
        for doc_id, item in enumerate(items * 25)
    ]
    texts = [
        text + random_words(rng, doc_id % 4)
        for doc_id, text in enumerate(texts + items)
    ]
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := edit_distance(item, text)) <= len(item) // 5
    }
    decontaminator = Decontaminator(
        benchmark(spark, enumerate(map(" ".join, items))), **options
    )
    leaks = collect_rows(decontaminator.leaks(documents(spark, map(" ".join, texts))))
    actual = {(doc_id, item_id, edits) for doc_id, item_id, *_, edits in leaks}
    assert {leak for leak in expected if not leak[2]} < actual <= expected
    assert len(leaks) == len(actual) >= decontaminator.target_recall * len(expected)
    for doc_id, item_id, _, start, count, edits in leaks:
        assert (
            edit_distance(items[item_id], texts[doc_id][start : start + count], False)
            == edits
        )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    words = random_words(Random(3), 20)
    item = " ".join(words)
    reformatted_item = "!!\n".join(words).upper()
    items = [(1, item), (1, item), (2, None), (3, "..."), (4, "")]
    decontaminator = Decontaminator(benchmark(spark, items))
    long_text = random_text(Random(4), 200_000)
    contaminated = [
        (1, reformatted_item),
        (1, reformatted_item),
        (None, item),
        (2, f"{long_text} {item}"),
    ]
    clean = [
        (3, " ".join(words[:10])),
        (4, " ".join(words[10:])),
        *enumerate(EDGE_CASE_TEXTS, 5),
    ]
    docs = with_clashing_columns(
        create_df(spark, contaminated + clean, DOCUMENTS)
    ).coalesce(1)
    assert_rows_equal(
        decontaminator.leaks(docs).select("doc_id", "item_id", "first_word"),
        [(1, 1, 0), (1, 1, 0), (None, 1, 0), (2, 1, 200_000)],
    )
    assert decontaminator.drop(docs).columns == docs.columns
    assert_rows_equal(decontaminator.drop(docs).select("doc_id", "text"), clean)
    assert Decontaminator(benchmark(spark, [])).drop(docs).count() == len(
        contaminated + clean
    )


def test_finds_all_verbatim_leaks_in_sample_data(spark, sample_dir):
    docs, items = (
        read_table_rows(sample_dir, name) for name in ("documents", "benchmark")
    )
    expected = [
        (doc["doc_id"], item["item_id"], 0)
        for doc in docs
        for item in items
        if item["text"].lower() in doc["text"].lower()
    ]
    assert_rows_equal(
        benchmark_leaks(spark, sample_dir).select("doc_id", "item_id", "edits"),
        expected,
    )
