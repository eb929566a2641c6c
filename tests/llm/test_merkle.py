"""Test Merkle fingerprints against a plain Python reference implementation."""

import hashlib
from itertools import zip_longest
from random import Random

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, physical_plan, collect_rows
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.rows import create_df
from tickloom.llm.merkle import (
    find_first_changed_paragraph,
    dice_similarity,
    diff_paragraphs,
    build_merkle_tree,
)

LINES = [
    f"{random_text(Random(i), 5)}. {random_text(Random(-i - 1), 4)}." for i in range(60)
]


def digest(*parts: str) -> str:
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


def plain_root(text: str | None) -> str:
    sections = [[]]
    for line in (text or "").split("\n"):
        sentences = line.replace(". ", ".\n").split("\n")
        sections[-1].append(digest("paragraph", *map(digest, sentences)))
        if not line or sections[-1][-1] < "2":
            sections.append([])
    return digest(
        "root", *(digest("section", *section) for section in sections if section)
    )


def reference_comparison(left_text: str, right_text: str) -> tuple[float, int | None]:
    left_sentences, right_sentences = (
        set(text.replace(". ", ".\n").split("\n")) for text in (left_text, right_text)
    )
    line_pairs = enumerate(zip_longest(left_text.split("\n"), right_text.split("\n")))
    first_change = next(
        (index for index, (left, right) in line_pairs if left != right), None
    )
    return (
        2
        * len(left_sentences & right_sentences)
        / (len(left_sentences) + len(right_sentences)),
        first_change,
    )


def build_trees(spark, rows):
    trees_df = create_df(spark, rows, DOCUMENTS).withColumn(
        "tree", build_merkle_tree("text")
    )
    return with_clashing_columns(trees_df)


def test_root_hashes_match_iff_texts_match(spark):
    rng = Random(1)
    short_texts = [
        "".join(rng.choices("a. \n", k=rng.randrange(7))) for _ in range(1500)
    ]
    texts = [*EDGE_CASE_TEXTS, *short_texts, "\n".join(LINES * 500)]
    roots_df = documents(spark, texts).select(
        "doc_id", build_merkle_tree("text")["root"]
    )
    assert "Python" not in physical_plan(roots_df)
    actual = [root for _, root in sorted(collect_rows(roots_df))]
    assert actual == list(map(plain_root, texts))
    assert len(set(actual)) == len({text or "" for text in texts})


def test_dice_similarity_and_first_change_match_reference(spark):
    versions = [
        LINES[:pos] + tail
        for pos in range(60)
        for tail in ([], ["new"], LINES[pos + 1 :])
    ]
    original = "\n".join(LINES)
    variants = ["\n".join(lines) for lines in [*versions, LINES]]
    pairs = [(original, variant) for variant in variants] + [
        (variant, original) for variant in variants
    ]
    pairs_df = create_df(spark, pairs, "one string, other string").select(
        "*", build_merkle_tree("one").alias("a"), build_merkle_tree("other").alias("b")
    )
    result_df = pairs_df.select(
        "one",
        "other",
        dice_similarity(pairs_df.a, pairs_df.b),
        find_first_changed_paragraph(pairs_df.a, pairs_df.b),
    )
    assert_rows_equal(
        result_df, [(*pair, *reference_comparison(*pair)) for pair in pairs]
    )


def test_insertion_preserves_other_section_hashes(spark):
    texts = ["\n".join(lines) for lines in (LINES, ["new", *LINES])]
    hashes = (
        documents(spark, texts)
        .select(build_merkle_tree("text")["sections"]["hash"])
        .collect()
    )
    before, after = (set(row[0]) for row in hashes)
    assert len(before) > 4 and len(before - after) <= 1


def test_diff_locates_edits_between_snapshots(spark):
    original = "\n".join(LINES)
    edited = "\n".join([*LINES[:9], "new", *LINES[9:40], *LINES[41:]])
    before = build_trees(
        spark,
        [
            (1, original),
            (2, original),
            (2, original),
            (3, "gone"),
            (4, None),
            (None, "a"),
        ],
    )
    after = build_trees(
        spark, [(1, original), (2, edited), (4, ""), (5, "born"), (None, "b")]
    )
    assert_rows_equal(
        diff_paragraphs(before, after).drop("section"),
        [(2, "added", 9), (2, "removed", 40), (3, "removed", 0), (5, "added", 0)],
    )
    empty_df = before.filter(F.lit(False))
    assert diff_paragraphs(empty_df, empty_df).isEmpty()
