"""Tests for URL rules and the language-model likelihood ratio. All URLs are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import random_words, with_clashing_columns
from tests.rows import create_df
from tickloom.llm.queries import URL_RULES
from tickloom.llm.urls import Rule, UrlModel, classify_urls

MATCHED_URL_CASES = [
    (
        "https://A.Example.COM/en/X?q=/",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "ftp://m.www.example.com/en/#a",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("x://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/", "block"),
]
UNMATCHED_URL_CASES = [
    ("http://example.com", "example.com", ""),
    ("http://example.com?/en/", "example.com", ""),
    ("http://É.example.com:80/", "É.example.com:80", "/"),
    ("http://example.net/es", "example.net", "/es"),
    ("http://a.org/" + "b" * 200_000, "a.org", "/" + "b" * 200_000),
    ("example.com/en/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def generate_urls(
    rng: Random, topics: list[str], tld: str, count: int
) -> list[tuple[str]]:
    return [
        (
            f"http://{rng.choice(topics)}-{name}.{tld}/{rng.choice(topics)}/{rng.randrange(999)}",
        )
        for name in random_words(rng, count)
    ]


def test_longest_matching_rule_applies_and_edge_case_urls_are_classified(spark):
    pages_df = create_df(
        spark,
        [case[:1] for case in MATCHED_URL_CASES + UNMATCHED_URL_CASES] * 2,
        "url string",
    )
    classified_df = classify_urls(
        with_clashing_columns(pages_df).withColumn("HOST", F.lit(1)), URL_RULES
    )
    rows = collect_rows(
        classified_df.select("url", "host", "path", "rule", "verdict", "accepted")
    )
    assert_rows_equal([row[:5] for row in rows if row[3]], MATCHED_URL_CASES * 2)
    assert_rows_equal([row[:3] for row in rows if not row[3]], UNMATCHED_URL_CASES * 2)
    assert {row[4:] for row in rows} == {("allow", "extra"), ("block", "extra")}


def test_rule_verdicts_generalize_to_unmatched_urls(spark):
    rng = Random(1)
    good_topics = ["library", "science", "garden"]
    bad_topics = ["casino", "pills", "jackpot"]
    unseen_good = generate_urls(rng, good_topics, "org", 100)
    unseen_bad = generate_urls(rng, bad_topics, "org", 100)
    matched_urls = generate_urls(rng, good_topics, "com", 400) + generate_urls(
        rng, bad_topics, "net", 400
    )
    rules = [Rule("com", "/", allow=True), Rule("net", "/", allow=False)]
    classified_df = classify_urls(
        create_df(spark, matched_urls + unseen_good + unseen_bad, "url string"), rules
    )
    expected = [(*url, "allow") for url in unseen_good] + [
        (*url, "block") for url in unseen_bad
    ]
    assert_rows_equal(
        classified_df.filter("rule IS NULL").select("url", "verdict"), expected
    )


def test_probabilities_are_calibrated_with_noisy_labels(spark):
    rng = Random(2)
    accept_rates = {"library": 0.8, "casino": 0.3}
    rows = [
        (f"http://{topic}.org/{i}", topic, int(rng.random() < rate))
        for topic, rate in accept_rates.items()
        for i in range(4000)
    ]
    pages_df = create_df(spark, rows, "url string, topic string, accepted int")
    model = UrlModel.fit(pages_df, F.col("url"), F.col("accepted") == 1, order=1)
    means_df = pages_df.groupBy("topic").agg(
        F.avg(model.probability(model.log_ratio("url")))
    )
    assert dict(means_df.collect()) == pytest.approx(accept_rates, abs=0.04)


@pytest.mark.parametrize("rarest", [1e-9, 0.01])
def test_next_byte_probabilities_are_positive_and_sum_to_one(spark, rarest):
    pages_df = create_df(
        spark, generate_urls(Random(3), ["library"], "com", 200), "url string"
    )
    model = UrlModel.fit(
        pages_df, F.col("url"), F.lit(True), order=3, rarest=rarest
    ).accepted
    for context in (b"lib", b"-ka", b"zzz"):
        ngrams = [
            np.arange(256, dtype=np.uint64)
            | int.from_bytes(b"\1" + context[3 - order :]) << 8
            for order in range(4)
        ]
        probabilities = model.probabilities(ngrams)
        assert probabilities.min() > 0 and probabilities.sum() == pytest.approx(1)


def test_empty_rules_allow_all_urls_with_probability_one_half(spark):
    classified_df = classify_urls(
        create_df(spark, [("http://a.org/",), (None,)], "url string"), []
    )
    assert_rows_equal(
        classified_df.select("rule", "verdict", "accept_probability"),
        [(None, "allow", 0.5)] * 2,
    )
