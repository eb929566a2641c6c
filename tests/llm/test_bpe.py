"""Test pre-tokenization and BPE tree reduction against the `regex` and `tiktoken` libraries."""

import hashlib
import os
from itertools import pairwise, product
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.rows import read_table_rows
from tickloom.llm.bpe import BytePairEncoding, read_ranks
from tickloom.llm.pretokens import SPLIT_PATTERN, find_pretoken_offsets
from tickloom.llm.queries import RANK_FILE, token_round_trip
from tickloom.llm.words import concat_texts

EDGE_CASE_FRAGMENTS = [
    *"'stremvldS  \n\t\x1c\x85\u00a0\u30001²é字😀.\u0301\0",
    "'re",
    "'ll",
    " the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=8
)


def reference_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encodings(spark):
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return BytePairEncoding(ranks), reference_encoding(ranks).encode_ordinary


@settings(deadline=None, max_examples=500)
@given(TEXTS | st.lists(st.text()))
def test_pretokens_match_split_pattern(texts):
    raw, offsets = concat_texts(pa.array(texts, pa.string()))
    pretokens = [
        raw[start:end].decode()
        for start, end in pairwise(find_pretoken_offsets(raw, offsets))
    ]
    assert pretokens == [
        pretoken for text in texts for pretoken in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(deadline=None)
@given(texts=TEXTS)
def test_encoding_matches_tiktoken_on_edge_cases(encodings, texts):
    encoding, reference_encode = encodings
    assert encoding.encode_texts(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_tiktoken_for_any_merge_order(seed):
    rng = Random(seed)
    merged_tokens = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aab", k=rng.randrange(200))) for _ in range(200)]
    actual = BytePairEncoding(ranks).encode_texts(pa.array(texts)).to_pylist()
    assert actual == list(map(reference_encoding(ranks).encode_ordinary, texts))


def test_edge_case_and_long_texts_round_trip(spark, encodings):
    encoding, reference_encode = encodings
    long_texts = [
        " " + "a" * 5001,
        "=" * 9999,
        " " * 5000 + "x",
        "".join(random_words(Random(1), 5000)),
    ]
    texts = [*EDGE_CASE_TEXTS * 2, *long_texts, "<|endoftext|>"]
    docs = with_clashing_columns(documents(spark, texts))
    encoded_df = docs.select("doc_id", encoding.encode("text").alias("ids"))
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(encoded_df.select("*", encoding.decode("ids")), expected)


def test_unknown_ids_decode_to_null(spark, encodings):
    encoding, reference_encode = encodings
    cases = [
        (reference_encode("ok"), b"ok"),
        (None, b""),
        ([-5], None),
        ([10**6], None),
        ([1, None], None),
    ]
    ids_df = spark.createDataFrame([case[:1] for case in cases], "ids array<int>")
    assert_rows_equal(ids_df.select("ids", encoding.decode("ids")), cases)


@settings(deadline=None)
@given(st.lists(st.binary(max_size=70)))
def test_decodes_batches_of_variable_length_lists(byte_strings):
    encoding = BytePairEncoding({bytes([byte]): byte for byte in range(256)})
    id_lists = pa.array(list(map(list, byte_strings)), pa.list_(pa.int32()))
    assert encoding.decode_lists(id_lists).to_pylist() == byte_strings


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairEncoding({b"a": 0})


def test_token_round_trip_on_sample_data(spark, sample_dir, encodings):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = encodings[1](row["text"])
        texts = ",".join(map(str, ids)), row["text"]
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(token_round_trip(spark, sample_dir), expected)
