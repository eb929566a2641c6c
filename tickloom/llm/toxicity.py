"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios.

This is the NB-weighted logistic regression of Wang and Manning, "Baselines and Bigrams" (2012). The
n-grams are extracted within lower-cased words, each padded with a space on both sides, so they are
computed once per distinct word in a chunk. They are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from tickloom.llm.batches import build_list_array, map_chunks, map_texts
from tickloom.llm.fitting import logistic_loss, minimise, sigmoid
from tickloom.llm.frames import select_id_and_text
from tickloom.llm.words import Words, concat_texts
from tickloom.storage import materialize

NGRAM_LENGTHS = range(3, 9)

# Pseudocount added to each n-gram, split between the classes in proportion to their total counts.
_SMOOTHING = 2
# A smaller ratio makes a feature negligible, regardless of its statistical significance.
_MIN_LOG_COUNT_RATIO = 1.0
# About one n-gram in 100,000 reaches this log-likelihood ratio by chance.
_MIN_LIKELIHOOD_RATIO = 10.0
# Above roughly this many words, a text's counts are normalised by the square root of its length.
_SHORT_TEXT_WORDS = 200
_VECTOR_SCHEMA = "id long, toxic boolean, n_words long, cells array<struct<feature: int, value: float>>"
_COUNTS_SCHEMA = "toxic long, clean long"


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-grams (`grams`), their log-count `ratios`, and the weights of all features."""

    grams: HashIndex
    ratios: np.ndarray
    weights: np.ndarray
    length_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        max_features: int = 4096,
        penalty: float = 0.5,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> "ToxicityModel":
        """Train on the texts of the `max_examples` labelled ids with the smallest hashes.

        Spark counts all their n-grams and selects the `max_features` most discriminative ones. The
        regression, with an L2 `penalty`, then runs on a sparse matrix whose size is bounded by
        those two limits.

        Null ids and labels are ignored, and an id with any label above 0 is toxic. For duplicate
        ids, the lexicographically greatest text is used. Without examples every score is just below
        0.5, and with only one class, every text is assigned that class.
        """
        binary_labels = labels.select(
            labels[id_col].cast("long"), labels[label_col].cast("int") > 0
        )
        binary_labels = binary_labels.toDF("id", "toxic").dropna()
        sampled_labels = binary_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
        sampled_labels = sampled_labels.orderBy(F.xxhash64("id"), "id").limit(
            max_examples
        )
        examples = select_id_and_text(docs, id_col, text_col).join(
            F.broadcast(sampled_labels), "id"
        )
        examples = examples.groupBy("id", "toxic").agg(F.max("text").alias("text"))
        examples = materialize(examples, "toxicity-examples")
        hashes, ratios = _select_top_ngrams(examples, max_features)
        ngram_index = HashIndex(hashes)

        def vectorise(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = Words.folded(batch["text"])
            text_idx, features, values = _build_sparse_features(
                words, ngram_index, len(ratios)
            )
            sizes = np.bincount(text_idx, minlength=len(batch))
            cells = build_list_array(sizes, feature=features, value=values)
            columns = [batch["id"], batch["toxic"], words.counts, cells]
            return pa.record_batch(columns, ["id", "toxic", "n_words", "cells"])

        matrix = map_chunks(examples, vectorise, _VECTOR_SCHEMA).toArrow().sort_by("id")
        return cls(ngram_index, ratios, *_fit_regression(matrix, ratios, penalty))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null texts are scored as empty."""
        return map_texts(text, self._probabilities, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        rows, features, values = _build_sparse_features(
            words, self.grams, len(self.ratios)
        )
        margins = np.bincount(
            rows, values * (self.ratios * self.weights)[features], len(texts)
        )
        return pa.array(
            sigmoid(
                margins + self.length_weights @ _build_length_features(words.counts)
            )
        )


def _select_top_ngrams(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams with the highest likelihood-ratio statistic, and their log-count ratios.

    Each word is counted once per text, so repetition within a text cannot inflate the statistic.
    """
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    vocabulary = map_chunks(examples, _count_words, f"text string, {_COUNTS_SCHEMA}")
    vocabulary = vocabulary.groupBy("text").agg(*sums).sortWithinPartitions("text")
    counts = map_chunks(vocabulary, _count_ngrams, f"gram long, {_COUNTS_SCHEMA}")
    counts = materialize(counts.groupBy("gram").agg(*sums), "toxicity-grams")
    toxic_total, clean_total = ((total or 0) + 1 for total in counts.agg(*sums).first())
    toxic_prior = toxic_total / (toxic_total + clean_total)
    classes = ((F.col("toxic"), toxic_prior), (F.col("clean"), 1 - toxic_prior))
    ngram_total = F.col("toxic") + F.col("clean")
    llr = sum(
        F.zeroifnull(count * F.log(count / (ngram_total * prior)))
        for count, prior in classes
    )
    log_toxic, log_clean = (
        F.log(count / prior + _SMOOTHING) for count, prior in classes
    )
    scored_df = counts.select(
        "gram", (log_toxic - log_clean).alias("ratio"), llr.alias("surprise")
    )
    significant_df = scored_df.filter(
        f"abs(ratio) >= {_MIN_LOG_COUNT_RATIO} AND surprise >= {_MIN_LIKELIHOOD_RATIO}"
    )
    top_ngrams = (
        significant_df.orderBy(F.desc("surprise"), "gram").limit(limit).toArrow()
    )
    return top_ngrams["gram"].to_numpy().view(np.uint64), top_ngrams["ratio"].to_numpy()


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.folded(batch["text"])
    encoded = words.strings().dictionary_encode()
    pair_keys = pc.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(batch)
        + segment_ids(words.counts)
    )
    word_idx, text_idx = np.divmod(pair_keys.to_numpy(), len(batch))
    cells = 2 * word_idx + batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
    clean, toxic = (
        np.bincount(cells, minlength=2 * len(encoded.dictionary)).reshape(-1, 2).T
    )
    vocabulary = encoded.dictionary.view(pa.string())
    return pa.record_batch({"text": vocabulary, "toxic": toxic, "clean": clean})


def _count_ngrams(vocabulary: pa.RecordBatch) -> pa.RecordBatch:
    word_idx, hashes = map(np.concatenate, zip(*_grams(vocabulary["text"])))
    table = pa.table(vocabulary.drop_columns("text").take(word_idx))
    sums = table.append_column("gram", [hashes.view(np.int64)]).group_by(
        "gram", use_threads=False
    )
    sums = sums.aggregate([("toxic", "sum"), ("clean", "sum")])
    columns = [
        sums[name].combine_chunks() for name in ("gram", "toxic_sum", "clean_sum")
    ]
    return pa.record_batch(columns, ["gram", "toxic", "clean"])


def _grams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the word index and hash of every n-gram in `vocabulary`."""
    padded = pc.binary_join_element_wise(b"", vocabulary.cast(pa.binary()), b"", b" ")
    code_points = np.frombuffer(
        concat_texts(padded)[0].decode().encode("utf-32-le"), np.uint32
    )
    sizes = pc.utf8_length(padded.view(pa.string())).to_numpy()
    word_idx = segment_ids(sizes)
    positions = concat_ranges(1, sizes)
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = (np.roll(hashes, 1) + code_points) * GOLDEN_RATIO_64
        if length in NGRAM_LENGTHS:
            complete_idx = np.flatnonzero(positions >= length)
            yield word_idx[complete_idx], hashes[complete_idx]


def _build_sparse_features(
    words: Words, ngram_index: HashIndex, n_features: int
) -> tuple[np.ndarray, ...]:
    """Build a sparse (text, feature, value) matrix with square-root term frequency weighting."""
    encoded = words.strings().dictionary_encode()
    word_idx, hashes = map(np.concatenate, zip(*_grams(encoded.dictionary)))
    match_idx, features = ngram_index.find(hashes)
    features = features[np.argsort(word_idx[match_idx], kind="stable")]
    sizes = np.bincount(word_idx[match_idx], minlength=len(encoded.dictionary))

    codes = encoded.indices.to_numpy()
    matched_positions = np.flatnonzero((sizes > 0)[codes])
    text_idx = np.searchsorted(words.offsets, matched_positions, "right") - 1
    pair_keys, counts = np.unique(
        text_idx * len(sizes) + codes[matched_positions], return_counts=True
    )
    text_idx, matched_codes = np.divmod(pair_keys, len(sizes))
    values = np.sqrt(counts / (1 + words.counts[text_idx] / _SHORT_TEXT_WORDS))

    feature_counts = sizes[matched_codes]
    cells = (
        np.repeat(text_idx, feature_counts) * n_features
        + features[
            concat_ranges(sizes_to_offsets(sizes)[matched_codes], feature_counts)
        ]
    )
    cells, cell_idx = np.unique(cells, return_inverse=True)
    sums = np.bincount(cell_idx, np.repeat(values, feature_counts)).astype(np.float32)
    return cells // n_features, (cells % n_features).astype(np.int32), sums


def _build_length_features(n_words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(n_words)), np.log1p(n_words / _SHORT_TEXT_WORDS)])


def _fit_regression(
    matrix: pa.Table, ratios: np.ndarray, penalty: float
) -> list[np.ndarray]:
    """Fit the logistic regression and return the n-gram weights, then the bias and length weights.

    An empty, clean example with weight 0.01 is added so that the model defaults to non-toxic.
    """
    cells = matrix["cells"].combine_chunks()
    rows = segment_ids(cells.value_lengths().to_numpy())
    features, values = (field.to_numpy() for field in cells.flatten().flatten())
    values = values * ratios[features]
    targets = np.append(matrix["toxic"].to_numpy(), False)
    length_features = _build_length_features(np.append(matrix["n_words"].to_numpy(), 0))
    sample_weights = np.append(np.ones(len(matrix)), 0.01)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = np.bincount(rows, values * weights[features], len(targets))
        losses, margin_grad = logistic_loss(
            margins + weights[len(ratios) :] @ length_features, targets
        )
        margin_grad *= sample_weights
        ngram_grad = np.bincount(features, values * margin_grad[rows], len(ratios))
        gradient = np.append(ngram_grad, length_features @ margin_grad)
        return (
            sample_weights @ losses + penalty * weights @ weights,
            gradient + 2 * penalty * weights,
        )

    return np.split(
        minimise(objective, len(ratios) + len(length_features), 1e-5), [len(ratios)]
    )
