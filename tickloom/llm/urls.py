"""URL filtering by explicit rules, falling back to a ratio of character language models.

One variable-order Markov model is trained on the URLs that the rules accept, and one on those they
reject. A URL's score is the difference of its two log-likelihoods per character. Platt scaling,
fitted on held-out URLs, converts that score into the probability that the URL would be accepted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import HashIndex, mix64, segment_sums, concat_ranges
from tickloom.llm.batches import map_chunks, map_texts, sanitize_text
from tickloom.llm.fitting import logistic_loss, minimise
from tickloom.llm.words import concat_texts

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Start and end sentinels for a URL. These bytes never occur in UTF-8.
_BEGINNING, _END = 0xFE, b"\xff"
# An n-gram and the bit that marks its length must fit in a long.
_MAX_MARKOV_ORDER = 6
_FOLDS = 5
_CALIBRATION_STEPS_PER_NAT = 256


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `log_ratio` and `accept_probability` to `pages`.

    The longest matching rule applies, with ties going to the first. If none matches, `rule` is null
    and the verdict is `allow` if the probability is at least `threshold`, and `block` otherwise.

    A URL that is null or has no `://` is scored with an empty host and path. Duplicate rows are all
    counted and retained. If no rule matches any URL, every probability is 0.5. Existing columns
    with the output names are overwritten.
    """
    url = sanitize_text(url_col)
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    parsed_df = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_rule_attribute(attribute: str, data_type: str) -> Column:
        matches = (
            F.when(rule.fits(F.col("host"), F.col("path")), getattr(rule, attribute))
            for rule in sorted_rules
        )
        return F.coalesce(*matches, F.lit(None).cast(data_type))

    host_and_path = F.concat("host", "path")
    allowed_by_rule = get_rule_attribute("allow", "boolean")
    model = UrlModel.fit(parsed_df, host_and_path, allowed_by_rule)
    accepted = F.coalesce(allowed_by_rule, F.col("accept_probability") >= threshold)
    return (
        parsed_df.withColumn("rule", get_rule_attribute("name", "string"))
        .withColumn("log_ratio", model.log_ratio(host_and_path))
        .withColumn("accept_probability", model.probability(F.col("log_ratio")))
        .withColumn("verdict", F.when(accepted, "allow").otherwise("block"))
    )


class MarkovModel:
    """Predicts a byte from the preceding bytes, interpolating from order 0 to the highest order.

    An n-gram is a context plus the next byte. Probability mass not assigned to a context's known
    `ngrams` backs off to the next shorter context, so that every distribution sums to one.
    """

    def __init__(self, ngrams: np.ndarray, probs: np.ndarray):
        contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
        self._grams = HashIndex(mix64(ngrams))
        self._shares = probs
        self._contexts = HashIndex(mix64(contexts))
        self._escapes = 1 - np.bincount(context_idx, probs)

    def probabilities(self, ngrams_by_order: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of each byte, given the n-grams of every order ending with it."""
        probs = np.full(len(ngrams_by_order[0]), 1 / 256)
        for ngrams in ngrams_by_order:
            positions, entry_idx = self._contexts.find(mix64(ngrams >> 8))
            probs[positions] *= self._escapes[entry_idx]
            positions, entry_idx = self._grams.find(mix64(ngrams))
            probs[positions] += self._shares[entry_idx]
        return probs


@dataclass(frozen=True)
class UrlModel:
    """Markov models of accepted and rejected URLs, with calibration parameters for their ratio."""

    accepted: MarkovModel
    rejected: MarkovModel
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        url: Column,
        accepted: Column,
        order: int = 6,
        rarest: float = 5e-6,
    ) -> "UrlModel":
        """Train on the rows where `accepted` is not null, holding out a fifth for calibration.

        Contexts have up to `order` bytes, with Witten-Bell smoothing. The effective order depends
        on the data: an n-gram whose relative frequency in its class is below `rarest` is pruned and
        predicted from shorter contexts. A model thus has at most `(order + 1) / rarest` n-grams,
        regardless of the number of URLs, and can be sent to every task.
        """
        if not 0 <= order <= _MAX_MARKOV_ORDER:
            raise ValueError(
                f"order must be from 0 to {_MAX_MARKOV_ORDER}, not {order}"
            )
        labelled_df = df.select(
            sanitize_text(url).alias("text"), accepted.alias("accepted")
        ).dropna()
        is_holdout = F.xxhash64("text") % _FOLDS == 0
        ngrams = (
            _compute_ngram_probabilities(labelled_df.filter(~is_holdout), order, rarest)
            .toArrow()
            .sort_by("gram")
        )

        def build_model(label: bool) -> MarkovModel:
            class_ngrams = ngrams.filter(pc.field("accepted") == label)
            return MarkovModel(
                class_ngrams["gram"].to_numpy().view(np.uint64),
                class_ngrams["share"].to_numpy(),
            )

        return cls(build_model(True), build_model(False), order)._calibrated(
            labelled_df.filter(is_holdout)
        )

    def log_ratio(self, url: Column | str) -> Column:
        """Return the URL's log-likelihood ratio of accepted to rejected, in nats per byte."""

        def score(urls: pa.Array) -> pa.Array:
            raw, offsets = concat_texts(urls, _END)
            ngrams = list(_grams(raw, offsets, self.order))
            log_ratios = np.log(
                self.accepted.probabilities(ngrams)
                / self.rejected.probabilities(ngrams)
            )
            return pa.array(segment_sums(log_ratios, offsets) / np.diff(offsets))

        return map_texts(url, score, "double")

    def probability(self, log_ratio: Column) -> Column:
        """Return the calibrated probability that a URL with this ratio is accepted."""
        return 1 / (1 + F.exp(-(log_ratio * self.slope + self.intercept)))

    def _calibrated(self, labelled_df: DataFrame) -> "UrlModel":
        """Fit Platt scaling on a histogram of the ratios, whose range is bounded by smoothing."""
        ratio_bin = F.round(self.log_ratio("text") * _CALIBRATION_STEPS_PER_NAT).alias(
            "step"
        )
        histogram = (
            labelled_df.select("accepted", ratio_bin)
            .groupBy("accepted", "step")
            .count()
            .toArrow()
        )
        histogram = histogram.sort_by(
            [("accepted", "ascending"), ("step", "ascending")]
        )
        accepted, bins, counts = (column.to_numpy() for column in histogram.columns)
        inputs = np.stack([bins / _CALIBRATION_STEPS_PER_NAT, np.ones(len(bins))])
        positives = counts[accepted].sum()
        negatives = counts[~accepted].sum()
        targets = np.where(
            accepted, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            losses, margin_grad = logistic_loss(weights @ inputs, targets)
            return counts @ losses, inputs @ (counts * margin_grad)

        slope, intercept = minimise(objective, 2, tolerance=1e-10).tolist()
        return replace(self, slope=slope, intercept=intercept)


def _compute_ngram_probabilities(
    labelled_df: DataFrame, order: int, rarest: float
) -> DataFrame:
    """Return `accepted`, `gram` and `share`, the n-gram's smoothed conditional probability."""

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw, offsets = concat_texts(batch["text"], _END)
        accepted = np.repeat(
            batch["accepted"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        count_batches = []
        for ngrams in _grams(raw, offsets, order):
            keys, counts = np.unique(
                ngrams.view(np.int64) << 1 | accepted, return_counts=True
            )
            columns = {"accepted": keys & 1 == 1, "gram": keys >> 1, "seen": counts}
            count_batches.append(pa.record_batch(columns))
        return pa.concat_batches(count_batches)

    n_positions = F.sum(F.octet_length("text") + 1)
    totals = dict(labelled_df.groupBy("accepted").agg(n_positions).collect())
    class_total = F.when(F.col("accepted"), totals.get(True, 0)).otherwise(
        totals.get(False, 0)
    )
    context_window = Window.partitionBy("accepted", F.shiftright("gram", 8))
    return (
        map_chunks(labelled_df, count_ngrams, "accepted boolean, gram long, seen long")
        .groupBy("accepted", "gram")
        .agg(F.sum("seen").alias("seen"))
        .withColumn(
            "share", F.col("seen") / F.sum(F.col("seen") + 1).over(context_window)
        )
        .filter(F.col("seen") >= class_total * rarest)
        .drop("seen")
    )


def _grams(raw: bytes, offsets: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For each order from 0, yield the n-gram ending at each byte, packed below a leading 1 bit."""
    symbols = np.frombuffer(raw, np.uint8).astype(np.uint64)
    positions = concat_ranges(0, np.diff(offsets))
    ngrams = np.zeros_like(symbols)
    for lag in range(order + 1):
        ngrams |= (
            np.where(positions >= lag, np.roll(symbols, lag), _BEGINNING) << 8 * lag
        )
        yield ngrams | 1 << 8 * (lag + 1)
