"""Mixing a corpus to target weights when documents belong to domains only in part.

A classifier gives each document its memberships ``p``. With ``t`` tokens and a sampling rate ``r``
it is expected to add ``r * t * p`` tokens to the domains. The rates minimise the squared distance
of these totals from the targets, within ``0 <= r <= max_rate``, by accelerated projected gradient
(Beck and Teboulle 2009). The distance is whitened by the memberships' Gram matrix, which makes 1
the right step size however unequal or overlapping the domains are.

A document's gradient is its memberships times one vector that all documents share. A step is
therefore one aggregation without a shuffle of rows, and the whole state is the list of those
vectors, from which any task can replay any document's rate.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.naive_bayes import NaiveBayes
from dewline.llm.texts import to_list_array, map_texts
from dewline.session import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureConfig:
    """The wanted mixture.

    ``weights`` are the domains' shares of the tokens. They are scaled to add up to 1 over the
    domains that the classifier knows, and a domain without a weight gets none. ``volume`` is the
    size of the mixture relative to the corpus, and ``max_rate`` how often one document may be used.
    The fit stops when the root-mean-square change of the rates falls below ``tolerance``.
    """

    weights: Mapping[str, float]
    volume: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-3
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.weights.values(), default=0) < 0
            or not 0 < self.volume <= self.max_rate
        ):
            raise ValueError(
                "Weights cannot be negative, and the volume must be in (0, max_rate]."
            )


@dataclass(frozen=True)
class SamplingRates:
    """A uniform starting rate and the steps since, each a momentum and a vector by domain."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def replay(self, memberships: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rates of documents with these memberships, now and before the latest step."""
        rates = earlier = np.full(len(memberships), float(self.start))
        for momentum, direction in self.steps:
            moved = rates + momentum * (rates - earlier) - memberships @ direction
            rates, earlier = np.clip(moved, 0, self.max_rate), rates
        return rates, earlier

    def of(self, memberships: Column) -> Column:
        """The rate of each document."""

        @F.arrow_udf("double")
        def replayed_rate(rows: pa.Array) -> pa.Array:
            return pa.array(self.replay(_to_matrix(rows))[0])

        return replayed_rate(memberships)


def compute_mixing_rates(
    documents: DataFrame,
    classifier: NaiveBayes,
    recipe: MixtureConfig,
    tokens: Column | None = None,
) -> DataFrame:
    """Each row's ``doc_id``, ``n_tokens``, ``memberships`` by domain, ``rate`` and ``copies``.

    ``tokens`` gives a document's token count; by default its words are counted. ``copies`` is the
    rate rounded up or down by a hash of the id and text, so that it equals the rate on average.
    Targets that the corpus cannot meet are approached as closely as ``max_rate`` allows, with a
    warning. A text without tokens keeps the rate ``volume``, and so do all texts if the classifier
    knows none of the wanted domains.
    """
    described = materialize(
        _classify_and_count_tokens(
            documents, F.col("doc_id"), classifier, recipe, tokens
        )
    )
    domains = F.lit(classifier.labels).cast("array<string>")
    return _with_copy_counts(
        described, fit_rates(described, classifier.labels, recipe)
    ).select(
        "doc_id",
        "n_tokens",
        F.map_from_arrays(domains, "memberships").alias("memberships"),
        "rate",
        "copies",
    )


def resample_documents(
    documents: DataFrame,
    classifier: NaiveBayes,
    recipe: MixtureConfig,
    tokens: Column | None = None,
) -> DataFrame:
    """Each row, unchanged, as many times as its ``copies`` in :func:`mixing_rates`.

    The texts are classified a second time, which costs less than shuffling them to their rates.
    """
    described = _classify_and_count_tokens(
        documents, F.struct("*").alias("row"), classifier, recipe, tokens
    )
    slim = materialize(described.select("n_tokens", "memberships"))
    drawn = _with_copy_counts(described, fit_rates(slim, classifier.labels, recipe))
    return drawn.select(F.inline(F.array_repeat("row", F.col("copies"))))


def fit_rates(
    described: DataFrame, domains: list[str], recipe: MixtureConfig
) -> SamplingRates:
    """Fit the rates for a stored table of ``n_tokens`` and ``memberships``, an array by domain."""
    rates = SamplingRates(recipe.volume, recipe.max_rate)
    weights = np.array([recipe.weights.get(domain, 0.0) for domain in domains])
    rows = described.filter("n_tokens > 0").select("n_tokens", "memberships")
    if not weights.any() or rows.isEmpty():
        return rates

    gram = _sum_over_batches(
        rows, lambda tokens, shares: ((shares.T * tokens) @ shares).ravel()
    )
    corpus_tokens = gram.sum()
    gram = gram.reshape(len(domains), -1) / corpus_tokens
    whitening = np.linalg.inv(gram + 1e-6 * np.eye(len(domains)))
    targets = recipe.volume * weights / weights.sum()
    totals = earlier_totals = recipe.volume * gram.sum(axis=1)

    def loss(reached: np.ndarray) -> float:
        return (reached - targets) @ whitening @ (reached - targets)

    streak = 0
    for _ in range(recipe.max_steps):
        momentum = max(streak - 1, 0) / (streak + 2)
        ahead = totals + momentum * (totals - earlier_totals)
        rates = replace(
            rates, steps=(*rates.steps, (momentum, whitening @ (ahead - targets)))
        )
        *reached, squared_change = _totals_and_change(rows, rates) / corpus_tokens
        totals, earlier_totals = np.array(reached), totals
        if min(squared_change, loss(totals)) < recipe.tolerance**2:
            break
        streak = streak + 1 if loss(totals) < loss(earlier_totals) else 0

    if np.abs(totals - targets).max() > 10 * recipe.tolerance:
        log.warning(
            "Domains %s reach %s of the corpus, not %s.", domains, totals, targets
        )
    return rates


def _classify_and_count_tokens(
    documents: DataFrame,
    carried: Column,
    classifier: NaiveBayes,
    recipe: MixtureConfig,
    tokens: Column | None,
) -> DataFrame:
    def classify(texts: list[bytes]) -> pa.Array:
        shares = classifier.memberships(texts)
        return to_list_array(shares.ravel(), np.full(len(texts), shares.shape[1]))

    def count_words(texts: list[bytes]) -> pa.Array:
        return pa.array([len(text.split()) for text in texts])

    tokens = map_texts(count_words, F.col("text"), "long") if tokens is None else tokens
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(recipe.seed), "doc_id", "text"), 11)
        / 2.0**53
    )
    # As a column of their own, memberships can go on to the rates within the same Python worker.
    return documents.select(
        carried,
        F.greatest(tokens.cast("long"), F.lit(0)).alias("n_tokens"),
        map_texts(classify, F.col("text"), "array<double>").alias("memberships"),
        draw.alias("draw"),
    )


def _with_copy_counts(described: DataFrame, rates: SamplingRates) -> DataFrame:
    rate = F.when(F.col("n_tokens") > 0, rates.of(F.col("memberships"))).otherwise(
        rates.start
    )
    copies = F.floor(F.col("rate") + F.col("draw")).cast("int")
    return described.withColumn("rate", rate).withColumn("copies", copies)


def _totals_and_change(rows: DataFrame, rates: SamplingRates) -> np.ndarray:
    """The expected tokens of each domain, then the token-weighted squares of the latest step."""

    def summarise(tokens: np.ndarray, shares: np.ndarray) -> np.ndarray:
        now, before = rates.replay(shares)
        return np.append((tokens * now) @ shares, tokens @ (now - before) ** 2)

    return _sum_over_batches(rows, summarise)


def _sum_over_batches(rows: DataFrame, summarise) -> np.ndarray:
    """The sum of the vectors that ``summarise(tokens, memberships)`` gives for all batches."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = summarise(
                batch["n_tokens"].to_numpy(), _to_matrix(batch["memberships"])
            )
            yield pa.record_batch({"entry": np.arange(len(sums)), "value": sums})

    sums = (
        rows.mapInArrow(partial_sums, "entry long, value double")
        .groupBy("entry")
        .sum("value")
    )
    return np.array([value for _, value in sorted(sums.collect())])


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    values = rows.flatten().to_numpy()
    return values.reshape(len(rows), len(values) // len(rows))
