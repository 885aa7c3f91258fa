"""Score toxicity with averaged subword embeddings and a linear softmax (Joulin et al. 2017).

A text is represented as a bag of its words' character n-grams. Their embeddings are averaged, and a
linear layer maps the average to two logits. The embeddings and layer are trained jointly in NumPy.
An unseen misspelling shares most n-grams, and so most embeddings, with the original word.

Spark samples the data, selects the vocabulary and builds the bags. Only those bags are passed to
the trainer, and scoring is a map over the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.examples import sample_labelled_texts
from dewline.llm.naive_bayes import softmax
from dewline.llm.subwords import NUM_BUCKETS, subword_buckets, subword_counts
from dewline.llm.texts import to_list_array, map_texts, records, iter_text_batches

_SQRT_SCALE = 1 << 16
# Variance smoothing, as if each n-gram occurred once in ten more texts of a few hundred words.
_CHANCE_SHARE = 3e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    At most ``max_per_label`` documents per class are read, without truncation. The
    ``vocabulary_size`` n-grams most indicative of toxicity get an embedding; all others count as
    zero vectors. If the bags would exceed ``max_entries`` 8-byte entries, fewer bags are used.
    """

    max_per_label: int = 20_000
    max_entries: int = 8_000_000
    vocabulary_size: int = 4_096
    dimensions: int = 16
    steps: int = 600
    batch_per_label: int = 64
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: the n-gram bucket vocabulary, its embeddings and the softmax layer."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text without words."""
        bucket_arrays, bounds = subword_buckets(texts)
        margin = np.zeros(len(texts))
        n_subwords = np.zeros(len(texts))
        for buckets in bucket_arrays:
            margin += np.add.reduceat(
                self._margins.take(buckets), bounds[:-1], dtype=np.float64
            )
            n_subwords += np.add.reduceat(
                buckets < NUM_BUCKETS, bounds[:-1], dtype=np.int32
            )
        log_odds = margin / np.maximum(n_subwords, 1) + self.bias[1] - self.bias[0]
        return np.where(n_subwords > 0, np.exp(-np.logaddexp(0, -log_odds)), 0.0)

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic, or 0 if it is null or has no words."""
        return map_texts(
            lambda texts: pa.array(self.probabilities(texts)), text, "double"
        )

    @cached_property
    def _margins(self) -> np.ndarray:
        """Precompute each bucket's logit margin; the linear layer commutes with averaging."""
        margins = np.zeros(NUM_BUCKETS + 1, np.float32)
        margins[self.vocabulary] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        return margins


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``labels``, a table of ``doc_id`` and ``label``: 1 for toxic, 0 for clean.

    Rows with any other label or no matching document are ignored, and texts are deduplicated.
    Both classes are weighted equally. If either has no examples, every text scores 0.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("int")
    )
    examples = sample_labelled_texts(documents, valid_labels, config.max_per_label)
    class_sizes = dict(examples.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        never_toxic_bias = np.array([0, -np.inf])
        return ToxicityModel(
            np.zeros(0, int), np.zeros((0, 1)), np.zeros((1, 2)), never_toxic_bias
        )

    vocab_table = _choose_vocabulary(examples, class_sizes, config.vocabulary_size)
    vocabulary, evidence, doc_freqs = (
        column.to_numpy() for column in vocab_table.columns
    )
    fraction = min(1.0, config.max_entries / max(doc_freqs.sum(), 1))
    bags = [
        _build_ngram_bags(
            examples.filter(F.col("label") == label),
            vocabulary,
            int(fraction * size) or 1,
        )
        for label, size in sorted(class_sizes.items())
    ]
    return ToxicityModel(vocabulary, *_train(bags, evidence, config))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, unchanged and without a shuffle."""
    return documents.filter(model.score(F.col("text")) < threshold)


def _choose_vocabulary(
    examples: DataFrame, class_sizes: dict[int, int], size: int
) -> pa.Table:
    """Return the buckets most indicative of toxicity, with their evidence and document frequency.

    Evidence is the standardised difference between the classes' mean square-root term frequencies.
    Frequency is used rather than presence: a long text has many n-grams by chance, but a toxic one
    repeats its insults. Square roots are summed as integers, so row order cannot change the result.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, NUM_BUCKETS), np.int64)
        *sums_by_label, sum_squares, doc_freqs = sums
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    _, buckets, term_freqs = _subword_frequencies(texts)
                    sqrt_freqs = np.rint(np.sqrt(term_freqs) * _SQRT_SCALE).astype(
                        np.int64
                    )
                    np.add.at(sums_by_label[label], buckets, sqrt_freqs)
                    np.add.at(sum_squares, buckets, sqrt_freqs**2)
                    np.add.at(doc_freqs, buckets, 1)
        seen_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch([seen_buckets, *sums[:, seen_buckets]], columns)

    columns = ["bucket", "clean", "toxic", "squares", "texts"]
    clean = F.sum("clean")
    toxic = F.sum("toxic")
    count = sum(class_sizes.values())
    sum_squares = F.sum("squares") + _CHANCE_SHARE * _SQRT_SCALE**2
    stddev = F.sqrt(sum_squares / count - ((clean + toxic) / count) ** 2)
    evidence = (
        F.greatest(toxic / class_sizes[1] - clean / class_sizes[0], F.lit(0.0)) / stddev
    )
    return (
        examples.mapInArrow(
            compute_partial_sums, ", ".join(f"{name} long" for name in columns)
        )
        .groupBy("bucket")
        .agg(evidence.alias("evidence"), F.sum("texts").alias("texts"))
        .orderBy(F.desc("evidence"), "bucket")
        .limit(size)
        .toArrow()
    )


def _subword_frequencies(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, bucket and relative frequency within that text."""
    text_ids, buckets, counts = subword_counts(texts)
    return text_ids, buckets, counts / np.bincount(text_ids, counts)[text_ids]


def _build_ngram_bags(
    examples: DataFrame, vocabulary: np.ndarray, sample_size: int
) -> pa.ListArray:
    """Sample texts by hash and return each vocabulary entry's fraction of all n-grams per text."""

    def build_bags(texts: list[bytes]) -> pa.Array:
        text_ids, buckets, term_freqs = _subword_frequencies(texts)
        vocab_ids = pc.index_in(buckets, pa.array(vocabulary))
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        entries = records(
            entry=vocab_ids.drop_null(), share=term_freqs[in_vocab].astype(np.float32)
        )
        return to_list_array(
            entries, np.bincount(text_ids[in_vocab], minlength=len(texts))
        )

    bag = map_texts(
        build_bags, F.col("text"), "array<struct<entry: int, share: float>>"
    )
    hashed_df = examples.withColumn("draw", F.xxhash64("text"))
    max_hash = (
        hashed_df.select("draw")
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    bags = (
        hashed_df.filter(F.col("draw") <= max_hash)
        .select("draw", bag.alias("bag"))
        .toArrow()
    )
    return bags.sort_by("draw")["bag"].combine_chunks()


def _train(
    bags: list[pa.ListArray], evidence: np.ndarray, config: TrainingConfig
) -> list[np.ndarray]:
    """Fit the embeddings, output weights and bias by minimising cross-entropy with Adam.

    Plain Adam would update noisy n-grams as fast as informative ones and overfit a small sample.
    Each embedding's learning rate therefore scales with the cube of its evidence.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((len(evidence), config.dimensions), np.float32)
    output = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    lr_scales = [(evidence[:, np.newaxis] / evidence.max(initial=1e-12)) ** 3, 1.0, 1.0]
    optimisers = [_Adam(values) for values in (embeddings, output, bias)]
    targets = np.repeat(np.eye(2, dtype=np.float32), config.batch_per_label, axis=0)

    for step in range(config.steps):
        batch = pa.concat_arrays(
            [
                rows.take(rng.integers(len(rows), size=config.batch_per_label))
                for rows in bags
            ]
        )
        vocab_ids, term_freqs = (
            field.to_numpy() for field in batch.flatten().flatten()
        )
        features = np.zeros((len(batch), len(evidence)), np.float32)
        features[batch.value_parent_indices().to_numpy(), vocab_ids] = term_freqs

        averages = features @ embeddings
        error = (softmax(averages @ output + bias) - targets) / len(batch)
        gradients = [
            features.T @ (error @ output.T),
            averages.T @ error,
            error.sum(axis=0),
        ]
        learning_rate = config.learning_rate * (1 - step / config.steps)
        for optimiser, gradient, lr_scale in zip(
            optimisers, gradients, lr_scales, strict=True
        ):
            optimiser.step(gradient, learning_rate * lr_scale)
    return [embeddings, output, bias]


class _Adam:
    """Adam optimiser that updates an array in place (Kingma and Ba 2015)."""

    def __init__(self, values: np.ndarray):
        self.values, self.steps = values, 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def step(self, gradient: np.ndarray, learning_rate) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        rms = np.sqrt(self.square / (1 - 0.999**self.steps)) + 1e-12
        self.values -= learning_rate * self.mean / (1 - 0.9**self.steps) / rms
