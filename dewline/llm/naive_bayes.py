"""Multinomial naive Bayes classifier over byte trigrams, trained with Spark."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.examples import sample_labelled_texts
from dewline.llm.texts import segment_indices, offsets, iter_text_batches

NUM_BUCKETS = 1 << 16
CHUNK_BYTES = 256

# Fraction of each label's probability mass spread uniformly to account for unseen trigrams.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model with sorted ``labels`` and per-label log probabilities of hashed trigrams.

    Trigrams preserve case, digits and punctuation, so the model can classify both domain and language.
    """

    labels: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: list[bytes]) -> np.ndarray:
        """Return a text-by-label matrix of log likelihoods, with zeros for empty texts."""
        scores, _, chunk_offsets = self._score_pieces(texts)
        return np.add.reduceat(scores, chunk_offsets)

    def memberships(self, texts: list[bytes]) -> np.ndarray:
        """Return a text-by-label matrix of soft memberships.

        Each row is the length-weighted mean posterior of the text's chunks under a uniform prior.
        A posterior over the whole text would saturate near 0 or 1 even for evenly mixed content.
        """
        scores, lengths, chunk_offsets = self._score_pieces(texts)
        weighted = np.add.reduceat(
            softmax(scores) * lengths[:, np.newaxis], chunk_offsets
        )
        return weighted / weighted.sum(axis=1, keepdims=True)

    def _score_pieces(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return chunk log likelihoods, chunk lengths and the index of each text's first chunk."""
        buckets, text_offsets = _hash_trigrams(texts)
        chunk_counts = -(-np.diff(text_offsets) // CHUNK_BYTES)
        text_idx, chunk_idx = segment_indices(chunk_counts)
        starts = text_offsets[text_idx] + chunk_idx * CHUNK_BYTES
        scores = np.empty((len(starts), len(self.labels)))
        for label_idx, log_probabilities in enumerate(self.log_probabilities):
            scores[:, label_idx] = np.add.reduceat(
                log_probabilities.take(buckets), starts
            )
        # Each byte appears in three trigrams, so divide by 3 to avoid overcounting it.
        return (
            scores / 3,
            np.diff(starts, append=text_offsets[-1]),
            offsets(chunk_counts)[:-1],
        )


def fit_naive_bayes(
    documents: DataFrame, labels: DataFrame, max_per_label: int = 5_000
) -> NaiveBayes:
    """Train on the full text of up to ``max_per_label`` documents per label.

    ``labels`` has the columns ``doc_id`` and ``label``. Labels with no text are omitted.
    """
    string_labels = labels.select("doc_id", F.col("label").cast("string"))
    counts = (
        sample_labelled_texts(documents, string_labels, max_per_label)
        .mapInArrow(_count_trigrams, "label string, bucket long, count long")
        .groupBy("label", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    label_names = pc.unique(counts["label"]).sort()
    count_matrix = np.zeros((len(label_names), NUM_BUCKETS))
    label_idx = pc.index_in(counts["label"], label_names).to_numpy()
    count_matrix[label_idx, counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    probabilities = (1 - _SMOOTHING) * count_matrix / count_matrix.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / NUM_BUCKETS
    # Add a sentinel bucket for text separators, which contributes nothing to the scores.
    log_probabilities = np.pad(np.log(probabilities), [(0, 0), (0, 1)])
    return NaiveBayes(label_names.to_pylist(), log_probabilities.astype(np.float32))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of log scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _hash_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and the text offsets.

    Each text is followed by one sentinel bucket as a separator.
    """
    text_offsets = offsets([len(text) + 1 for text in texts])
    data = b" ".join([b"", *texts, b"  "])
    trigrams = np.ndarray(text_offsets[-1], "<u4", data, strides=(1,)) & 0xFFFFFF
    buckets = ((trigrams * np.uint32(0x9E3779B1)) >> 16).astype(np.intp)
    buckets[text_offsets[1:] - 1] = NUM_BUCKETS
    return buckets, text_offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in pc.unique(batch["label"]):
            text_batches = iter_text_batches(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            counts = sum(
                np.bincount(_hash_trigrams(texts)[0])[:NUM_BUCKETS]
                for texts in text_batches
            )
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "count": counts[nonzero_buckets],
                }
            )
