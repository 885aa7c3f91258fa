"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

A *passage* is a window of consecutive words from a benchmark item, represented as a set of
positional shingles. It matches a document if a document window of the same length contains a given
fraction of that set. If ``needed`` of ``m`` shingles must match, then at least one of any
``m - needed + 1`` must match. The join therefore uses only that many per passage, its *prefix*,
choosing those that are rarest in the corpus (Chaudhuri et al. 2006; Xiao et al. 2008).

The corpus is scanned twice, to count and to probe, and is never shuffled. A Bloom filter drops
nearly all non-matching shingles map-side. The benchmark can be any size: Spark broadcasts the
materialized prefixes if they are small, and otherwise shuffles the probes and splits skewed
partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dewline.llm.bloom import BloomFilter
from dewline.llm.joins import document_key, exclude_documents
from dewline.llm.texts import (
    WordBatch,
    map_texts,
    iter_text_batches,
    build_word_translation_table,
)
from dewline.operators.series import with_run_numbers
from dewline.session import materialize

# Every non-alphanumeric ASCII character is a word separator.
_WORD_TABLE = build_word_translation_table(
    bytes(c for c in range(128) if not chr(c).isalnum()), fold_case=True
)

_PROBES_PER_BATCH = 10_000


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Each window of ``window_words`` consecutive words is a passage; a shorter item is a single
    passage. A ``containment`` of 1 requires an exact match; lower values allow word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and containment above 0 and at most 1."
            )


def contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``spans`` (zero-based,
    end-exclusive ranges of those words) and the sorted, distinct ``item_ids``. Texts without words
    never match. Items with a null id count towards matches but are omitted from ``item_ids``.
    """
    word_counts, matches = _find_passage_matches(documents, benchmark, config)
    doc_window = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    hits = (
        with_run_numbers(matches, doc_window, continues=F.col("start") <= prev_max_end)
        .groupBy("key", "run")
        .agg(span.alias("span"), F.collect_set("item_id").alias("item_ids"))
        .groupBy("key")
        .agg(
            F.sum(F.col("span.end") - F.col("span.start")).alias("n_hit"),
            F.sort_array(F.collect_list("span")).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    return word_counts.join(hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``documents`` that match no passage, unchanged. Empty texts are kept."""
    _, matches = _find_passage_matches(documents, benchmark, config)
    return exclude_documents(documents, matches.select("key").distinct())


def _find_passage_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of every document, and all passage matches."""
    shingles = materialize(_passage_shingles(benchmark, config))
    size_stats = (
        shingles.groupBy("shingle_words").agg(F.max(F.size("passage"))).collect()
    )
    sizes = [size for size, _ in size_stats]
    max_words = max((n for _, n in size_stats), default=0)

    frequencies = _count_shingle_frequencies(
        documents, BloomFilter.of(shingles, "shingle"), sizes
    )
    prefixes = materialize(_select_prefix_shingles(shingles, frequencies))
    probes = materialize(
        _probe_documents(
            documents, BloomFilter.of(prefixes, "shingle"), sizes, max_words
        )
    )

    start = F.col("position") - F.col("place")
    length = F.size("passage")
    candidates = (
        probes.join(prefixes, "shingle")
        .filter(F.col("n_words") >= length)
        .filter((start >= 0) & (start + length <= F.col("n_words")))
    )
    context_offset = F.least("position", F.lit(max_words)) - F.col("place")
    context = F.split(F.col("context").cast("string"), " +")
    window = F.slice(context, context_offset.cast("int") + 1, length)
    verified = candidates.filter(_count_contained_shingles(window) >= F.col("needed"))
    matches = verified.select(
        "key", "item_id", start.alias("start"), (start + length).alias("end")
    )
    return probes.filter("shingle IS NULL").select("key", "n_words"), matches


def _passage_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per passage shingle, with the number of shingles required for a match."""

    def normalise_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [text.translate(_WORD_TABLE).strip() for text in texts], pa.string()
        )

    def hash_shingles(texts: list[bytes]) -> pa.Array:
        by_text = WordBatch(texts, _WORD_TABLE).shingles_by_text(config.shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in by_text], pa.list_(pa.int64())
        )

    items = benchmark.select(
        "item_id",
        F.split(map_texts(normalise_texts, F.col("text"), "string"), " +").alias(
            "words"
        ),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - config.window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.slice("words", start, config.window_words)
    )
    passages = items.select("item_id", F.explode(windows).alias("passage")).distinct()
    hashes = map_texts(hash_shingles, F.array_join("passage", " "), "array<long>")
    min_overlap = F.ceil(F.round(F.size("hashes") * config.containment, 9))
    return passages.withColumn("hashes", hashes).select(
        "item_id",
        "passage",
        F.least(F.size("passage"), F.lit(config.shingle_words)).alias("shingle_words"),
        min_overlap.alias("needed"),
        (F.size("hashes") - min_overlap + 1).alias("prefix_size"),
        F.posexplode("hashes").alias("place", "shingle"),
    )


def _find_candidate_shingles(
    words: WordBatch, bloom_filter: BloomFilter, sizes: list[int]
) -> np.ndarray:
    """Return the shingles that pass the Bloom filter, sorted by position.

    The result has two rows: start word indices and shingle hashes.
    """
    chunks = [np.empty((2, 0), np.int64)]
    for size in sizes:
        word_idx, hashes = words.shingles(size)
        passed = bloom_filter.passing(hashes)
        chunks.append(np.stack([word_idx[passed], hashes[passed].view(np.int64)]))
    candidates = np.hstack(chunks)
    return candidates[:, np.argsort(candidates[0])]


def _count_shingle_frequencies(
    documents: DataFrame, bloom_filter: BloomFilter, sizes: list[int]
) -> DataFrame:
    """Count corpus-wide occurrences of each shingle that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_batches(batch["text"]):
                _, hashes = _find_candidate_shingles(
                    WordBatch(texts, _WORD_TABLE), bloom_filter, sizes
                )
                yield pa.record_batch(
                    list(np.unique_counts(hashes)), ["shingle", "frequency"]
                )

    counts = documents.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each passage's rarest shingles, then drop those absent from the corpus."""
    by_frequency = Window.partitionBy("item_id", "passage").orderBy(
        "frequency", "shingle", "place"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(
            (F.col("rank") <= F.col("prefix_size")) & F.col("frequency").isNotNull()
        )
        .select("shingle", "place", "item_id", "passage", "shingle_words", "needed")
    )


def _probe_documents(
    documents: DataFrame, bloom_filter: BloomFilter, sizes: list[int], radius: int
) -> DataFrame:
    """Emit one null-shingle row per document, plus one row per shingle passing the Bloom filter.

    A shingle's ``context`` holds up to ``radius`` words on either side of its start position.
    """

    def probe_batch(keys: pa.Array, words: WordBatch) -> Iterator[list]:
        null_cols = [
            pa.nulls(len(keys), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.binary())
        ]
        yield [keys, words.counts, *null_cols]
        candidates = _find_candidate_shingles(words, bloom_filter, sizes)
        for offset in range(0, candidates.shape[1], _PROBES_PER_BATCH):
            word_idx, hashes = candidates[:, offset : offset + _PROBES_PER_BATCH]
            doc_idx = words.owner[word_idx]
            starts = words.starts[np.maximum(word_idx - radius, words.bounds[doc_idx])]
            ends = words.ends[
                np.minimum(word_idx + radius, words.bounds[doc_idx + 1]) - 1
            ]
            context = pa.array(
                [words.data[span] for span in map(slice, starts, ends)], pa.binary()
            )
            position = word_idx - words.bounds[doc_idx]
            yield [keys.take(doc_idx), words.counts[doc_idx], hashes, position, context]

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"]
            for texts in iter_text_batches(batch["text"]):
                for columns in probe_batch(
                    keys[: len(texts)], WordBatch(texts, _WORD_TABLE)
                ):
                    yield pa.record_batch(columns, schema.names)
                keys = keys[len(texts) :]

    keyed_docs = documents.select(document_key(documents).alias("key"), "text")
    probe_fields = StructType.fromDDL(
        "n_words long, shingle long, position long, context binary"
    )
    schema = StructType([keyed_docs.schema["key"], *probe_fields])
    return keyed_docs.mapInArrow(probe_partition, schema)


def _count_contained_shingles(window: Column) -> Column:
    """Count the passage's shingles that match ``window`` word for word at the same position."""

    def accumulate(acc: Column, is_match: Column) -> Column:
        streak = F.when(is_match, acc["streak"] + 1).otherwise(0)
        increment = (streak >= F.col("shingle_words")).cast("int")
        return F.struct(
            streak.alias("streak"), (acc["found"] + increment).alias("found")
        )

    word_matches = F.zip_with(
        "passage", window, lambda expected, actual: expected == actual
    )
    initial = F.struct(F.lit(0).alias("streak"), F.lit(0).alias("found"))
    return F.aggregate(word_matches, initial, accumulate)["found"]
