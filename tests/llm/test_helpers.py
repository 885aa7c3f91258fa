"""Tests for the shared text batching, join, sampling, Bloom filter and graph helpers."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dewline.llm import bloom, examples, joins
from dewline.llm.components import connected_components
from dewline.llm.texts import (
    TEXT_BATCH_BYTES,
    WHITE_SPACE,
    WordBatch,
    iter_text_batches,
    build_word_translation_table,
)
from tests.build import table
from tests.compare import values
from tests.llm.samples import documents, get_executed_plan

TEXT_FRAGMENTS = ["a", "A", "b", "ä", "\x00", " ", "\n", "\v", "abcdefgh", "12345678"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    batch = WordBatch(
        [text.encode() for text in texts],
        build_word_translation_table(WHITE_SPACE, fold_case=True),
    )
    pairs = set()
    for text, hashes in zip(texts, batch.shingles_by_text(size), strict=True):
        words = re.findall("[^ \n\v]+", text.replace("A", "a"))
        starts = range(max(len(words) - size + 1, bool(words)))
        pairs |= set(
            zip((tuple(words[i : i + size]) for i in starts), hashes, strict=True)
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash for _, hash in pairs})
    )


def test_batches_preserve_text_boundaries_and_order():
    texts = ["a", None, "b" * 2 * TEXT_BATCH_BYTES, "", "c"]
    assert list(iter_text_batches(pa.array(texts))) == [
        [b"a", b"", texts[2].encode()],
        [b"", b"c"],
    ]


def test_large_join_side_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    join_sides = [joins.prepare_join_side(spark.range(size)) for size in (10, 11)]
    has_hint = [
        "broadcast" in df._jdf.queryExecution().analyzed().toString()
        for df in join_sides
    ]
    assert has_hint == [True, False]


def test_skewed_and_regular_keys_are_joined_exactly_once(spark):
    df = spark.range(300).select("id", F.greatest("id", F.lit(100)).alias("group"))
    groups_df = df.filter("group < 290").groupBy("group").agg(F.count("*").alias("n"))
    joined_df = joins.join_groups(df, groups_df, "group", max_broadcast=5)
    assert "Union" in get_executed_plan(joined_df)
    assert values(joined_df, "id", "n") == [
        (i, 101 if i <= 100 else 1) for i in range(290)
    ]


def test_sampling_caps_each_label_and_keeps_rare_labels():
    labels = [(i, "common") for i in range(200)] + [
        (200, "rare"),
        (201, None),
        (None, "rare"),
    ]
    docs_df = documents(map(str, range(202)))
    sample_df = examples.sample_labelled_texts(
        docs_df, table("doc_id bigint, label string", labels), 20
    )
    assert values(sample_df.groupBy("label").count()) == [("common", 20), ("rare", 1)]


def test_sampling_rejects_too_many_labels(spark):
    labels_df = spark.range(examples.MAX_LABELS + 1).selectExpr(
        "id AS doc_id", "id AS label"
    )
    with pytest.raises(ValueError, match="different labels"):
        examples.sample_labelled_texts(documents([]), labels_df, 1)


@pytest.mark.parametrize(("max_bits", "most_strangers"), [(1 << 28, 5), (64, 9000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_bits, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_BITS", max_bits)
    df = spark.range(10_000).select("id", F.xxhash64("id").alias("hash"))
    hashes = df.toArrow().sort_by("id")["hash"].to_numpy().view(np.uint64)
    positives = bloom.BloomFilter.of(df.filter("id < 1000"), "hash").passing(hashes)
    assert positives[:1000].tolist() == list(range(1000))
    assert len(positives) - 1000 <= most_strangers


def test_connected_components_span_tasks_for_chain_and_star_graphs():
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (301, 300),
    ] * 2
    components_df = connected_components(
        table("a bigint, b bigint", edges), edges_per_task=80
    )
    nodes = [*range(40), *range(100, 200), 300, 301]
    assert values(components_df) == [(node, node // 100 * 100) for node in nodes]
