"""Tests for the toxicity classifier on unseen texts and spellings. All samples are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline.llm.naive_bayes import softmax
from dewline.llm.subwords import subword_counts
from dewline.llm.toxicity import TrainingConfig, drop_toxic, fit_toxicity
from tests.build import table
from tests.compare import values
from tests.llm.samples import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    insulting,
    get_executed_plan,
    prose,
    add_conflicting_columns,
)

TEXTS = [insulting(i) if i % 4 == 0 else prose(i) for i in range(200)]
LABELS = [(i, int(i % 4 == 0)) for i in range(200)]
FAST_TRAINING = TrainingConfig(vocabulary_size=512, steps=200)


def labels(rows):
    return add_conflicting_columns(table("doc_id bigint, label int", rows))


def score_texts(model, texts):
    return model.probabilities([text.encode() for text in texts])


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (200, 0),
        (201, 1),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        documents([*TEXTS, None, ""]), labels(LABELS + edge_case_labels), FAST_TRAINING
    )


def test_subword_counts_match_character_ngrams_per_word():
    padded = [" a ", " bä ", " banana ", " b*d "]
    ngrams = Counter(
        w[i : i + n] for w in padded for n in (3, 4, 5) for i in range(len(w) - n + 1)
    )
    doc_indices, _, counts = subword_counts([b"", "A, BÄ  banana\nb*d".encode(), b"?!"])
    assert set(doc_indices) == {1} and sorted(counts) == sorted(ngrams.values())


def test_generalizes_to_unseen_texts_and_misspellings(model):
    misspelled = "idiiot m0ron stuupid looser pathet1c".split()
    assert score_texts(model, map(prose, range(1000, 1100))).max() < 0.5
    assert score_texts(model, map(insulting, range(1000, 1100))).min() > 0.5
    assert (
        np.mean(
            score_texts(model, (insulting(i, misspelled) for i in range(1000, 1100)))
            > 0.5
        )
        > 0.8
    )


def test_learns_insults_that_also_appear_in_every_long_clean_text():
    clean_texts = [" ".join([prose(i, 3000), *INSULTS]) for i in range(20)]
    texts = [*clean_texts, *map(insulting, range(20, 30))]
    classifier = fit_toxicity(
        documents(texts), labels([(i, int(i >= 20)) for i in range(30)]), FAST_TRAINING
    )
    assert score_texts(classifier, map(insulting, range(1000, 1050))).min() > 0.5
    assert (
        score_texts(classifier, [*clean_texts, *map(prose, range(1000, 1050))]).max()
        < 0.5
    )


def test_score_is_softmax_of_projected_mean_embedding(model):
    text = prose(7, 40) + " loser"
    _, buckets, counts = subword_counts([text.encode()])
    embeddings = dict(zip(model.vocabulary, model.embeddings, strict=True))
    embedding_sum = sum(
        n * embeddings.get(bucket, 0) for bucket, n in zip(buckets, counts, strict=True)
    )
    expected = softmax(
        np.array([embedding_sum / counts.sum() @ model.output + model.bias])
    )[0, 1]
    assert score_texts(model, ["idiot", text, "moron"])[1] == pytest.approx(
        expected, rel=1e-3
    )


def test_handles_edge_case_rows_and_long_text_with_toxic_suffix(model):
    toxic_suffix_text = prose(1, 20_000) + " stupid idiot" * 1000
    rows = [
        *EDGE_CASE_TEXTS,
        (None, prose(2)),
        (10, toxic_suffix_text),
        *[(11, insulting(3))] * 2,
    ]
    docs_df = documents(rows)
    scores = values(docs_df.select("doc_id", model.score(F.col("text")).alias("score")))
    assert scores[:3] == [(0, 0), (1, 0), (2, 0)] and all(
        0 <= s <= 1 for _, s in scores
    )

    filtered_df = drop_toxic(docs_df, model)
    assert values(filtered_df) == values(documents(rows[:-3]))
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert drop_toxic(documents([]), model).isEmpty()


def test_capped_fit_is_independent_of_partitioning():
    capped_config = TrainingConfig(
        max_per_label=40, max_entries=2000, vocabulary_size=256, steps=200
    )
    single_partition_model, multi_partition_model = (
        fit_toxicity(
            documents(TEXTS).repartition(num_partitions), labels(LABELS), capped_config
        )
        for num_partitions in (1, 3)
    )
    assert np.array_equal(
        single_partition_model.embeddings, multi_partition_model.embeddings
    )
    assert (
        score_texts(single_partition_model, [prose(500), insulting(500)]) > 0.5
    ).tolist() == [False, True]


@pytest.mark.parametrize("known", [[], [(0, 1)]])
def test_scores_are_zero_when_a_training_class_is_missing(known):
    assert score_texts(
        fit_toxicity(documents(TEXTS), labels(known)), TEXTS[:2]
    ).tolist() == [0, 0]
