"""Tests that sampling rates meet per-domain token targets, even with mixed-domain documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline.llm.mixing import (
    MixtureConfig,
    fit_rates,
    resample_documents,
    compute_mixing_rates,
)
from dewline.llm.naive_bayes import fit_naive_bayes
from tests.build import table
from tests.compare import values
from tests.llm.samples import EDGE_CASE_TEXTS, documents, get_executed_plan, prose

LABELS_SCHEMA = "doc_id bigint, label string"
LANGUAGES = ["de", "en", "fr"]


@pytest.fixture(scope="module")
def classifier(spark):
    languages = LANGUAGES * 10
    docs_df = documents(prose(i, 200, language) for i, language in enumerate(languages))
    return fit_naive_bayes(docs_df, table(LABELS_SCHEMA, enumerate(languages)))


def fit_sampling_rates(token_counts, memberships, config):
    rows = zip(token_counts, np.array(memberships, float).tolist(), strict=True)
    features_df = table("n_tokens bigint, memberships array<double>", rows).coalesce(2)
    return fit_rates(features_df, list(config.weights), config).replay(
        np.array(memberships)
    )[0]


def test_bilingual_text_has_proportional_memberships(classifier):
    english = prose("a", 300).encode()
    german = prose("b", 100, "de").encode()
    german_share = len(german) / len(english + german)
    memberships = classifier.memberships([english + german, b""])
    assert classifier.labels == LANGUAGES
    assert memberships == pytest.approx(
        np.array([[german_share, 1 - german_share, 0], [1 / 3] * 3]), abs=0.06
    )


def test_rates_match_manual_calculation():
    # The rates a and b solve 100 a + 50 b = 120 and 50 b = 80.
    rates = fit_sampling_rates(
        [100, 100], [[1, 0], [0.5, 0.5]], MixtureConfig({"x": 0.6, "y": 0.4})
    )
    assert rates == pytest.approx([0.4, 1.6], abs=1e-3)


def test_meets_targets_when_rates_hit_both_bounds():
    rng = np.random.default_rng(2)
    token_counts = rng.integers(1, 500, 400)
    memberships = rng.dirichlet([1.2, 0.4, 0.2], 400)
    # Derive the targets from rates near the bounds so that they are only just feasible.
    targets = (
        (np.where(memberships[:, 0] < 0.55, 2.9, 0.1) * token_counts)
        @ memberships
        / token_counts.sum()
    )
    config = MixtureConfig(
        dict(zip("xyz", targets, strict=True)), volume=targets.sum(), max_rate=3
    )
    rates = fit_sampling_rates(token_counts, memberships, config)
    assert (rates.min(), rates.max()) == (0, 3)
    assert (rates * token_counts) @ memberships / token_counts.sum() == pytest.approx(
        targets, abs=0.002
    )


def test_infeasible_target_is_approximated_and_logged(caplog):
    rates = fit_sampling_rates(
        [990, 10], [[1, 0], [0, 1]], MixtureConfig({"x": 1, "y": 1})
    )
    assert rates == pytest.approx([500 / 990, 4], abs=1e-3)
    assert "reach" in caplog.text


def test_mixture_meets_target_shares_with_edge_case_rows(classifier):
    languages = ["en"] * 700 + ["de"] * 200 + ["fr"] * 100
    rows = [(100 + i, prose(i, 30, language)) for i, language in enumerate(languages)]
    rows += [*enumerate(EDGE_CASE_TEXTS[:3]), (None, rows[900][1]), rows[901]]
    docs_df = documents(rows)
    config = MixtureConfig({"de": 2, "fr": 1, "unknown": 5}, volume=0.9)

    rate_rows = compute_mixing_rates(docs_df, classifier, config).collect()
    rates = {row.doc_id: row.rate for row in rate_rows}
    assert [rates[i] for i in (0, 1, 2, 100, 800, 1000, None)] == pytest.approx(
        [0.9, 0.9, 0.9, 0, 3, 3, 3], abs=0.1
    )
    assert all(abs(row.copies - row.rate) < 1 for row in rate_rows)
    assert sum(row.copies for row in rate_rows) == pytest.approx(
        0.9 * len(rows), rel=0.02
    )

    resampled_df = resample_documents(docs_df, classifier, config)
    expected = [
        (row.doc_id, dict(rows)[row.doc_id])
        for row in rate_rows
        for _ in range(row.copies)
    ]
    assert resampled_df.columns == docs_df.columns
    assert get_executed_plan(resampled_df).count("ArrowEvalPython") == 1
    assert values(resampled_df) == values(documents(expected))


def test_supports_custom_token_counts_and_long_texts(classifier):
    docs_df = documents([prose(1, 30_000), prose(2, 20, "de"), *EDGE_CASE_TEXTS[4:]])
    token_count_col = F.when(F.col("doc_id") < 2, 10 + 20 * F.col("doc_id"))
    rates_df = compute_mixing_rates(
        docs_df, classifier, MixtureConfig({"en": 1, "de": 1}), token_count_col
    )
    rates = [rate for _, rate in values(rates_df, "doc_id", "rate")]
    assert rates == pytest.approx([2, 2 / 3, 1, 1, 1], abs=0.01)


def test_handles_empty_documents_or_labels(classifier):
    assert resample_documents(
        documents([]), classifier, MixtureConfig({"en": 1})
    ).isEmpty()
    docs_df = documents(["some text", None])
    empty_model = fit_naive_bayes(docs_df, table(LABELS_SCHEMA, []))
    assert values(
        resample_documents(docs_df, empty_model, MixtureConfig({"en": 1}))
    ) == values(docs_df)
