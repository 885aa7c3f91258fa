"""Tests for exact secret spans and telling random keys from identifiers. All credentials are fake."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline.llm.randomness import ALPHABETS, with_randomness_p_value, with_is_random
from dewline.llm.secret_scan import find_secrets
from tests.build import table
from tests.compare import values
from tests.llm.samples import EDGE_CASE_TEXTS, documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
NON_SECRET_STRINGS = [
    "internationalization_localization_settings",
    "AbstractSingletonProxyFactoryBeanInitializer",
    "usr/local/share/applications/editor",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "XXXXXXXXXXXX-XXXXXXXXXXXX",
    "please-replace-me-before-you-deploy",
    "Donaudampfschifffahrtsgesellschaft",
]


def key(seed, length=32, encoding="base62"):
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def brute_force_secret_scan(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(texts):
    secrets_df = find_secrets(documents(texts)).orderBy(F.asc_nulls_last("doc_id"))
    return [[tuple(span) for span in row.spans] for row in secrets_df.collect()]


def test_pattern_spans_match_brute_force():
    fragments = ["token=", "PassWord' : \"", "api_key:", "ſecret=", "abc", " ", "😀\n"]
    fragments += ["AKIA", "A1" * 8, "0123456789ab", "secret"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=size % 25)) for size in range(300)]
    texts += [*EDGE_CASE_TEXTS, "token=token: abcdefgh", "é token=abcdef " * 5000]
    pattern_spans = [
        [span for span in doc_spans if span[0] != "random"]
        for doc_spans in spans(texts)
    ]
    assert pattern_spans == [brute_force_secret_scan(text) for text in texts]


def test_detects_random_keys_and_ignores_non_random_strings():
    keys = [
        key(i, 24 + i, encoding) for i in range(12) for encoding in list(ALPHABETS)[1:]
    ]
    actual = spans(f"😀 see {token}, twice" for token in [*NON_SECRET_STRINGS, *keys])
    assert actual[: len(NON_SECRET_STRINGS)] == [[]] * len(NON_SECRET_STRINGS)
    expected = [[("random", 6, 6 + len(token))] for token in keys]
    assert (
        np.mean(
            [
                a == b
                for a, b in zip(
                    actual[len(NON_SECRET_STRINGS) :], expected, strict=True
                )
            ]
        )
        > 0.95
    )


def test_reports_pattern_matches_once_and_preserves_edge_case_rows():
    assignment = f"token={key(1)}"
    blob = key(2, 4096 + 10, "base64")
    rows = [
        (1, assignment),
        (1, assignment),
        (2, blob),
        (3, key(3, 4096 + 30)),
        (None, key(4)),
    ]
    assert spans(rows) == [
        *[[("assign", 0, 38)]] * 2,
        [("random", 0, 4106)],
        [("random", 0, 4096), ("random", 4096, 4126)],
        [("random", 0, 32)],
    ]
    assert spans([]) == []


def test_p_values_of_random_strings_are_nearly_uniform():
    tokens = [(name, key(i, 60, name)) for name in ALPHABETS for i in range(150)]
    scored_rows = with_randomness_p_value(
        table("drawn string, token string", tokens), F.col("token")
    ).collect()
    p_values = np.array([row.p_value for row in scored_rows])
    assert np.mean([row.drawn == row.encoding for row in scored_rows]) > 0.9
    assert [np.mean(p_values < alpha) for alpha in (0.01, 0.1, 0.5)] == pytest.approx(
        [0.01, 0.1, 0.5], abs=0.06
    )


def test_applies_benjamini_hochberg_cutoff_per_length_bucket():
    # At a false discovery rate of 0.1, the cutoffs for four tests are 0.025, 0.05, 0.075 and 0.1.
    rows = [
        (20, 0.03, True),
        (20, 0.06, True),
        (20, 0.5, True),
        (31, 1.0, True),
        (25, None, None),
    ]
    rows += [(32, 0.0, False), (40, 0.06, False), (50, 0.07, False), (63, 0.5, True)]
    p_values_df = table("length int, p_value double, expected boolean", rows)
    results = values(
        with_is_random(p_values_df, F.col("length"), 0.1), "expected", "is_random"
    )
    assert len(results) == len(rows) and all(
        expected == actual for expected, actual in results
    )
