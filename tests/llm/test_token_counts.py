"""Tests that tokens from encoding a whole document are assigned to sections by boundary policy."""

import base64
import random

import pytest
from pyspark.sql import functions as F

from dewline.llm.encoders import RankEncoder, load_encoder
from dewline.llm.token_counts import (
    BoundaryPolicy,
    field_sections,
    prose_sections,
    count_section_tokens,
)
from tests.build import table
from tests.compare import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    add_conflicting_columns,
)

SECTIONED_DOC_SCHEMA = "doc_id bigint, parts array<struct<name: string, text: string>>"


@pytest.fixture(scope="module")
def encoder():
    return load_encoder("byte_bpe_50k.tiktoken")


def brute_force_token_counts(sections, spans, policy):
    section_by_char = [index for index, section in enumerate(sections) for _ in section]
    counts = [[0, 0] for _ in sections]
    for start, end in zip(*spans, strict=True):
        token_sections = section_by_char[start:end]
        section_by_policy = {
            BoundaryPolicy.FIRST: token_sections[0],
            BoundaryPolicy.LAST: token_sections[-1],
        }
        assigned_section = section_by_policy.get(
            policy, max(token_sections, key=token_sections.count)
        )
        counts[assigned_section][0] += 1
        counts[assigned_section][1] += len(set(token_sections)) > 1
    return counts


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("first", [2, 0, 0, 1]),
        ("last", [1, 0, 0, 2]),
        ("most_characters", [1, 0, 1, 1]),
    ],
)
def test_token_spanning_three_fields_follows_boundary_policy(rule, expected):
    vocabulary = [bytes([byte]) for byte in range(256)] + [b"ab", b"cd", b"abcd"]
    lines = [
        b"%s %d" % (base64.b64encode(token), rank)
        for rank, token in enumerate(vocabulary)
    ]
    df = table(
        "doc_id int, w string, x string, y string, z string",
        [(1, "-a", None, "bc", "d-")],
    )
    sections = field_sections(*"wxyz", separator="")
    counts_df = count_section_tokens(
        add_conflicting_columns(df), sections, RankEncoder(b"\n".join(lines)), rule
    )
    assert values(counts_df, "name", "start", "end", "n_tokens") == list(
        zip("wxyz", [0, 2, 2, 4], [2, 2, 4, 6], expected, strict=True)
    )


@pytest.mark.parametrize("rule", BoundaryPolicy)
def test_random_splits_match_reference_tokenizer_offsets(encoder, rule):
    rng = random.Random(1)
    reference_encoder = load_encoder("byte_bpe_50k.json")
    texts = [
        prose(i, 30, language) for i, language in enumerate(["en", "de", "fr"] * 5)
    ]
    texts += [EDGE_CASE_TEXTS[4], "it's <|endoftext|>  12 " + " " * 600 + "x\n\n"]
    rows, expected = [], []
    for doc_id, text in enumerate(texts):
        boundaries = sorted(rng.choices(range(len(text)), k=40))
        sections = [
            text[a:b]
            for a, b in zip([0, *boundaries], [*boundaries, None], strict=True)
        ]
        rows.append((doc_id, [("part", section) for section in sections]))
        counts = brute_force_token_counts(
            sections, reference_encoder.token_spans(text), rule
        )
        expected += [(doc_id, index, *pair) for index, pair in enumerate(counts)]
    counts_df = count_section_tokens(
        table(SECTIONED_DOC_SCHEMA, rows).coalesce(2), F.col("parts"), encoder, rule
    )
    assert values(counts_df, "doc_id", "section", "n_tokens", "n_crossing") == expected


def test_prose_sections_cover_edge_case_texts_and_sum_to_document_totals(encoder):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "\n\nOne. Two.\n\n Three", " " * 1_100_000 + "x"])
    ]
    counts_df = count_section_tokens(
        documents([*rows, (None, "Hi")]).coalesce(2),
        prose_sections(F.col("text")),
        encoder,
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    totals_df = counts_df.groupBy("doc_id", "doc_tokens").agg(
        F.sum("n_tokens"), F.expr("sum(end - start)")
    )
    assert values(totals_df) == [
        (doc_id, *[len(encoder.token_spans(text or "")[0])] * 2, len(text or ""))
        for doc_id, text in [*rows, (None, "Hi")]
    ]


def test_handles_duplicate_rows_missing_sections_and_empty_input():
    encoder = load_encoder("word_bpe_49k.json")
    rows = [(1, [("title", "A cat "), None, ("body", "sat")])] * 2 + [
        (2, []),
        (3, None),
    ]
    counts_df = count_section_tokens(
        table(SECTIONED_DOC_SCHEMA, rows).coalesce(1), F.col("parts"), encoder
    )
    assert values(counts_df, "doc_id", "section", "name", "n_tokens") == [
        *sorted([(1, 0, "title", 2), (1, 1, None, 0), (1, 2, "body", 1)] * 2),
        (2, None, None, None),
        (3, None, None, None),
    ]
    assert count_section_tokens(
        table(SECTIONED_DOC_SCHEMA, []), F.col("parts"), encoder
    ).isEmpty()
