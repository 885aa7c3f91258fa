"""Tests that the prefix-filtered join matches a brute-force comparison of windows and passages."""

import random
import re

import pytest

from dewline.llm.decontamination import MatchConfig, contamination, drop_contaminated
from tests.build import table
from tests.compare import values
from tests.llm.samples import EDGE_CASE_TEXTS, documents, add_conflicting_columns, words

BENCHMARK_ITEM = words("item", 14)


def benchmark(*items):
    return add_conflicting_columns(table("item_id bigint, text string", items))


def split(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, items, config):
    doc_words = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, split(item)) for item_id, item in items):
        window_size = min(len(item), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item) - window_size + 1 if item else 0):
            for start in range(len(doc_words) - window_size + 1):
                window, passage = (
                    doc_words[start : start + window_size],
                    item[item_start : item_start + window_size],
                )
                n_matches = sum(
                    window[i : i + shingle_size] == passage[i : i + shingle_size]
                    for i in offsets
                )
                if n_matches >= config.containment * len(offsets):
                    hit_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(item_ids)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(8, 2, containment=0.7)]
)
def test_matches_brute_force_on_small_vocabulary(matching):
    rng = random.Random(5)

    def make_text(count):
        return " ".join(rng.choices(["a", "B,", "c", "é"], [8, 8, 2, 0.2], k=count))

    items = [
        *enumerate(map(make_text, [30, 12, 11, 10, 9, 6])),
        (6, "é"),
        (7, "c c"),
        (7, "c a c"),
    ]
    texts = [make_text(rng.randint(0, 120)) for _ in range(60)] + [
        item for _, item in items
    ]
    result_df = contamination(
        documents(texts).repartition(3), benchmark(*items), matching
    )
    expected = [
        (i, *brute_force_contamination(text, items, matching))
        for i, text in enumerate(texts)
    ]
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_handles_edge_case_rows():
    quoted = "Intro: " + "-".join(BENCHMARK_ITEM[2:13]).upper() + "!"
    rows = [
        (20, quoted),
        (20, quoted),
        (None, "ab " * 50_000 + quoted),
        (None, "clean"),
    ]
    # Nine words are too few to match, and a ten-word window must not span adjacent documents.
    rows += [
        (21, " ".join(BENCHMARK_ITEM[:9])),
        (22, " ".join(BENCHMARK_ITEM[9:])),
        (23, "an unnamed item"),
    ]
    items = [(1, " ".join(BENCHMARK_ITEM))] * 2 + [
        (2, None),
        (3, "?!"),
        (None, "unnamed item"),
    ]
    docs_df = documents([*EDGE_CASE_TEXTS, *rows]).coalesce(1)

    result_df = contamination(docs_df, benchmark(*items))
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        *((i, len(split(text)), 0, []) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *[(20, 12, 11, [1])] * 2,
        (21, 9, 0, []),
        (22, 5, 0, []),
        (23, 3, 2, []),
        (None, 1, 0, []),
        (None, 50_012, 11, [1]),
    ]
    assert result_df.filter("doc_id = 20").first().spans == [(1, 12)]

    clean_df = drop_contaminated(docs_df, benchmark(*items))
    assert clean_df.columns == docs_df.columns
    assert [doc_id for doc_id, in values(clean_df, "doc_id")] == [
        *range(7),
        21,
        22,
        None,
    ]


def test_handles_long_item_and_long_document_repeating_short_item():
    text = " ".join(BENCHMARK_ITEM * 10_000 + ["pause"] + BENCHMARK_ITEM)
    benchmark_df = benchmark(
        (1, " ".join(BENCHMARK_ITEM)), (2, " ".join(map(str, range(30_000))))
    )
    actual = contamination(documents([text]), benchmark_df).first()
    assert actual == (0, 140_015, 140_014, [(0, 140_000), (140_001, 140_015)], [1])


def test_handles_empty_inputs():
    assert values(contamination(documents(["a b"]), benchmark())) == [(0, 2, 0, [], [])]
    assert contamination(documents([]), benchmark((1, "a b"))).isEmpty()
