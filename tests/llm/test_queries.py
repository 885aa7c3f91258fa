"""Tests for the built-in corpus queries on the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from dewline.llm import queries, queries_sql
from dewline.llm.corpus import MIXTURE, SCHEMAS
from tests.compare import assert_same_rows, to_pandas
from tests.llm.samples import write_corpus, get_sample_dir


def join_result_to_sample_table(
    query, spark, table_name, scale="sf0.001"
) -> pd.DataFrame:
    """Run a query on the sample data and left-join its result onto the named sample table."""
    input_pdf = pd.read_parquet(f"{get_sample_dir(scale)}/{table_name}.parquet")
    result_pdf = to_pandas(query(spark, get_sample_dir(scale)))
    return input_pdf.merge(
        result_pdf, "left", input_pdf.columns[0], suffixes=("_given", "")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.collapsed_chats, queries_sql.COLLAPSED_CHATS),
    ],
    ids=["contamination", "near_duplicates", "chats"],
)
def test_query_matches_reference_sql(spark, query, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{get_sample_dir()}/{name}.parquet").create_view(
                name
            )
        expected_pdf = connection.sql(statement).to_arrow_table().to_pandas()
    assert_same_rows(to_pandas(query(spark, get_sample_dir())), expected_pdf)


def test_shards_are_balanced_by_byte_size(spark):
    pdf = join_result_to_sample_table(queries.hilbert_shards, spark, "documents")
    encoded = pdf.text.str.encode("utf-8")
    assert pdf["size"].equals(encoded.map(len) + 1)
    assert pdf.text_crc32.equals(encoded.map(zlib.crc32))
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(8))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= pdf["size"].max()


def test_page_language_matches_url_path(spark):
    pdf = join_result_to_sample_table(queries.page_languages, spark, "pages")
    assert (pdf.lang == pdf.url.str.split("/").str[3]).mean() > 0.97
    assert pdf.host.equals(pdf.url.str.split("/").str[2].str.lower())


def test_sections_cover_full_text(spark):
    pdf = join_result_to_sample_table(queries.section_token_counts, spark, "documents")
    assert pdf.groupby("doc_id").end.transform("max").equals(pdf.text.str.len())
    assert pdf.groupby("doc_id").n_tokens.transform("sum").equals(pdf.doc_tokens)
    assert pdf.n_crossing.sum() > 0


def test_quality_predictions_match_unseen_labels(spark):
    pdf = join_result_to_sample_table(
        queries.quality_verdicts, spark, "labels", "sf0.01"
    )
    assert not pdf[pdf.base_failed].kept.any()
    pass_rates = pdf[~pdf.base_failed].groupby("quality_given").kept.mean()
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.98


def test_secret_spans_are_counted_and_hashed(spark, tmp_path):
    # These credentials are fake.
    text = f"token={'0f' * 12} AKIA{'Z' * 16} q7Xp2LmV9tRz4KcW1bNy8HdJ"
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, text, "en", "a", 0), (2, *[None] * 4)]
    )
    pattern_spans = "assign:0:30,hex:6:30,access:31:51"
    assert sorted(map(tuple, queries.secret_spans(spark, corpus_dir).collect())) == [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},random:52:76",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_toxicity_predictions_stay_accurate_with_flipped_held_out_labels(
    spark, tmp_path
):
    labels_pdf = pd.read_parquet(f"{get_sample_dir('sf0.1')}/labels.parquet")
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    flipped_pdf = labels_pdf.assign(
        toxic=labels_pdf.toxic.where(~is_held_out, 1 - labels_pdf.toxic)
    )
    flipped_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{get_sample_dir('sf0.1')}/documents.parquet"
    )

    pdf = labels_pdf.merge(
        to_pandas(queries.toxicity_scores(spark, str(tmp_path))), "left"
    )
    assert pdf.held_out.equals(is_held_out)
    positive_rates = pdf[is_held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.85


def test_default_mixture_meets_target_shares(spark):
    pdf = join_result_to_sample_table(
        queries.mixture_rates, spark, "documents", "sf0.01"
    )
    memberships = pdf[[f"share_{domain}" for domain in MIXTURE.weights]].to_numpy()
    actual_shares = np.average(
        memberships * pdf[["rate"]].to_numpy(), axis=0, weights=pdf.n_tokens
    )
    assert actual_shares == pytest.approx(list(MIXTURE.weights.values()), abs=0.005)
