"""Predefined corpus queries, each applying one operator to a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm import corpus
from dewline.llm.chat import deduplicate_conversations
from dewline.llm.corpus import Corpus
from dewline.llm.decontamination import contamination
from dewline.llm.encoders import load_encoder
from dewline.llm.language import identify_languages
from dewline.llm.minhash import CirculantMinHash
from dewline.llm.mixing import compute_mixing_rates
from dewline.llm.near_duplicates import find_duplicate_groups
from dewline.llm.quality import assess_quality
from dewline.llm.secret_scan import SECRET_PATTERNS, find_secrets
from dewline.llm.sharding import assign_shards
from dewline.llm.token_counts import prose_sections, count_section_tokens


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    tables = Corpus(spark, folder)
    contamination_df = contamination(
        tables.table("documents"), tables.table("benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight equal-sized shards, Hilbert-ordered by source, language and length.

    ``grown_shard`` is null because changing the shard count repartitions the entire curve.
    """
    documents = Corpus(spark, folder).table("documents")
    metadata_df = documents.select(
        "doc_id",
        *corpus.SHARD_DIMENSIONS,
        corpus.stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        metadata_df, corpus.SHARD_DIMENSIONS, corpus.SHARD_COUNT, F.col("size")
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each web page's language from its text, markup and URL."""
    tables = Corpus(spark, folder)
    return identify_languages(tables.table("pages"), tables.language_model())


def section_token_counts(
    spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Count tokens per document, with a breakdown by lead section and paragraphs."""
    documents = Corpus(spark, folder).table("documents")
    return count_section_tokens(
        documents, prose_sections(F.col("text")), load_encoder(vocabulary)
    )


def collapsed_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Drop conversations that are duplicates or prefixes of another and render the rest as ChatML."""
    return deduplicate_conversations(Corpus(spark, folder).table("conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents as kept if they pass the length, repetition and quality score thresholds."""
    scored_df, _ = assess_quality(Corpus(spark, folder).table("documents"))
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return scored_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    known_kinds = [secret_pattern.kind for secret_pattern in SECRET_PATTERNS]
    return find_secrets(Corpus(spark, folder).table("documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    documents = Corpus(spark, folder).table("documents")
    return find_duplicate_groups(documents, CirculantMinHash(shingle_words=2))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    tables = Corpus(spark, folder)
    documents = tables.table("documents")
    score = tables.toxicity_model().score(F.col("text")).alias("score")
    scored_df = documents.select(
        "doc_id", corpus.is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain shares, sampling rate and copy count for the default mixture."""
    tables = Corpus(spark, folder)
    documents = tables.table("documents")
    rates = compute_mixing_rates(documents, tables.domain_model(), corpus.MIXTURE)
    share_cols = [
        F.coalesce(F.col("memberships")[domain], F.lit(0.0)).alias(f"share_{domain}")
        for domain in corpus.MIXTURE.weights
    ]
    return rates.select("doc_id", "n_tokens", *share_cols, "rate", "copies")
