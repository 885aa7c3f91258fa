"""Five-stage pipeline that turns raw documents into training shards.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory containing the labels and benchmark tables. All stages except
the last preserve their input columns, regardless of name. Empty input produces empty output. Null
and empty texts are never treated as toxic, duplicate or contaminated, and each appears in the
shards exactly once. Rows with null ids or null metadata are processed like any other row.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dewline.llm import corpus
from dewline.llm.corpus import Corpus
from dewline.llm.decontamination import drop_contaminated
from dewline.llm.mixing import resample_documents
from dewline.llm.near_duplicates import drop_near_duplicates
from dewline.llm.sharding import assign_shards, write_shards
from dewline.llm.toxicity import drop_toxic
from dewline.session import build_session, materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    return drop_toxic(docs, Corpus(spark, sf_dir).toxicity_model())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of 5-word shingles, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain weights. Upsampled copies keep their id."""
    return resample_documents(
        docs, Corpus(spark, sf_dir).domain_model(), corpus.MIXTURE
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, balancing shards by bytes and keeping copies adjacent."""
    return assign_shards(
        docs, corpus.SHARD_DIMENSIONS, corpus.SHARD_COUNT, corpus.stored_size()
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the shards and their manifest, and clean up intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        write_shards(
            run(spark, options.corpus), corpus.SHARD_DIMENSIONS, options.output
        )


if __name__ == "__main__":
    main()
