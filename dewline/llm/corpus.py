"""Read the tables in a corpus directory and train models on them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm.mixing import MixtureConfig
from dewline.llm.naive_bayes import NaiveBayes, fit_naive_bayes
from dewline.llm.toxicity import ToxicityModel, fit_toxicity

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Each task holds several off-heap copies of a batch, and larger batches are no faster on text.
ARROW_BATCH_BYTES = 4 << 20

LOW_QUALITY = "low_quality"

# Default mixture: upsample underrepresented languages and downsample low-quality text.
MIXTURE = MixtureConfig(
    {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.14, LOW_QUALITY: 0.04}
)

SHARD_COUNT = 8
SHARD_DIMENSIONS = ("source", "lang", "n_chars")


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set used to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus one separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class Corpus:
    """A directory with a ``<table>.parquet`` file or subdirectory for each table in ``SCHEMAS``.

    Creating an instance sets the session's Arrow batch limit to ``ARROW_BATCH_BYTES`` if unset.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self):
        config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
        if self.spark.conf.get(config_key, None) is None:
            self.spark.conf.set(config_key, ARROW_BATCH_BYTES)

    def table(self, name: str) -> DataFrame:
        """Read a full corpus table by name."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def toxicity_model(self) -> ToxicityModel:
        """Train a toxicity classifier on the labelled documents, excluding the holdout set."""
        documents = self.table("documents")
        labels = self.table("labels").filter(~is_held_out())
        return fit_toxicity(
            documents, labels.select("doc_id", F.col("toxic").alias("label"))
        )

    def language_model(self) -> NaiveBayes:
        """Train a language classifier on the documents whose language is known."""
        documents = self.table("documents")
        return fit_naive_bayes(
            documents, documents.select("doc_id", F.col("lang").alias("label"))
        )

    def domain_model(self) -> NaiveBayes:
        """Train a classifier for the ``MIXTURE`` domains on the labelled documents.

        High-quality documents are labelled by language, and low-quality ones as ``LOW_QUALITY``.
        """
        documents = self.table("documents")
        quality_labels = self.table("labels").select("doc_id", "quality")
        quality = F.col("quality")
        domain = F.when(quality == 0, LOW_QUALITY).when(quality == 1, F.col("lang"))
        labels = quality_labels.join(documents.select("doc_id", "lang"), "doc_id")
        labels = labels.select("doc_id", domain.alias("label"))
        return fit_naive_bayes(
            documents, labels.filter(F.col("label").isin(*MIXTURE.weights))
        )
