"""Sample a bounded set of labelled texts for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.llm.joins import prepare_join_side
from dewline.session import materialize

MAX_LABELS = 256


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return distinct ``(text, label)`` rows from at most ``max_per_label`` documents per label.

    ``labels`` has the columns ``doc_id`` and ``label``; rows with a null in either are ignored.
    Sampling uses a hash of the id, so it is deterministic. Raises ``ValueError`` if there are more
    than ``MAX_LABELS`` distinct labels, since model size grows with the number of labels.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = materialize(valid_labels.groupBy("label").count())
    if label_counts.count() > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} different labels.")

    # Downsample first so the window ranks only about 2 * max_per_label rows, even for common labels.
    bucket = F.pmod(F.xxhash64("doc_id"), F.col("count"))
    candidates = (
        valid_labels.join(F.broadcast(label_counts), "label")
        .filter(bucket < 2 * max_per_label)
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy(bucket, "doc_id"))
    sampled = candidates.select("doc_id", "label", rank.alias("rank"))
    sampled = sampled.filter(F.col("rank") <= max_per_label).drop("rank")

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return materialize(
        texts.join(prepare_join_side(sampled), "doc_id").drop("doc_id").distinct()
    )
