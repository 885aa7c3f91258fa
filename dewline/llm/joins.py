"""Join helpers that limit text shuffling, check row counts before broadcasting and handle skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.session import cached, materialize

# A few dozen megabytes, for rows that hold only ids and hashes.
MAX_BROADCAST_ROWS = 500_000
MIN_ROWS_PER_FILE = 50_000


def document_key(documents: DataFrame) -> Column:
    """Build a join key from the id and text hash, since ids may be null or duplicated."""
    return F.struct(
        documents["doc_id"], F.xxhash64(documents["text"]).alias("text_hash")
    )


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a narrow DataFrame and return it with its row count.

    Partitions are coalesced according to the row count to avoid small files.
    """
    with cached(df):
        count = df.count()
        return materialize(df.coalesce(count // MIN_ROWS_PER_FILE + 1)), count


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has few enough rows."""
    materialized_df, count = materialize_and_count(df)
    return (
        F.broadcast(materialized_df) if count <= MAX_BROADCAST_ROWS else materialized_df
    )


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose :func:`document_key` is in the ``key`` column of ``excluded_keys``."""
    keys = prepare_join_side(excluded_keys.select("key"))
    return documents.join(keys, document_key(documents) == keys["key"], "left_anti")


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Inner-join ``df`` to ``groups``, which has one row per key and the key's row count, ``n``.

    If there are at most ``max_broadcast`` groups, all are broadcast. Otherwise, only groups with
    more than ``1 / max_broadcast`` of the rows are broadcast. Only rows of the remaining small
    groups are shuffled, so hot keys cannot skew the join.
    """
    groups, group_count = materialize_and_count(groups)
    if group_count <= max_broadcast:
        return df.join(F.broadcast(groups), key)
    (row_count,) = groups.agg(F.sum("n")).first()
    hot_keys = F.broadcast(groups.filter(F.col("n") > row_count / max_broadcast))
    return df.join(hot_keys, key).unionByName(
        df.join(hot_keys, key, "left_anti").join(groups, key)
    )
