"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Duplicate groups are the connected components of the document similarity graph. Finding them does
not require every edge, so redundant comparisons are skipped:

1. Link documents with identical shingle sets and keep one representative per set.
2. Verify a spanning forest of the best candidate pairs in each MinHash bucket.
3. Exhaustively search buckets that still span multiple components for cross-component edges. In
   buckets skewed by a common passage, shingle counts are used to prune most members first.

Every edge is verified against the full shingle sets, and no within-bucket edge that would change a
group is missed. After sketching, text is only needed for documents that share a bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm import tiles
from dewline.llm.components import connected_components
from dewline.llm.joins import (
    document_key,
    join_groups,
    prepare_join_side,
    materialize_and_count,
    exclude_documents,
)
from dewline.llm.minhash import CirculantMinHash
from dewline.session import materialize

BLOCK_SIZE = 1024


def find_duplicate_groups(
    documents: DataFrame,
    minhash: CirculantMinHash = CirculantMinHash(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The document with the smallest id in each group is kept, and its id is the ``component_id``.
    Null ids sort last and ties are broken by text hash; exact copies of the kept row are also
    marked as kept. Texts with no words are never grouped. ``block_size`` limits the work per task
    and does not affect the result.
    """
    groups = _assign_groups(documents, minhash, block_size)
    return groups.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    minhash: CirculantMinHash = CirculantMinHash(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Deduplicate to one unchanged row per group, also dropping exact copies of that row.

    Texts with no words are always retained.
    """
    groups = _assign_groups(documents, minhash, block_size).filter("is_linked")
    key_counts, _ = materialize_and_count(groups.groupBy("key", "kept").count())
    unique_df = exclude_documents(documents, key_counts.filter("count > 1 OR NOT kept"))
    duplicate_keys = key_counts.filter("count > 1 AND kept").select("key")
    if duplicate_keys.isEmpty():
        return unique_df
    keyed_df = documents.select(
        document_key(documents).alias("key"), F.struct("*").alias("row")
    )
    first_row = F.min_by("row", F.to_json("row")).alias("row")
    deduplicated_df = (
        keyed_df.join(prepare_join_side(duplicate_keys), "key")
        .groupBy("key")
        .agg(first_row)
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _assign_groups(
    documents: DataFrame, minhash: CirculantMinHash, block_size: int
) -> DataFrame:
    texts = documents.select(document_key(documents).alias("key"), "text")
    sketches = materialize(
        texts.select("key", minhash.sketch(F.col("text")).alias("sketch")).select(
            "key", "sketch.*", F.monotonically_increasing_id().alias("node")
        )
    )
    nonempty_sketches = sketches.filter("n_shingles > 0")
    exact_edges = materialize(_exact_duplicate_edges(nonempty_sketches))
    distinct_sketches = nonempty_sketches.join(
        prepare_join_side(exact_edges.select("node")), "node", "left_anti"
    )
    edges = exact_edges.union(
        _similarity_edges(distinct_sketches, texts, minhash, block_size)
    )

    nodes = sketches.select("node", "key", "n_shingles")
    nodes, _ = materialize_and_count(
        nodes.join(connected_components(edges), "node", "left")
    )
    linked_nodes = nodes.filter("root IS NOT NULL")
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    representatives = linked_nodes.groupBy("root").agg(
        min_key.alias("keeper"), F.count("*").alias("n")
    )
    isolated_nodes = nodes.filter("root IS NULL").withColumn("keeper", F.col("key"))
    return isolated_nodes.unionByName(
        join_groups(linked_nodes, representatives, "root").drop("n")
    ).select(
        "key",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
        F.isnotnull("root").alias("is_linked"),
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest node with the same shingle set."""
    nodes = sketches.select("set_hash", "node")
    hash_groups = nodes.groupBy("set_hash").agg(
        F.min("node").alias("other"), F.count("*").alias("n")
    )
    edges = join_groups(nodes, hash_groups.filter("n > 1"), "set_hash")
    return edges.filter("node != other").select("node", "other")


def _similarity_edges(
    sketches: DataFrame, texts: DataFrame, minhash: CirculantMinHash, block_size: int
) -> DataFrame:
    """Return edges that connect distinct shingle sets iff a path of verified pairs connects them."""
    memberships = materialize(_find_candidate_buckets(sketches, block_size))
    candidates = sketches.join(
        prepare_join_side(memberships.select("node").distinct()), "node"
    )
    members = memberships.join(
        candidates.select("node", "n_shingles", "parity"), "node"
    )
    texts = materialize(
        texts.join(prepare_join_side(candidates.select("key", "node")), "key").drop(
            "key"
        )
    )

    spanning_pairs, _ = materialize_and_count(
        tiles.spanning_pairs(members, minhash, block_size)
    )
    components = connected_components(
        _verify_candidate_pairs(spanning_pairs, texts, minhash)
    )
    members_with_root = members.join(components, "node", "left")
    members_with_root = materialize(
        members_with_root.withColumn("root", F.coalesce("root", "node"))
    )

    eligible_members = _prune_skewed_buckets(
        members_with_root, texts, minhash, block_size
    )
    bridging_pairs = tiles.bridging_pairs(eligible_members, minhash, block_size)
    unverified_pairs, unverified_count = materialize_and_count(
        bridging_pairs.join(spanning_pairs, ["node", "other"], "left_anti")
    )
    if not unverified_count:
        return components
    endpoints = unverified_pairs.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    return components.union(
        _verify_candidate_pairs(
            unverified_pairs, texts.join(prepare_join_side(endpoints), "node"), minhash
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    """Return the pairs whose texts meet the Jaccard similarity threshold."""
    texts = texts.select("node", "text")
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    is_similar = minhash.are_similar(F.col("text"), F.col("other_text")).alias(
        "similar"
    )
    return (
        materialize(text_pairs.select("node", "other", is_similar))
        .filter("similar")
        .drop("similar")
    )


def _find_candidate_buckets(sketches: DataFrame, block_size: int) -> DataFrame:
    """Return the memberships of buckets with more than one member.

    Buckets that fit in a single block are deduplicated by member set.
    """
    memberships = sketches.select("node", F.explode("buckets").alias("bucket"))
    buckets = memberships.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members_hash")
    )
    dedup_key = F.when(F.col("n") <= block_size, F.col("members_hash")).otherwise(
        F.col("bucket")
    )
    candidate_buckets = (
        buckets.filter("n > 1")
        .groupBy("n", dedup_key)
        .agg(F.min("bucket").alias("bucket"))
    )
    return join_groups(memberships, candidate_buckets.select("bucket", "n"), "bucket")


def _prune_skewed_buckets(
    members: DataFrame, texts: DataFrame, minhash: CirculantMinHash, block_size: int
) -> DataFrame:
    """Prune buckets with more than ``block_size`` members outside their largest component.

    A shingle is *exclusive* if it occurs in only one component across these buckets, so it lowers
    the similarity of any cross-component pair. Members with too many exclusive shingles to reach
    the threshold are dropped from these buckets. Members whose exclusive shingles exceed half the
    allowed difference for a pair are flagged ``is_remote``.
    """
    members = members.drop("n").withColumn("is_remote", F.lit(False))
    skewed_buckets = tiles.find_multi_component_buckets(members).filter(
        F.expr("n - main.size") > block_size
    )
    skewed_buckets = prepare_join_side(skewed_buckets.select("bucket"))
    if skewed_buckets.isEmpty():
        return members

    skewed_members = members.join(skewed_buckets, "bucket")
    member_texts = texts.join(
        prepare_join_side(skewed_members.select("node", "root").distinct()), "node"
    )
    shingle = F.explode(minhash.shingles(F.col("text"))).alias("shingle")
    shingles = materialize(member_texts.select("node", "root", shingle))
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), (F.min("root") < F.max("root")).alias("is_shared")
    )
    shared_counts = (
        join_groups(shingles, shingle_stats.filter("is_shared"), "shingle")
        .groupBy("node")
        .count()
    )

    numerator, denominator = minhash.threshold_ratio
    n_shingles = F.col("n_shingles")
    n_exclusive = F.col("n_shingles") - F.col("count")
    eligible_members = (
        skewed_members.join(shared_counts, "node")
        .filter(n_exclusive * denominator <= n_shingles * (denominator - numerator))
        .withColumn(
            "is_remote",
            n_exclusive * (denominator + numerator)
            > n_shingles * (denominator - numerator),
        )
    )
    unskewed_members = members.join(skewed_buckets, "bucket", "left_anti")
    return materialize(unskewed_members.unionByName(eligible_members.drop("count")))
