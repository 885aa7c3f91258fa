"""Deduplicate cumulative conversation snapshots and render the results as training text.

A service that logs every request stores each conversation many times: after its first exchange,
after its second, and so on. Training on all of these would repeat the early turns. A rolling hash
identifies every prefix of every conversation. A conversation that is a proper prefix of another
is a snapshot and is removed with an anti-join.

Only built-in Spark functions are used. Turns are processed in bounded-size chunks and hashes are
aggregated before joining, so neither a very long conversation nor a common prefix causes
partition skew. Texts are shuffled only once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.llm.joins import prepare_join_side
from dewline.session import materialize

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed around a turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"

    def render(self, turn: Column) -> Column:
        """Render a struct with ``role`` and ``text`` fields as training text."""
        header = F.concat(
            F.lit(self.before_role), turn["role"], F.lit(self.before_text)
        )
        return F.concat(header, turn["text"], F.lit(self.after_text))


def deduplicate_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Drop prefix snapshots, keep the smallest id among exact duplicates, and render the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers only define the order.
    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (the number of identical conversations,
    including this one) and ``rendered``. Each row covers a range of ``turns_per_part`` turn
    numbers, so a typical conversation is a single row with part 0.

    Null text defaults to an empty string, a null role to ``UNKNOWN_ROLE`` and a null turn to -1.
    Duplicate rows count once, and ties on turn number are broken by digest.
    Rows with a null id form one conversation, which sorts last.
    """
    turns = _prepare_turns(turns, turns_per_part)
    prefixes = _prefix_hashes(
        materialize(turns.select("piece", "turn", "digest").distinct())
    )

    conv_key = F.struct(F.isnull("piece.conv_id"), "piece.conv_id").alias(
        "conversation"
    )
    conv_hashes = prefixes.groupBy(conv_key).agg(
        F.max_by("hash", "position").alias("hash")
    )
    distinct_convs = conv_hashes.groupBy("hash").agg(
        F.min("conversation").alias("conversation"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.select(F.col("hash_before").alias("hash")).distinct()
    maximal_convs = distinct_convs.join(proper_prefixes, "hash", "left_anti")

    retained_chunks = (
        prefixes.select(conv_key, "piece")
        .distinct()
        .join(maximal_convs, "conversation")
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "digest", "role", "text"))
    )
    rendered = F.array_join(F.transform("turns", template.render), "").alias("rendered")
    return (
        turns.join(
            prepare_join_side(retained_chunks.select("piece", "n_copies")), "piece"
        )
        .groupBy("piece", "n_copies")
        .agg(sorted_turns.alias("turns"))
        .select(
            "piece.*",
            F.size("turns").cast("long").alias("n_turns"),
            "n_copies",
            rendered,
        )
    )


def _prepare_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Fill nulls and add each turn's digest and chunk key ``piece`` (``conv_id``, ``part``)."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    part = F.call_function("div", turn, F.lit(turns_per_part))
    return turns.select(
        F.struct("conv_id", part.alias("part")).alias("piece"),
        turn.alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256).alias(
            "digest"
        ),
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's position and the 96-bit prefix hashes before and after that turn.

    A prefix's hash is the sum of its turns' hashes, each keyed by the turn's position.
    """
    numbered = _with_running_sum(turns.withColumn("one", F.lit(1)), "one", "position")
    high_bits = F.xxhash64("position", "digest")
    low_bits = F.hash("position", "digest")
    turn_hashes = numbered.withColumn(
        "term", high_bits.cast("decimal(19, 0)") * 2**32 + low_bits
    )
    prefixes = _with_running_sum(materialize(turn_hashes), "term", "hash")
    hash_before = (F.col("hash") - F.col("term")).alias("hash_before")
    return materialize(prefixes.select("piece", "position", "hash", hash_before))


def _with_running_sum(turns: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a running sum per conversation: the in-chunk sum plus the totals of preceding chunks."""
    conv_window = Window.partitionBy("piece.conv_id").orderBy("piece.part")
    preceding_sum = F.sum("subtotal").over(
        conv_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = turns.groupBy("piece").agg(F.sum(value_col).alias("subtotal"))
    offsets = subtotals.select(
        "piece", F.coalesce(preceding_sum, F.lit(0)).alias("carried")
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("piece").orderBy("turn", "digest")
    )
    return (
        turns.join(offsets, "piece")
        .withColumn(output_col, F.col("carried") + local_sum)
        .drop("carried")
    )
