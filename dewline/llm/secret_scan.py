"""Detect credentials in text using known patterns and randomness tests.

Only built-in Spark functions are used. Texts are scanned once and never shuffled. Only match
positions and test results are materialized, never the secrets themselves, and documents with no
matches bypass all shuffles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.llm.randomness import with_randomness_p_value, with_is_random
from dewline.session import materialize


@dataclass(frozen=True)
class SecretPattern:
    """A regex that detects one kind of secret using leftmost, non-overlapping matches.

    A match is dropped if its capture group ``group`` is shorter than ``min_length``. The reported
    span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Match runs of encoding symbols. Very long runs are tested in chunks, with any short remainder
# appended to the last chunk.
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_RANDOM_TOKEN_PATTERN = SecretPattern(
    "random",
    f"{_TOKEN_CHAR_PATTERN}{{20,4096}}+(?:{_TOKEN_CHAR_PATTERN}{{1,19}}+(?!{_TOKEN_CHAR_PATTERN}))?",
)
_WORD_OR_NUMBER_PATTERN = r"\A(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)\z"


def find_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    false_discovery_rate: float = 0.02,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``(kind, start, end)`` structs.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start
    offset, then by the order of ``patterns``. Null texts have no spans.

    Strings of 20 or more encoding symbols that are not contained in another span are reported with
    kind ``random``. Plain words and numbers are excluded, and other candidates are discarded only
    if they fail the randomness tests. The expected fraction of real keys among the discarded
    candidates is at most ``false_discovery_rate``.
    """
    all_patterns = [*patterns, _RANDOM_TOKEN_PATTERN]
    is_random_candidate = F.col("rank") == len(patterns)
    match_array = F.concat(
        *(
            _find_matches(secret_pattern, rank)
            for rank, secret_pattern in enumerate(all_patterns)
        )
    )
    indexed_df = documents.select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row")
    )
    matches = indexed_df.select("doc_id", "row", F.inline_outer(match_array))
    token = F.when(
        is_random_candidate & ~F.col("match").rlike(_WORD_OR_NUMBER_PATTERN),
        F.col("match"),
    )
    scored_df = with_randomness_p_value(matches, token).withColumn(
        "length", F.length("match")
    )
    scored_df = materialize(scored_df.drop("match"))

    classified_df = with_is_random(
        scored_df.filter("rank IS NOT NULL"), F.col("length"), false_discovery_rate
    )
    pattern_window = Window.partitionBy("row", "rank").orderBy("number")
    document_window = Window.partitionBy("row").orderBy("start", "rank")
    max_known_end = F.max(
        F.when(~is_random_candidate & F.col("valid"), F.col("end"))
    ).over(document_window)
    is_uncovered_random = F.col("is_random") & (
        F.coalesce(max_known_end, F.lit(0)) < F.col("end")
    )
    spans_df = (
        classified_df.repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(pattern_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "is_secret",
            F.when(is_random_candidate, is_uncovered_random).otherwise(F.col("valid")),
        )
    )

    def resolve_kind(span: Column) -> Column:
        kind = F.lit([secret_pattern.kind for secret_pattern in all_patterns])[
            span["rank"]
        ]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    ranked_spans = F.collect_list(
        F.when(F.col("is_secret"), F.struct("start", "rank", "end"))
    )
    spans = F.transform(F.sort_array(ranked_spans), resolve_kind)
    matched_df = spans_df.groupBy("row", "doc_id").agg(spans.alias("spans")).drop("row")
    return matched_df.union(
        scored_df.filter("rank IS NULL").select("doc_id", F.array())
    )


def _find_matches(secret_pattern: SecretPattern, rank: int) -> Column:
    """Return a pattern's matches in order, each with the length of the preceding gap.

    Spark does not return offsets for all matches, so the gaps come from splitting on the pattern.
    """

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = (
            F.regexp_extract(match, secret_pattern.pattern, secret_pattern.group)
            if secret_pattern.group
            else match
        )
        is_valid = F.length(value) >= secret_pattern.min_length
        return F.struct(
            match.alias("match"), F.length(gap).alias("gap"), is_valid.alias("valid")
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split("text", secret_pattern.pattern), 1, F.size(matches))
        return F.transform(
            F.zip_with(matches, gaps, build_match_struct),
            lambda match, i: match.withField("rank", F.lit(rank)).withField(
                "number", i
            ),
        )

    # Wrap the matches in an array so the regex search runs once and only matching texts are split.
    wrapped_matches = F.array(
        F.regexp_extract_all("text", F.lit(secret_pattern.pattern), 0)
    )
    return F.flatten(
        F.transform(
            F.filter(wrapped_matches, lambda matches: F.size(matches) > 0),
            annotate_matches,
        )
    )
