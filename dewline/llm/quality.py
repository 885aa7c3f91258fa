"""Quality filtering by weak supervision.

Requiring every heuristic to pass lets the least accurate one dominate. Instead, each rule votes
good, votes bad or abstains. Expectation-maximisation estimates rule accuracies from their
agreement, and each text is scored by its posterior probability of being good.

Texts are scanned once and only their statistics are materialized. Fitting needs only the count of
each vote pattern, so one small aggregation covers all documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from dewline.llm.text_statistics import STOP_WORDS, text_statistics
from dewline.session import materialize

# Limits the vote patterns collected and broadcast during fitting to 3 ** MAX_RULES.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL predicates on text statistics. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return ``BAD`` if ``bad`` holds, else ``GOOD`` if ``good`` holds, else ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", good="n_words >= 50", bad="n_words < 10"),
    Rule(
        "word_length",
        good="try_divide(word_chars, n_words) BETWEEN 3 AND 10",
        bad="try_divide(word_chars, n_words) NOT BETWEEN 2 AND 12",
    ),
    Rule("symbols", good="n_symbols < 0.02 * n_words", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        good="n_letters > 0.92 * word_chars",
        bad="n_letters < 0.88 * word_chars",
    ),
    Rule(
        "capitals",
        good="n_capitals < 0.1 * n_letters",
        bad="n_capitals > 0.3 * n_letters",
    ),
    Rule(
        "stop_words",
        good="n_stop_words > 0.12 * n_words",
        bad="n_words >= 30 AND n_stop_words < 0.06 * n_words",
    ),
    Rule(
        "sentences",
        good="try_divide(n_words, n_sentences) BETWEEN 4 AND 40",
        bad="n_words > 80 * (n_sentences + 1) OR n_words < 2 * n_sentences",
    ),
    Rule(
        "repeated_lines",
        good="n_lines >= 3 AND n_dup_lines < 0.1 * n_lines",
        bad="n_lines >= 3 AND n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_passages",
        good="n_repeat_words < 0.1 * n_words",
        bad="n_repeat_words > 0.3 * n_words",
    ),
    Rule(
        "doubled_words",
        good="n_doubled_words < 0.05 * n_words",
        bad="n_doubled_words > 0.2 * n_words",
    ),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> tuple[DataFrame, LabelModel]:
    """Score document quality and return the scores with the fitted label model.

    Each row has ``doc_id``, text statistics, ``objections`` (the rules that voted bad) and
    ``quality`` (the posterior probability of being good). Texts with no words get quality 0 and are
    excluded from fitting. Duplicate rows are counted once per occurrence. On small inputs, the
    estimated accuracies stay close to their prior.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be 1 to {MAX_RULES} rules.")
    counts_df = documents.select(
        "doc_id", text_statistics(F.col("text"), stop_words).alias("counts")
    )
    stats_df = materialize(counts_df.select("doc_id", "counts.*"))

    vote_cols = {f"vote_{i}": rule.vote() for i, rule in enumerate(rules)}
    votes_df = stats_df.withColumns(vote_cols)
    patterns = votes_df.filter("n_words > 0").groupBy(*vote_cols).count().toArrow()
    patterns = patterns.sort_by([(name, "ascending") for name in vote_cols])
    vote_matrix = np.column_stack([patterns[name].to_numpy() for name in vote_cols])
    model = fit_label_model(vote_matrix, patterns["count"].to_numpy())

    posteriors = patterns.append_column(
        "quality", pa.array(model.posteriors(vote_matrix)[:, 0])
    )
    posteriors_df = F.broadcast(documents.sparkSession.createDataFrame(posteriors))
    failed_rules = F.array(*(F.when(rule.vote() == BAD, rule.name) for rule in rules))
    scored_df = votes_df.join(posteriors_df, list(vote_cols), "left").select(
        *stats_df.columns,
        F.array_compact(failed_rules).alias("objections"),
        F.when(F.col("n_words") > 0, F.col("quality")).otherwise(0.0).alias("quality"),
    )
    return scored_df, model
