"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.corpus import SCHEMAS
from tests.build import add_input_file, make_arrow_table, table

# Each synthetic language combines its own syllables with real function words.
SYLLABLES = {
    "en": "th er ing on an wh ble ed sh ly ea st".split(),
    "de": "sch ung keit ei ch ver ü tz pf lich ge ß".split(),
    "fr": "eau oi que é ment eux ç ai elle è ou ier".split(),
}
FUNCTION_WORDS = {
    "en": "the and of to in".split(),
    "de": "der die und von mit".split(),
    "fr": "le les et dans pour".split(),
}
INSULTS = "idiot moron stupid loser pathetic".split()

# Null and blank texts, unusual separators and characters, and very long words and lines.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "ÄÖ äö İ ß 😀😀 é 中文 no break\x00nul\x1fsep",
    "a" * 100_000,
    "ab " * 50_000,
]

# Column names that the operators also use, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key row node root score rate copies n_tokens memberships draw weight place block ties "
    "curve_index shard slot label count found n"
).split()


def get_sample_dir(scale: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def words(seed, count: int, language: str = "en") -> list[str]:
    rng = random.Random(f"{seed}{language}")
    return [
        (
            rng.choice(FUNCTION_WORDS[language])
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(seed, count: int = 80, language: str = "en") -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    separators = [" "] * 9 + [". "] + [" "] * 9 + [". "] + [" "] * 9 + [".\n"]
    return "".join(
        word + separators[i % 30] for i, word in enumerate(words(seed, count, language))
    )


def insulting(seed, insults=INSULTS, count: int = 80) -> str:
    rng = random.Random(seed)
    tokens = words(seed, count)
    for position in rng.sample(range(count), count // 16):
        tokens[position] = rng.choice(insults)
    return " ".join(tokens)


def documents(texts) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs or plain texts indexed from 0."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return add_conflicting_columns(table("doc_id bigint, text string", rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write a corpus with the given rows and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        add_input_file(corpus_dir, name, make_arrow_table(schema, tables.get(name, [])))
    return str(corpus_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
