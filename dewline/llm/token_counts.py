"""Count the tokens in each field or section of a document from a single encoding pass.

Encoding sections separately gives wrong counts, because tokens merge across section boundaries.
Instead, the whole document is encoded once and the token spans are joined to the section spans.
Both lists are sorted and belong to one row, so this interval join is a merge within the task, and
tokens are never exploded into rows. The section counts always sum to the document total.
"""

from enum import StrEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.encoders import Encoder
from dewline.llm.texts import segment_indices, to_list_array, offsets, records

_COUNT_FIELDS = ("start", "end", "n_tokens", "n_crossing", "doc_tokens")
_LEAD_OR_LINE_PATTERN = r"\A[^.!?\n]*+[.!?]*+\s*+|[^\n]++\s*+"


class BoundaryPolicy(StrEnum):
    """Policy for assigning a token that spans multiple sections."""

    FIRST = "first"
    LAST = "last"
    MOST_CHARACTERS = "most_characters"


def field_sections(*fields: str, separator: str = "\n") -> Column:
    """Build one section per column, appending ``separator`` to all but the last.

    Nulls are treated as empty strings.
    """
    suffixes = [separator] * (len(fields) - 1) + [""]
    return F.array(
        *(
            _section_struct(
                F.lit(field),
                F.concat_ws("", F.col(field).cast("string"), F.lit(suffix)),
            )
            for field, suffix in zip(fields, suffixes, strict=True)
        )
    )


def prose_sections(text: Column) -> Column:
    """Split a text into a ``lead`` (its first sentence) and one ``paragraph`` per remaining line.

    Whitespace belongs to the preceding section. A null text yields only an empty lead.
    """
    segments = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_LEAD_OR_LINE_PATTERN), 0
    )
    return F.transform(
        segments,
        lambda segment, i: _section_struct(
            F.when(i == 0, "lead").otherwise("paragraph"), segment
        ),
    )


def count_section_tokens(
    documents: DataFrame,
    sections: Column,
    encoder: Encoder,
    boundary_policy: BoundaryPolicy = BoundaryPolicy.MOST_CHARACTERS,
) -> DataFrame:
    """Count the tokens assigned to each section, with one output row per document section.

    ``sections`` is an array of ``(name, text)`` whose texts concatenate to the document.
    Returns ``doc_id``, ``section`` (a zero-based index), ``name``, its ``start`` and ``end`` in
    code points, ``n_tokens``, how many of those cross its boundaries (``n_crossing``), and the
    document total ``doc_tokens``. Under ``MOST_CHARACTERS`` a tie goes to the earlier section.
    Empty and null sections get no tokens. A document without sections gets one row of nulls.
    """
    policy = BoundaryPolicy(boundary_policy)

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: long' for name in _COUNT_FIELDS)}>>"
    )
    def attribute_tokens(rows: pa.Array) -> pa.Array:
        texts_by_doc = ([text or "" for text in row.as_py() or []] for row in rows)
        counts_by_doc = [
            _count_document_tokens(texts, encoder, policy) for texts in texts_by_doc
        ]
        columns = dict(zip(_COUNT_FIELDS, np.hstack(counts_by_doc), strict=True))
        return to_list_array(
            records(**columns), [counts.shape[1] for counts in counts_by_doc]
        )

    sections_df = documents.select("doc_id", sections.alias("parts"))
    counts_df = sections_df.select(
        "doc_id",
        "parts.name",
        F.posexplode_outer(attribute_tokens("parts.text")).alias("i", "of"),
    )
    return counts_df.select(
        "doc_id", F.col("i").alias("section"), F.get("name", "i").alias("name"), "of.*"
    )


def _section_struct(name: Column, text: Column) -> Column:
    return F.struct(name.alias("name"), text.alias("text"))


def _count_document_tokens(
    texts: list[str], encoder: Encoder, policy: BoundaryPolicy
) -> np.ndarray:
    """Return one document's ``_COUNT_FIELDS`` as a matrix with one column per section."""
    bounds = offsets([len(text) for text in texts])
    starts, ends = encoder.token_spans("".join(texts))
    # Some tokenizers give whitespace an empty span; treat it as covering one character.
    starts = np.minimum(starts, bounds[-1] - 1)
    first_section = bounds.searchsorted(starts, "right") - 1
    crossing = np.flatnonzero(ends > bounds[first_section + 1])
    last_section = bounds.searchsorted(ends[crossing], "left") - 1

    section_ids = first_section.copy()
    if policy is BoundaryPolicy.LAST:
        section_ids[crossing] = last_section
    elif policy is BoundaryPolicy.MOST_CHARACTERS and len(crossing):
        token, offset = segment_indices(last_section - first_section[crossing] + 1)
        token, section = crossing[token], first_section[crossing[token]] + offset
        overlap_start = np.maximum(starts[token], bounds[section])
        overlap = np.minimum(ends[token], bounds[section + 1]) - overlap_start
        section_ids[crossing] = section[np.lexsort((-overlap, token))][offset == 0]

    n_tokens, n_crossing = (
        np.bincount(ids, minlength=len(texts))
        for ids in (section_ids, section_ids[crossing])
    )
    return np.array(
        [
            bounds[:-1],
            bounds[1:],
            n_tokens,
            n_crossing,
            np.full(len(texts), len(section_ids)),
        ]
    )
