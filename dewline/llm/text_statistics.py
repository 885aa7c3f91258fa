"""Text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from dewline.llm.texts import (
    SPACE,
    WHITE_SPACE,
    WordBatch,
    map_texts,
    offsets,
    records,
    splitmix64_finalise,
    build_word_translation_table,
)

REPEAT_WINDOW_WORDS = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"a and are as be by for from have in is it of on that the this to was with".split(),
    *"auf das dem den der die ein eine für ist mit nicht sich und von zu".split(),
    *"dans de des du en est et la le les pas pour que qui sur un une".split(),
    *"con del el es las los no para por se una y".split(),
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
    "n_stop_words",
    "n_sentences",
)


def _build_byte_class_table(byte_values) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(byte in byte_values for byte in range(256))


_WORD_TABLE = build_word_translation_table(WHITE_SPACE, fold_case=False)
_UPPERCASE_BYTES = range(ord("A"), ord("Z") + 1)
# A non-ASCII character is counted by its UTF-8 lead byte and treated as a letter.
_UTF8_LEAD_BYTES = range(0xC0, 0x100)
_BYTE_CLASSES = {
    "word_chars": _build_byte_class_table({*range(0x80), *_UTF8_LEAD_BYTES} - {SPACE}),
    "n_symbols": _build_byte_class_table(b"#*$%&|<>"),
    "n_letters": _build_byte_class_table(
        {*_UPPERCASE_BYTES, *range(ord("a"), ord("z") + 1), *_UTF8_LEAD_BYTES}
    ),
    "n_capitals": _build_byte_class_table(_UPPERCASE_BYTES),
}


def text_statistics(text: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Return a struct of ``STATISTICS`` over the full text, all 0 for a null or empty text.

    Words are split on ASCII whitespace and compared exactly. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    in any window of ``REPEAT_WINDOW_WORDS`` that occurs more than once, and ``n_doubled_words``
    those equal to the previous word. A word that ends in ``.``, ``!`` or ``?`` ends a sentence.
    """
    stop_hashes = WordBatch([" ".join(stop_words).encode()], _WORD_TABLE).hashes

    def compute_statistics(texts: list[bytes]) -> pa.Array:
        words = WordBatch(texts, _WORD_TABLE)
        is_doubled = (words.hashes[1:] == words.hashes[:-1]) & (
            words.owner[1:] == words.owner[:-1]
        )
        last_bytes = np.frombuffer(words.data, np.uint8)[words.ends - 1]
        counts = {
            "n_words": words.counts,
            **_character_counts(texts, words),
            **_line_counts(texts),
            "n_repeat_words": words.count_by_text(_in_repeated_window(words)),
            "n_doubled_words": words.count_by_text(np.flatnonzero(is_doubled)),
            "n_stop_words": words.count_by_text(_is_in(words.hashes, stop_hashes)),
            "n_sentences": words.count_by_text(np.isin(last_bytes, list(b".!?"))),
        }
        return records(**{name: counts[name].astype(np.int64) for name in STATISTICS})

    return map_texts(
        compute_statistics,
        text,
        f"struct<{', '.join(f'{name}: long' for name in STATISTICS)}>",
    )


def _character_counts(texts: list[bytes], words: WordBatch) -> dict[str, np.ndarray]:
    starts = offsets([len(text) + 1 for text in texts])[:-1]
    return {
        name: np.add.reduceat(
            np.frombuffer(words.data.translate(table), np.uint8), starts, 0, "i4"
        )
        for name, table in _BYTE_CLASSES.items()
    }


def _line_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    nonblank_lines = [
        [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
        for text in texts
    ]
    return {
        "n_lines": np.array([len(lines) for lines in nonblank_lines]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in nonblank_lines]
        ),
    }


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    starts, hashes = words.shingles(REPEAT_WINDOW_WORDS)
    keys = (
        hashes
        ^ splitmix64_finalise(np.arange(len(words.counts), dtype=np.uint64))[
            words.owner[starts]
        ]
    )
    sorted_keys = np.sort(keys)
    repeat_starts = starts[
        _is_in(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeat_starts + offset] = True
    return is_covered


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(hashes, pa.array(value_set)).to_numpy(zero_copy_only=False)
