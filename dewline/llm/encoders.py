"""Tokenizers that return the character offsets of each token.

An encoder holds the contents of its vocabulary file, a few megabytes at most, and is serialized
with the task, so executors do not need their own copy of the file.
"""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import tiktoken
import tokenizers

from dewline.llm.texts import offsets

# Pre-tokenization pattern for GPT-2-style byte-level BPE. Consuming whitespace 256 characters at a
# time gives the same matches and avoids overflowing the regex stack on very long runs.
SPLIT_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"


class Encoder(Protocol):
    """Interface for tokenizers that encode a complete text."""

    def token_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end character offsets, treating special tokens as plain text."""


def load_encoder(file_name: str, directory: str | None = None) -> Encoder:
    """Load a ``.tiktoken`` or ``.json`` encoder from ``directory`` (default: $TOKENIZER_DIR)."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
    encoders = {".tiktoken": RankEncoder, ".json": JsonEncoder}
    if path.suffix not in encoders:
        raise ValueError(
            f"{path.name} is none of the vocabulary formats {sorted(encoders)}."
        )
    return encoders[path.suffix](path.read_bytes())


@dataclass(frozen=True)
class RankEncoder:
    """Byte-level BPE encoder whose vocabulary has one Base64 token and its rank per line.

    If a token contains only part of a multi-byte character, its span covers the whole character.
    """

    ranks: bytes
    split_pattern: str = SPLIT_PATTERN

    def token_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding, byte_lengths = self._loaded
        bounds = offsets(
            byte_lengths.take(encoding.encode_to_numpy(text, disallowed_special=()))
        )
        if text.isascii():
            return bounds[:-1], bounds[1:]
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[bounds[:-1]] - 1, cumulative_chars[bounds[1:] - 1]

    @cached_property
    def _loaded(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        byte_lengths[list(ranks.values())] = [len(token) for token in ranks]
        # With no special tokens, the special-token regex would match at every character.
        special_tokens = {"<|endoftext|>": len(byte_lengths)}
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=self.split_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        return encoding, byte_lengths


@dataclass(frozen=True)
class JsonEncoder:
    """Wrapper for a ``tokenizers`` JSON tokenizer, with truncation and padding disabled."""

    definition: bytes

    def token_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        spans = self._tokenizer.encode(text, add_special_tokens=False).offsets
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        return starts, ends

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer
