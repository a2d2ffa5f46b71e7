"""Subword tokenization with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from martwright.llm.arrays import lengths_to_offsets, concat_ranges
from martwright.llm.words import SPACE_CODE_POINT, tokenize_on_whitespace

ID_TYPE = np.dtype("<u2")
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# BPE merge time is superlinear in word length, so long words are split into chunks.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}"


@dataclass(frozen=True)
class SubwordTokenizer:
    """Encodes text word by word, lowercasing A-Z and prefixing each word with one space."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if self.size > np.iinfo(ID_TYPE).max + 1:
            raise ValueError("the vocabulary is too large for 16-bit ids")

    @classmethod
    def load(cls, path: str | None = None) -> SubwordTokenizer:
        """Read a tiktoken rank file; by default `DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end(self) -> int:
        """The end-of-text token id, appended to every text."""
        return len(self.ranks)

    @property
    def padding(self) -> int:
        """The padding token id, used for positions before and after a text."""
        return self.end + 1

    @property
    def size(self) -> int:
        """The vocabulary size, including special tokens."""
        return self.end + 2

    @cached_property
    def opens_word(self) -> np.ndarray:
        """A boolean mask of the token ids that start a word."""
        is_word_start = np.zeros(self.size, bool)
        is_word_start[
            [rank for token, rank in self.ranks.items() if token.startswith(b" ")]
        ] = True
        return is_word_start

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return packed token ids per text, encoding each distinct word in the batch only once."""
        words = tokenize_on_whitespace(pc.ascii_lower(texts))
        codes, unique_hashes = pd.factorize(words.hashes())
        unique_indices = np.zeros(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        lengths = words.ends[unique_indices] - words.starts[unique_indices] + 1
        word_bytes = words.data[
            concat_ranges(words.starts[unique_indices] - 1, lengths)
        ]
        word_bytes[lengths_to_offsets(lengths)[:-1]] = SPACE_CODE_POINT

        subword_ids = self._encoding.encode_to_numpy(
            word_bytes.tobytes().decode()
        ).astype(ID_TYPE)
        word_starts = np.flatnonzero(self.opens_word[subword_ids])
        token_counts = np.diff(word_starts, append=len(subword_ids))[codes]
        ids = subword_ids[concat_ranges(word_starts[codes], token_counts)]
        text_boundaries = lengths_to_offsets(token_counts)[words.offsets()[1:-1]]
        end_token = np.array([self.end], ID_TYPE).tobytes()
        return [
            text_ids.tobytes() + end_token
            for text_ids in np.split(ids, text_boundaries)
        ]
