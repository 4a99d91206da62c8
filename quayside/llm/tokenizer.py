"""Tokenize full texts using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level BPE pre-tokenization pattern. The group limits backtracking to the whitespace alternatives.
_BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# On a long run of one character class, tiktoken's merging takes quadratic time and its regex needs a deep stack.
_LONG_RUN_CHARACTERS = 10_000
_LONG_RUN = re.compile(rf"\S{{{_LONG_RUN_CHARACTERS}}}|\s{{{_LONG_RUN_CHARACTERS}}}")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON definition. Defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def _is_rank_ordered_bpe(spec: dict) -> bool:
    """Return whether ``spec`` is plain byte-level BPE with token ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [spec.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    return (
        not any(unsupported)
        and merge_ids == sorted(merge_ids)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


class Encoder:
    """Produces the same token ids and spans as ``tokenizers`` with truncation, padding and post-processing disabled.

    Plain byte-level vocabularies use ``tiktoken``, which returns the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._spec = json.loads(tokenizer_json) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self._general = self._by_rank = None
        if _is_rank_ordered_bpe(self._spec):
            self._load_ranks()

    def _load_ranks(self) -> None:
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(unprintable, start=256))
        added_tokens = {
            token["content"]: token["id"] for token in self._spec["added_tokens"]
        }
        vocabulary = self._spec["model"]["vocab"].items()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): id_
            for token, id_ in vocabulary
            if token not in added_tokens
        }
        self._by_rank = tiktoken.Encoding(
            "",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        token_to_id = ranks | {
            token.encode(): id_ for token, id_ in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))

    def _suits_ranks(self, text: str) -> bool:
        sample_positions = range(
            0, len(text) - _LONG_RUN_CHARACTERS, _LONG_RUN_CHARACTERS
        )
        return self._by_rank is not None and not any(
            _LONG_RUN.match(text, position) for position in sample_positions
        )

    def _encode_generally(self, text: str) -> Encoding:
        self._general = self._general or Tokenizer.from_str(json.dumps(self._spec))
        return self._general.encode(text, add_special_tokens=False)

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` as a uint32 array."""
        if not text:
            return np.zeros(0, np.uint32)
        if self._suits_ranks(text):
            return self._by_rank.encode_to_numpy(text, allowed_special="all")
        return np.array(self._encode_generally(text).ids, np.uint32)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. Tokens that split a character each span all of it."""
        if not self._suits_ranks(text):
            offsets = np.array(self._encode_generally(text).offsets, np.int64).reshape(
                -1, 2
            )
            return offsets[:, 0], offsets[:, 1]
        lengths = self._token_bytes[self.ids(text)]
        ends = np.cumsum(lengths)
        if text.isascii():
            return ends - lengths, ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[ends - lengths] - 1, cumulative_chars[ends - 1]
