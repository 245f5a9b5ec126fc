"""Token counting with a pretrained vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for GPT-2-style byte-level BPE. The alternatives that need no lookahead share one group,
# which the regex engine runs as a single automaton instead of backtracking through them.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# The lookahead overflows the regex engine's stack on very long whitespace runs. Match the same span that SPLIT_PATTERN
# would produce for such a run: the whole run at the end of a text, otherwise all but its last character.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{{_LONG_WHITESPACE_CHARS},}})(?={_WHITESPACE_PATTERN}|\Z)"
)


class TokenCounter:
    """A callable that counts the tokens in a text, treating special tokens as ordinary text.

    ``path`` is a ``.tiktoken`` rank file, a ``.json`` tokenizer or a SentencePiece ``.model``. It defaults to
    :data:`DEFAULT_VOCABULARY` in the ``TOKENIZER_DIR`` directory. The file is read once and broadcast.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        loaders = {
            ".tiktoken": _load_tiktoken_counter,
            ".json": _load_json_counter,
            ".model": _load_sentencepiece_counter,
        }
        if vocab_path.suffix not in loaders:
            raise ValueError(f"{vocab_path} is none of {', '.join(loaders)}")
        self._load = loaders[vocab_path.suffix]
        self._vocabulary = spark.sparkContext.broadcast(vocab_path.read_bytes())
        self._count: Callable[[str], int] | None = None

    def __call__(self, text: str) -> int:
        if self._count is None:
            self._count = self._load(self._vocabulary.value)
        return self._count(text)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_count": None}


def _load_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }

    def build_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    encode = build_encoder(SPLIT_PATTERN)

    def count_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_CHARS
            else [text]
        )
        whitespace_tokens = (
            map(build_encoder("(?s).+"), parts[1::2]) if len(parts) > 1 else []
        )
        return sum(map(len, map(encode, parts[::2]))) + sum(map(len, whitespace_tokens))

    return count_tokens


def _load_json_counter(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))
