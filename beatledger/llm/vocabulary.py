"""Load public, pretrained byte-level BPE vocabularies from rank files and count tokens."""

import base64
import os
import re
from itertools import pairwise
from pathlib import Path

import tiktoken

from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
GENERAL_RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The vocabularies' pre-tokenization regex, with a fast path for trailing whitespace.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)

# Unicode whitespace, excluding the four separators that only Python treats as whitespace.
_LONG_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{64,}")
_LONG_TEXT_THRESHOLD = 100_000


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping, resolving relative paths against ``TOKENIZER_DIR``.

    The file is only needed on the machine that submits the job.
    """
    lines = (
        Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), ranks_file)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class TokenCounter:
    """Count the tokens in a text, treating special tokens as ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "counter",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def __call__(self, text: str) -> int:
        # The regex lookahead overflows the stack on very long whitespace runs. It would split
        # each run before its last character, so pre-splitting there yields the same tokens.
        whitespace_runs = (
            _LONG_WHITESPACE_PATTERN.finditer(text)
            if len(text) > _LONG_TEXT_THRESHOLD
            else ()
        )
        offsets = [
            0,
            *(run.end() - 1 for run in whitespace_runs if run.end() < len(text)),
            len(text),
        ]
        return sum(
            len(self._encoding.encode_ordinary(text[start:end]))
            for start, end in pairwise(offsets)
        )
