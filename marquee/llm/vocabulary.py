"""Public tokenizer files, read where the job starts and sent to the tasks.

Executors need no tokenizer folder: a vocabulary file has a fixed size of about a
megabyte, so its bytes are broadcast, and each Python worker builds the encoder once.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from typing import NamedTuple

import tiktoken
from tokenizers import Tokenizer

RANK_FILE = "byte_bpe_50k.tiktoken"
MERGE_FILE = "byte_bpe_50k.json"  # the same vocabulary for the other library
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # splits text before merging
)
LONG_BLANK = 20_000
_LONG_BLANK = re.compile(r"(?<!\s)\s{%d}" % LONG_BLANK)
_SPECIAL = "<|endoftext|>"


def read_vocabulary(file_name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, or from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def rank_encoder(ranks: bytes) -> tiktoken.Encoding:
    """The byte-pair encoder of a rank file."""
    pairs = (line.split() for line in ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


@lru_cache(maxsize=2)
def merge_encoder(merges: bytes) -> Tokenizer:
    return Tokenizer.from_str(merges.decode())


class TokenFiles(NamedTuple):
    """One vocabulary in the formats of two libraries that give the same ids.

    The first is several times as fast, but a very long run of blanks overflows its stack,
    and it has no special tokens; such texts go to the second.
    """

    ranks: bytes
    merges: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> TokenFiles:
        return cls(read_vocabulary(RANK_FILE, folder), read_vocabulary(MERGE_FILE, folder))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        if _SPECIAL in text or len(text) >= LONG_BLANK and _LONG_BLANK.search(text):
            return merge_encoder(self.merges).encode(text, add_special_tokens=False).ids
        return rank_encoder(self.ranks).encode_ordinary(text)
