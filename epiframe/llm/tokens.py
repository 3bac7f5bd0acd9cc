"""Token ids of texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os

import numpy as np

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: Ids of special tokens, by their names in a text.
SPECIAL = {"<|endoftext|>": 50256}


def read_vocabulary(path: str | None = None) -> bytes:
    """A file of token ranks; by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class Encoder:
    """Encodes a text to its ids. The name of a special token in a text is that token."""

    def __init__(self, vocabulary: bytes):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4")
