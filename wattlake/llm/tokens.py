"""Token ids of whole texts for byte-level BPE vocabularies in tokenizer JSON files."""

from __future__ import annotations

import json

import numpy as np
import tiktoken

# The word pattern that byte-level BPE vocabularies of this family are built on.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """Printable stand-in for each byte: itself where printable, else the next free code point from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with the vocabulary and special tokens of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.coder = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                       special_tokens=special)
        self.dtype = np.dtype("<u2" if self.coder.n_vocab <= 1 << 16 else "<u4")

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text, special tokens' strings included; a null text counts as empty."""
        ids = self.coder.encode_to_numpy(text or "", allowed_special="all", disallowed_special=())
        return ids.astype(self.dtype)
