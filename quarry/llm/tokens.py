"""Token identifiers of whole texts, for a byte-level BPE vocabulary in a ``tokenizers`` file."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

#: How texts are split before bytes are merged, as byte-level BPE vocabularies of 50,000 entries use it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The fast encoder can't split texts with white space runs from about a million characters on.
LONG_SPACE, LONG_SPACE_LENGTH = re.compile(r"\s{100000}"), 100_000


def byte_letters() -> dict[str, int]:
    """The printable character that such files write for each byte, and the byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(path: str):
    """Load the vocabulary once in a Python worker; ``path`` must exist on every executor.

    The merge ranks are the file's own identifiers.  Its added tokens, such as
    ``<|endoftext|>``, keep theirs wherever a text spells them.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def slow_encoder(path: str):
    """The same vocabulary for texts that the fast encoder can't split."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encode(path: str, text: str | None, end: int | None = None) -> np.ndarray:
    """Identifiers of a whole text, then ``end`` if given; a NULL text counts as empty."""
    if not text:
        ids = []
    elif len(text) >= LONG_SPACE_LENGTH and LONG_SPACE.search(text):
        ids = slow_encoder(path).encode(text, add_special_tokens=False).ids
    else:
        ids = encoder(path).encode(text, allowed_special="all")
    if end is not None:
        ids.append(end)
    return np.array(ids, dtype="<u4")
