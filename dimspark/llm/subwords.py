"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken

# The split that vocabularies of this kind are made for.  The white space before a word keeps
# its last character apart, which only matters where several stand together, and without that
# rule the split is far faster.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
SPLIT, SINGLE_SPACES = WORDS + r"|\s+(?!\S)|\s+", WORDS + r"|\s+"
SPACES = re.compile(r"\s\s")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of the vocabulary stands for: printed ones themselves, the others from 256 upwards."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[str], list[int]]:
    """A function from text to ids, kept by each worker process between tasks.

    `definition` is the content of a `tokenizers` JSON file.  `tiktoken` runs its vocabulary
    here, because it gives the same ids in a fraction of the time.  Marks such as an
    end-of-text mark that stand in a text are ordinary text.
    """
    parts = json.loads(definition)
    before, model = parts["pre_tokenizer"] or {}, parts["model"]
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    if not plain or parts["normalizer"] or model["type"] != "BPE":
        raise ValueError("a byte-level BPE vocabulary without normalisation is needed")
    marks, letters = {token["content"] for token in parts["added_tokens"]}, byte_letters()
    ranks = {bytes(letters[c] for c in word): rank for word, rank in model["vocab"].items() if word not in marks}
    general, single = (
        tiktoken.Encoding("vocabulary", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for split in (SPLIT, SINGLE_SPACES)
    )
    return lambda text: (general if SPACES.search(text) else single)(text)
