"""Token ids of documents, and the cutting of long documents into pieces."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (uint32), from a tokenizer file's JSON text.

    The ids are those of the ``tokenizers`` library without added special tokens.  A byte-level
    BPE whose ids follow its merges needs only its vocabulary; such a file runs on ``tiktoken``,
    several times as fast with the same ids.
    """
    parts = json.loads(definition)
    model, splitter = parts["model"], parts.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
             and not splitter.get("add_prefix_space") and not parts.get("normalizer"))
    special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
    ranks: dict[bytes, int] = {}
    if plain:
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        plain = [model["vocab"].get(token) for token in merged] == list(range(256, 256 + len(merged)))
    if not plain:
        own = Tokenizer.from_str(definition)
        return lambda text: np.array(own.encode(text, add_special_tokens=False).ids, np.uint32)
    value = _byte_of_character()
    for token, number in model["vocab"].items():
        if token not in special:
            ranks[bytes(value[c] for c in token)] = number
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: fast.encode_to_numpy(text, allowed_special="all")


def largest_id(definition: str) -> int:
    """The largest id that a tokenizer file can give."""
    return max(Tokenizer.from_str(definition).get_vocab().values(), default=0)


def piece_starts(length: int, longest: int) -> range | list[int]:
    """Where to cut ``length`` ids into pieces of ``longest``; only the first may be shorter."""
    return [0, *range(length % longest or longest, length, longest)]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
