"""Byte-level tokenizers of JSON files, by the library they are made for and by a faster one that gives the same ids."""

from __future__ import annotations

import json
import os

#: How byte-level tokenizers cut a text into words before they merge bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_tokenizer(path: str):
    """The tokenizer of a JSON file, which cuts nothing off and pads nothing."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(tokenizer) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary by the bytes that they stand for, without special tokens."""
    letters = byte_letters()
    return {bytes(map(letters.__getitem__, token)): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}


def fast_encoding(tokenizer):
    """A ``tiktoken`` encoding that gives the same ids, about five times as fast.

    That holds for byte-level tokenizers whose ids are in the order of their
    merges; others raise ``ValueError``. ``encode(text, allowed_special="all")``
    treats the strings of special tokens as the tokenizer does by default,
    ``encode_ordinary`` as plain text.
    """
    import tiktoken

    state = json.loads(tokenizer.to_str())
    model, before = state["model"], state["pre_tokenizer"] or {}
    vocab, first = model.get("vocab", {}), len(model.get("vocab", {})) - len(model.get("merges", []))
    if (
        (model["type"], state["normalizer"]) != ("BPE", None)
        or (before.get("type"), before.get("use_regex"), before.get("add_prefix_space")) != ("ByteLevel", True, False)
        or any(vocab[a + b] != first + i for i, (a, b) in enumerate(model["merges"]))
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in state["added_tokens"])
    ):
        raise ValueError("not a byte-level tokenizer with ids in the order of its merges")
    special = {t["content"]: t["id"] for t in state["added_tokens"]}
    return tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=token_bytes(tokenizer), special_tokens=special)
