"""Public tokenizer vocabularies, read once by the driver and sent to the tasks."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import SparkSession

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 upwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=4)
def _encoding(content: str):
    import tiktoken

    described = json.loads(content)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    of = _byte_of_character()
    ranks = {bytes(of[c] for c in token): i for token, i in described["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def _reference(content: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


def byte_level_encoder(spark: SparkSession, path: str) -> Callable[[str], list[int]]:
    """Encode a text as the ``tokenizers`` library does with the byte-level JSON file at ``path``.

    In these vocabularies ids follow the order of merges, so the faster
    ``tiktoken`` gives the same ids. It refuses texts with very long runs of white
    space, which go to ``tokenizers`` itself. The file is read here and broadcast:
    tasks need no copy of it. Its size is that of one vocabulary, a few MB.
    """
    with open(path, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())

    def encode(text: str) -> list[int]:
        try:
            return _encoding(content.value).encode(text, allowed_special="all")
        except ValueError:
            return _reference(content.value).encode(text, add_special_tokens=False).ids
    return encode
