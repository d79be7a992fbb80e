"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 600_000
PIECES = "piece int, start long, length long, ids binary"


def added_tokens(tokenizer_file: str) -> dict[str, int]:
    """The tokens that a tokenizer's JSON file adds to its vocabulary, such as marks of a text's end, with their ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def encoder(ranks_file: str, added: dict[str, int]) -> Callable[[str], bytes]:
    """Encodes a text with a byte-level BPE rank file to little-endian unsigned 32-bit ids.

    A token never holds a space behind another character, so a text without
    doubled white space is encoded word by word, and words are remembered.
    Where a text holds the name of an ``added`` token, that token's id stands.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    every = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={t: r for t, r in ranks.items()
                                                                      if r not in added.values()}, special_tokens=added)
    encode = every.encode_ordinary
    doubled = re.compile(r"\s\s")

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            if len(self) >= CACHED_WORDS:
                self.clear()
            ids = self[word] = array("I", encode(word)).tobytes()
            return ids

    words = Words()

    def run(text: str) -> bytes:
        if any(name in text for name in added):
            return array("I", every.encode(text, allowed_special="all")).tobytes()
        if "\0" in text or doubled.search(text):
            return array("I", encode(text)).tobytes()
        return b"".join(map(words.__getitem__, text.replace(" ", "\0 ").split("\0")))

    return run


def token_pieces(docs: DataFrame, ranks_file: str, added: dict[str, int], most: int, end_id: int, keep: list[str]) -> DataFrame:
    """One row per piece of each document: its columns ``keep``, piece, start, length and ids.

    A document's ids end with ``end_id``; null and empty texts have only that.
    Only documents of more than ``most`` ids are cut, into pieces of ``most``
    of which the first may be shorter.  ``start`` counts the ids before a piece.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode = encoder(ranks_file, added)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                owner, piece, start, ids = [], [], [], []
                for k, text in enumerate(batch["text"]):
                    own = encode(text.as_py() or "") + end
                    cuts = [0, *range((len(own) // 4 - 1) % most + 1, len(own) // 4 + 1, most)]
                    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        owner.append(k), piece.append(n), start.append(a), ids.append(own[4 * a: 4 * b])
                columns = [batch[c].take(pa.array(owner, pa.int64())) for c in keep]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    [*keep, "piece", "start", "length", "ids"])

    used = docs.select(*keep, *[F.col("text")] * ("text" not in keep))
    kept = ", ".join(f"`{c}` {t}" for c, t in docs.select(*keep).dtypes)
    return used.mapInArrow(run, f"{kept}, {PIECES}")
