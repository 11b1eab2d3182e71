"""Byte-level BPE encoding and decoding as a reduction of parts.

Encodings of two neighbouring stretches of text can be joined into the encoding
of both, and joining is associative.  So a text of any length is cut, its parts
are encoded, and the results are joined.

Where white space follows another character, the split pattern always ends a
match and looks no further.  Encodings that meet there are joined as they are.
Parts between such seams are short words as a rule, and equal ones are encoded
once.

Each match of the split pattern is halved again and again, down to a few bytes.  Near
a join inside it, tokens can differ from those of the whole.  A window over the join is therefore encoded
again.  A token sequence is the encoding of its bytes exactly if every two
neighbouring tokens are the encoding of their joint bytes, so the window grows
until this holds at both of its ends.

Decoding looks up the bytes of tokens and joins them.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketry.llm.arrow import python_column

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer stretches of a match are halved.
LEAF_BYTES = 12
#: Tokens are remembered for so many parts, none of them longer than MEMO_CHARS.
#: Longer parts hardly recur.
MEMO_PARTS = 1 << 17
MEMO_CHARS = 32

# White space, then other characters.  Python counts the separators 1C to 1F as
# white space, the split pattern does not.
_PART = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
_MATCH = regex.compile(PATTERN)


class Codec(dict):
    """Encodes and decodes with the merge ranks of one vocabulary.

    As a mapping it holds the packed tokens of the parts met so far.
    """

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = LEAF_BYTES):
        super().__init__()
        self.leaf_bytes = leaf_bytes
        self.leaf = tiktoken.Encoding("leaf", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> bytes:
        """The token ids of a text as packed little-endian 32-bit integers."""
        if len(self) > MEMO_PARTS:
            self.clear()
        return b"".join(map(self.__getitem__, _PART.findall(text)))

    def __missing__(self, part: str) -> bytes:
        ids = [i for match in _MATCH.finditer(part) for i in self.encode_match(match[0].encode())]
        packed = np.array(ids, "<u4").tobytes()
        if len(part) <= MEMO_CHARS:
            self[part] = packed
        return packed

    def encode_match(self, data: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        if len(data) <= self.leaf_bytes:
            return self.leaf._encode_single_piece(data)
        half = len(data) // 2
        return self.join(self.encode_match(data[:half]), self.encode_match(data[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of the joint bytes of two parts of one match."""
        a = b = 4
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            before, after = left[: len(left) - a], right[b:]
            tokens = self.leaf._encode_single_piece(self.decode(left[len(left) - a :] + right[:b]))
            starts = not before or self.neighbours(before[-1], tokens[0])
            ends = not after or self.neighbours(tokens[-1], after[0])
            if starts and ends:
                return before + tokens + after
            a, b = a if starts else 2 * a, b if ends else 2 * b

    def neighbours(self, x: int, y: int) -> bool:
        """Whether two tokens are the encoding of their joint bytes."""
        return self.leaf._encode_single_piece(self.bytes_of[x] + self.bytes_of[y]) == [x, y]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(lines: bytes, leaf_bytes: int) -> Codec:
    pairs = (line.split() for line in lines.splitlines())
    return Codec({base64.b64decode(token): int(rank) for token, rank in pairs}, leaf_bytes)


def _vocabulary(df: DataFrame, path: str | None):
    """The vocabulary file, sent to every executor; such files have about 1 MB."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks_path: str | None = None, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of ``text`` as packed little-endian
    unsigned 32-bit integers, without special tokens.

    ``ranks_path`` names a file of merge ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.  A NULL text is
    taken for empty.  An existing ``token_ids`` is replaced.
    """
    lines = _vocabulary(docs, ranks_path)

    def convert():
        codec = _codec(lines.value, leaf_bytes)
        return lambda texts: [codec.encode(text or "") for text in texts.to_pylist()]

    return docs.withColumn("token_ids", python_column("text", T.BinaryType(), convert))


def decode(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that its ``token_ids`` stand for."""
    lines = _vocabulary(tokens, ranks_path)

    def convert():
        codec = _codec(lines.value, LEAF_BYTES)
        return lambda rows: [codec.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in rows.to_pylist()]

    return tokens.withColumn("decoded", python_column("token_ids", T.BinaryType(), convert))
