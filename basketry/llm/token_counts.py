"""Token counts under a unigram vocabulary, with work shared by word beginnings.

The unigram split of a word is the one whose pieces have the greatest sum of
scores.  The best sum up to a letter depends only on the letters before it.  So
distinct words are walked in order, as in a trie: a word keeps the sums of the
beginning it shares with the word before and adds only its own letters.  The
count at a word's end is stored and looked up for every later occurrence.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.arrow import python_column
from basketry.llm.words import WORD

MEMO_WORDS = 1 << 18
WORD_START = "▁"

_WORD = re.compile(WORD)


def piece_scores(model_path: str | None = None) -> dict[str, float]:
    """Scores of the pieces of a sentencepiece model, by default
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.

    A unigram model's scores are used as they are.  Merge ranks, which are no
    probabilities, count as the logarithm of a frequency that falls with rank.
    """
    import sentencepiece

    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(len(model)) if not (model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i))]
    scores = {model.IdToPiece(i): model.GetScore(i) for i in plain}
    if all(s <= 0 and s == int(s) for s in scores.values()):
        return {piece: -math.log(2 - s) - 1 for piece, s in scores.items()}
    return scores


class Counter(dict):
    """Number of tokens of each word met so far."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        # Pieces as a tree from their last letter to their first, so a look back
        # from a letter stops where no piece can start.
        self.endings: dict = {}
        for piece, score in scores.items():
            node = self.endings
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[""] = score
        self.byte_score = min(scores.values(), default=0.0) - 10

    def learn(self, words: Iterable[str]) -> None:
        """Store the counts of distinct words.

        A character that is no piece becomes one token for each of its bytes.
        Of equally good splits the one with the longest last piece counts.
        """
        best, tokens, before = [0.0], [0], ""
        for word in sorted(words):
            text = WORD_START + word
            shared = len(os.path.commonprefix((before, text)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                n_bytes = len(text[end - 1].encode("utf-8", "replace"))
                top, count = best[end - 1] + n_bytes * self.byte_score, tokens[end - 1] + n_bytes
                node = self.endings
                for start in range(end - 1, -1, -1):
                    node = node.get(text[start])
                    if node is None:
                        break
                    piece = node.get("")
                    if piece is not None and best[start] + piece >= top:
                        top, count = best[start] + piece, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            self[word] = tokens[-1]
            before = text


def count_tokens(docs: DataFrame, scores: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of ``text``, replacing columns
    so named.  NULL and blank texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(piece_scores() if scores is None else scores)

    def start():
        known = Counter(shared.value)

        def count(texts: pa.Array) -> list[dict[str, int]]:
            words = [_WORD.findall(text or "") for text in texts.to_pylist()]
            new = set().union(*words).difference(known)
            if len(known) + len(new) > MEMO_WORDS:
                known.clear()
                new = set().union(*words)
            known.learn(new)
            return [{"words": len(w), "tokens": sum(map(known.__getitem__, w))} for w in words]

        return count

    counts = T.StructType([T.StructField("words", T.LongType()), T.StructField("tokens", T.LongType())])
    counted = docs.withColumn("_counts", python_column("text", counts, start))
    return counted.withColumns({"n_words": F.col("_counts.words"), "n_tokens": F.col("_counts.tokens")}).drop("_counts")
