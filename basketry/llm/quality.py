"""Line-first cleaning of web text, with document rules on top.

Each line is judged alone: lines made of menu separators, symbols or shouting,
short lines without closing punctuation, and known site boilerplate go.  A
document is kept when enough of its text survives and it is neither too short
nor mostly repetition.  Everything is built-in column functions, one scan and
no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import WORD, bound, count_matches, words

SYMBOLS = r"[#*$%&|<>]"
SEPARATOR = r"(?<![^\x20\x09-\x0D])[|>»•·](?![^\x20\x09-\x0D])"
SHOUT = r"!!(?![^\x20\x09-\x0D])"
CLOSED = r"""[.!?:;…。！？"'”’)\]][\x20\x09-\x0D]*$"""

# Phrases of cookie banners, footers and script warnings.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "terms of service",
    "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Limits for one line and for what a document may lose.

    A line goes when symbols are at least ``symbol_share`` of its characters,
    when at least ``separator_share`` of its words are menu separators, when at
    least ``shout_share`` of its words end in two exclamation marks, when it
    has fewer than ``stub_words`` words and no closing punctuation, or when it
    is boilerplate of at most ``boilerplate_chars`` characters.  A document is
    rejected when more than ``max_lost`` of its characters go.
    """

    symbol_share: float = 0.1
    separator_share: float = 0.2
    shout_share: float = 0.3
    stub_words: int = 3
    boilerplate_chars: int = 200
    max_lost: float = 0.4


def _bad_line(line: Column, rules: LineRules) -> Column:
    """The cheap tests stand first: most lines need no more than those."""
    n_words = F.size(words(line))
    symbols = count_matches(line, SYMBOLS) >= F.length(line) * rules.symbol_share
    menu = count_matches(line, SEPARATOR) >= n_words * rules.separator_share
    shouts = count_matches(line, SHOUT) >= n_words * rules.shout_share
    marked = line.rlike(r"[#*$%&|<>»•·]|!!") & (symbols | menu | shouts)
    stub = ~line.rlike(CLOSED) & (n_words < rules.stub_words)
    phrase = (F.length(line) <= rules.boilerplate_chars) & line.rlike(r"(?i)\b(?:" + "|".join(BOILERPLATE) + ")")
    return marked | stub | phrase


def clean_lines(lines: Column, rules: LineRules = LineRules()) -> Column:
    """The lines that pass every line rule; blank lines stay."""
    return F.filter(lines, lambda line: ~line.rlike(WORD) | ~_bad_line(line, rules))


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in a three-word window found twice or more.

    Texts whose windows all differ need only a hash of each.  For the others,
    a window becomes one long with its hash in the high bits and its position
    in the low bits, as many as the text needs; sorting puts equal windows side
    by side.  Two different windows of one text are taken for equal with a
    chance of about n^3 / 2^65 for n words.
    """
    return bound(tokens, _repeated_window_words).cast("long")


def _repeated_window_words(tokens: Column) -> Column:
    n = F.size(tokens)

    def covered(codes: Column, low: Column) -> Column:
        pairs = F.filter(
            F.sequence(F.lit(0), n - 4),
            lambda i: F.get(codes, i).bitwiseXOR(F.get(codes, i + 1)).between(F.lit(0), low),
        )
        starts = F.flatten(F.transform(pairs, lambda i: F.array(F.get(codes, i), F.get(codes, i + 1))))
        spans = F.transform(starts, lambda c: F.sequence(c.bitwiseAND(low), c.bitwiseAND(low) + 2))
        return F.size(F.array_distinct(F.flatten(spans)))

    def by_position(hashes: Column, low: Column) -> Column:
        codes = F.transform(
            hashes, lambda x, i: x.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))
        )
        return bound(F.sort_array(codes), lambda c: covered(c, low))

    low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n.cast("long")))) - 1
    hashes = F.transform(
        F.slice(tokens, F.lit(1), F.greatest(n - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2)),
    )
    return bound(
        hashes,
        lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0)).otherwise(
            bound(low_bits, lambda low: by_position(x, low))
        ),
    )


def quality(docs: DataFrame, rules: LineRules = LineRules(), min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Judge and clean every document.

    ``docs`` needs a ``text`` column and keeps all its columns.  Added are
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``base_failed`` (fewer than ``min_words`` words or more
    than ``max_repeated`` of them in repeated windows), ``lost`` (share of
    characters in removed lines), ``kept`` and ``clean_text``.  Columns of
    those names are replaced.  A NULL or blank text has no words and fails.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.withColumns({"_words": words(text), "_lines": F.split(text, "\n")})
    word_chars = F.length(F.array_join("_words", "")).cast("long")
    filled = F.filter("_lines", lambda line: line.rlike(WORD))
    measured = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": word_chars,
            "n_symbols": count_matches(text, SYMBOLS).cast("long"),
            "n_dup_lines": bound(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_window_words(F.col("_words")),
            "clean_text": F.array_join(clean_lines(F.col("_lines"), rules), "\n"),
        }
    )
    n_chars = F.length(text)
    return (
        measured.withColumns(
            {
                "base_failed": (F.col("n_words") < min_words)
                | (F.col("n_repeat_words") > F.col("n_words") * max_repeated),
                "lost": F.when(n_chars > 0, 1 - F.length("clean_text") / n_chars).otherwise(0.0),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= rules.max_lost))
        .drop("_words", "_lines")
    )
