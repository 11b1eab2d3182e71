"""Personal data in texts: fixed patterns and a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
They fail where numbers stand close together, such as a phone number followed by
a card number: the pattern takes both and the check of its digits fails.

There the random field decides.  A stretch of digit groups is cut into segments.
Every segment of at most ``MAX_GROUPS`` groups is scored as a whole for each kind
whose check of digits it passes, and dynamic programming chooses boundaries and kinds together.  It learns from
what the patterns find in a sample of documents, and it only adds to them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.arrow import python_column

KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = ("ip", "card", "phone")
MAX_GROUPS = 8

Span = tuple[int, int, int]  # start, kind, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GROUP = re.compile(r"[0-9]+")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in text.split("."))


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, 0, free
        at = text.find("@", free)


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """What the patterns find, in order, and the matches that failed a check."""
    found, failed = list(_emails(text)), []
    for match in _IP.finditer(text):
        (found.append((match.start(), 1, match.end())) if _is_ip(match[0]) else failed.append(match.span()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            if match.end() - match.start() < least:
                continue
            digits = _NOT_DIGIT.sub("", match[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((match.start(), kind, match.end()))
            elif len(digits) >= least:
                failed.append(match.span())
    return sorted(found), failed


@dataclass
class Stretch:
    """Digit groups standing together, and features of every segment of them."""

    segments: list[tuple[int, int, int, int]]  # first group, group after the last, start, end
    features: np.ndarray
    n_groups: int


def stretch(text: str, start: int, end: int) -> Stretch:
    groups = [m.span() for m in _GROUP.finditer(text, start, end)]
    segments, features = [], []
    for i, (first, _) in enumerate(groups):
        while first > start and text[first - 1] in "+(":
            first -= 1
        for j in range(i, min(i + MAX_GROUPS, len(groups))):
            last = groups[j][1]
            segments.append((i, j + 1, first, last))
            features.append(_features(text, first, last))
    return Stretch(segments, np.array(features, float), len(groups))


def _features(text: str, start: int, end: int) -> list[float]:
    span = text[start:end]
    digits = _NOT_DIGIT.sub("", span)
    n, plus = len(digits), span.startswith("+")
    between = set(_GROUP.sub("", span))
    joined = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    return [
        1.0,
        float(12 <= n <= 19 and between <= {" ", "-"} and _luhn(digits)),
        float(plus and 9 <= n <= 15),
        float(between == {"."} and span.count(".") == 3 and _is_ip(span)),
        float(n < 9),
        float(n > 15),
        float(plus),
        float("+" in span[1:]),
        float(bool(between & {"(", ")"})),
        float("  " in span or "--" in span),
        float(joined),
        float(len(_GROUP.findall(span))),
    ]


N_FEATURES = 12


# The feature that tells whether a segment can be of a kind at all.
_CHECKS = [3, 1, 2]


def _scores(s: Stretch, weights: np.ndarray) -> np.ndarray:
    return np.where(s.features[:, _CHECKS] > 0, s.features @ weights.T, -np.inf)


def _forward(s: Stretch, scores: np.ndarray) -> np.ndarray:
    total = np.full(s.n_groups + 1, -np.inf)
    total[0] = 0
    by_end: list[list[tuple[int, float]]] = [[(t - 1, 0.0)] for t in range(s.n_groups + 1)]
    for (i, j, _, _), row in zip(s.segments, scores, strict=True):
        by_end[j].append((i, np.logaddexp.reduce(row)))
    for t in range(1, s.n_groups + 1):
        total[t] = np.logaddexp.reduce([total[i] + x for i, x in by_end[t]])
    return total


def _backward(s: Stretch, scores: np.ndarray) -> np.ndarray:
    n = s.n_groups
    turned = Stretch([(n - j, n - i, 0, 0) for i, j, _, _ in s.segments], s.features, n)
    return _forward(turned, scores)[::-1]


def train(examples: list[tuple[Stretch, dict[tuple[int, int], int]]], steps: int = 60, rate: float = 0.5) -> np.ndarray:
    """Weights of the field, one row for each of its kinds, by gradient ascent on
    the likelihood of the known segmentations."""
    weights = np.zeros((len(FIELD_KINDS), N_FEATURES))
    weights[:, 0] = -2.0
    squares = np.full_like(weights, 1e-6)
    for _ in range(steps if examples else 0):
        slope = -0.01 * weights
        for s, known in examples:
            scores = _scores(s, weights)
            ahead, behind = _forward(s, scores), _backward(s, scores)
            i, j = np.array([x[:2] for x in s.segments]).T
            chance = np.exp(ahead[i] + behind[j] - ahead[-1])[:, None] * np.exp(scores)
            for row, (a, b) in enumerate(zip(i.tolist(), j.tolist(), strict=True)):
                if (a, b) in known:
                    chance[row, known[a, b]] -= 1
            slope -= chance.T @ s.features
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return weights


def best_segments(s: Stretch, weights: np.ndarray) -> list[Span]:
    """The likeliest segmentation: the segments that hold personal data."""
    scores = _scores(s, weights)
    best = [0.0] * (s.n_groups + 1)
    via: list[tuple[int, Span | None]] = [(0, None)] * (s.n_groups + 1)
    by_end: dict[int, list[int]] = {}
    for row, x in enumerate(s.segments):
        by_end.setdefault(x[1], []).append(row)
    for t in range(1, s.n_groups + 1):
        best[t], via[t] = best[t - 1], (t - 1, None)
        for row in by_end.get(t, []):
            i, _, start, end = s.segments[row]
            kind = int(np.argmax(scores[row]))
            if best[i] + scores[row, kind] > best[t]:
                best[t] = best[i] + float(scores[row, kind])
                via[t] = i, (start, KINDS.index(FIELD_KINDS[kind]), end)
    found, t = [], s.n_groups
    while t:
        t, span = via[t]
        found += [span] if span else []
    return found


def _merged(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    start = end = -1
    for a, b in sorted(spans):
        if a >= end and end >= 0:
            yield start, end
        if a >= end:
            start = a
        end = max(end, b)
    if end >= 0:
        yield start, end


def all_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """Spans as start, kind, end and whether a pattern found them.  Segments that
    touch a span of the patterns are left out."""
    found, failed = pattern_spans(text)
    spans = [(*s, True) for s in found]
    for start, end in _merged(failed):
        numbers = stretch(text, start, end)
        if numbers.n_groups > 1:
            spans += [(*s, False) for s in best_segments(numbers, weights) if all(s[2] <= x[0] or x[2] <= s[0] for x in found)]
    return sorted(spans)


def known_segments(text: str) -> list[tuple[Stretch, dict[tuple[int, int], int]]]:
    """Stretches of numbers that the patterns settle, with the segments found.

    A failed match of several groups may hide personal data, so it teaches
    nothing.  A single failed number is known to be none.
    """
    found, failed = pattern_spans(text)
    examples = []
    for start, end in _merged([(a, b) for a, kind, b in found if kind] + failed):
        numbers = stretch(text, start, end)
        inside = {(a, b): kind - 1 for a, kind, b in found if kind and start <= a and b <= end}
        known = {x[:2]: inside[x[2:]] for x in numbers.segments if x[2:] in inside}
        if numbers.n_groups == 1 or (len(known) == 1 and (start, end) in inside):
            examples.append((numbers, known))
    return examples


def fit(docs: DataFrame, max_docs: int = 2000, max_examples: int = 300) -> np.ndarray:
    """Weights learned from at most ``max_docs`` documents, the first by a hash
    of their ids, and ``max_examples`` stretches of numbers in them."""
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text in part.column("text").to_pylist():
                rows += [text[max(start - 1, 0) : end + 1] for start, end in _numbers(text or "")]
            yield pa.RecordBatch.from_pydict({"context": pa.array(rows, pa.string())})

    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").mapInArrow(batches, "context string")
    contexts = sample.orderBy(F.xxhash64("context"), "context").limit(max_examples).collect()
    return train([e for row in contexts for e in known_segments(row["context"])])


def _numbers(text: str) -> list[tuple[int, int]]:
    found, failed = pattern_spans(text)
    return [(a, b) for a, b in _merged([(a, b) for a, kind, b in found if kind] + failed) if b - a < 100]


SPAN = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("by_pattern", T.BooleanType()),
    ]
)


def find(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``pii``: the spans of personal data in ``text``, as kind,
    start, end (code points, end exclusive) and whether a pattern found them, in
    order of start and then kind.  A NULL text is empty.  An existing ``pii`` is
    replaced."""

    def spans(texts: pa.Array) -> list:
        return [_rows(all_spans(text or "", weights)) for text in texts.to_pylist()]

    return docs.withColumn("pii", python_column("text", T.ArrayType(SPAN), lambda: spans))


def redact(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with each stretch of personal data in ``text`` replaced by its kind
    in capitals and brackets.  Overlapping spans become one, named for the first."""

    def cleaned(texts: pa.Array) -> list:
        return [text and redacted(text, all_spans(text, weights)) for text in texts.to_pylist()]

    return docs.withColumn("text", python_column("text", T.StringType(), lambda: cleaned))


def redacted(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    parts, free = [], 0
    for start, kind, end, _ in spans:
        if start >= free:
            parts += [text[free:start], f"[{KINDS[kind].upper()}]"]
        free = max(free, end)
    return "".join(parts) + text[free:]


def _rows(spans: list[tuple[int, int, int, bool]]) -> list[dict]:
    return [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": base} for a, k, b, base in spans]
