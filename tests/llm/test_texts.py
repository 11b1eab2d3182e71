"""Operators on single texts, against plain Python versions of the same rules."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import bpe, fingerprints, mixing, pii, quality, token_counts, words

BLANK = re.compile(r"[^\x20\x09-\x0D]+")

# Made up for the tests: empty, blank, very long and repetitive texts.
ODD = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c a b c a b c",
    "x " * 30_000,
    "é漢字😀 " * 50,
    "same line\nsame line\nother | menu | home",
    "a\x0bb\x0cc d",
]


def frame(spark, texts):
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def random_texts(n, parts, seed=1, most=40):
    draw = random.Random(seed)
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, most))) for _ in range(n)]


def test_quality_measures(spark):
    texts = ODD + random_texts(200, ["a ", "b ", "c ", "\n", "#", "  ", "dd"], most=120)
    rows = {r.doc_id: r for r in quality.quality(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        tokens = BLANK.findall(text or "")
        windows = Counter(zip(tokens, tokens[1:], tokens[2:]))
        repeated = {
            j + k for j in range(len(tokens) - 2) if windows[tuple(tokens[j : j + 3])] > 1 for k in range(3)
        }
        lines = [x for x in (text or "").split("\n") if BLANK.search(x)]
        row = rows[i]
        assert row.n_words == len(tokens)
        assert row.word_chars == sum(map(len, tokens))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(tokens) < 50 or 2 * len(repeated) > len(tokens))


def test_lines_are_judged_alone(spark):
    prose = "\n".join(f"Number{i} says{i} something{i} of{i} its{i} own{i}." for i in range(20))
    page = f"Home | News | Shop | About\n{prose}\nBUY!! NOW!! HERE!!\nAll rights reserved 2020"
    kept, menu = quality.quality(frame(spark, [page, "Home | News | Shop\n" * 30])).orderBy("doc_id").collect()
    assert kept.kept and kept.clean_text == prose
    assert not menu.kept


def test_judging_after_a_filter_stays_linear(spark):
    """A filter on a measure is pushed below it; long texts must still be quick."""
    long = frame(spark, [" ".join(map(str, range(100_000)))] * 2)
    assert quality.quality(long).filter("n_repeat_words = 0 and not base_failed").count() == 2


def shingles(text):
    tokens = BLANK.findall(text or "")
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set()


def test_fingerprints_estimate_overlap(spark):
    draw = random.Random(5)
    base = [str(draw.random()) for _ in range(2000)]
    pairs = [(" ".join(base), " ".join(base[:n] + [str(i) for i in range(2000 - n)])) for n in (0, 500, 1500, 2000)]
    pairs += [("a b", "a b"), ("", None), ("a b c", ""), (" ".join(base[:40]), " ".join(base[:60]))]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    a, b = fingerprints.fingerprint(df.a), fingerprints.fingerprint(df.b)
    made = df.select("i", a.alias("a"), b.alias("b")).select(
        "i",
        fingerprints.resemblance(F.col("a"), F.col("b")).alias("j"),
        fingerprints.containment(F.col("a"), F.col("b")).alias("c"),
        fingerprints.distinct_shingles(F.col("a")).alias("n"),
    )
    for row, (x, y) in zip(made.orderBy("i").collect(), pairs, strict=True):
        x, y = shingles(x), shingles(y)
        assert row.j == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.15)
        assert row.c == pytest.approx(len(x & y) / len(x) if x else 1, abs=0.25)
        assert row.n == pytest.approx(len(x), rel=0.3)


def test_merged_fingerprint_is_that_of_all_parts(spark):
    texts = [" ".join(str(i * j) for i in range(300)) for j in range(1, 6)]
    prints = fingerprints.add_fingerprints(frame(spark, texts)).withColumn("part", F.lit("p"))
    merged = fingerprints.merge_fingerprints(prints, ["part"]).first().fingerprint
    every = {h for r in prints.collect() for h in r.fingerprint}
    assert merged == sorted(every)[: fingerprints.SIZE]


def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_bpe_parts_join_to_the_whole():
    lines = vocabulary()
    whole = bpe._codec(lines, 1 << 60).leaf
    parts = ["a", "b", "th", "e", " ", "  ", "\n", "é", "漢", "1", "23", "!", "###", "'s", "ing", "\x1c", " ", "😀"]
    for leaf in (3, 20):
        codec = bpe._codec(lines, leaf)
        for text in random_texts(400, parts, most=200) + ["ab" * 5000, " " * 3000]:
            ids = np.frombuffer(codec.encode(text), "<u4").tolist()
            assert ids == whole.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_bpe_round_trip(spark):
    rows = bpe.decode(bpe.encode(frame(spark, ODD))).collect()
    assert all(bytes(r.decoded).decode() == (r.text or "") and r.n_words == "kept" for r in rows)


PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", match[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            luhn = sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
            fits = {
                0: True,
                1: all(int(p) <= 255 for p in match[0].split(".")) if kind == 1 else False,
                2: 12 <= len(digits) <= 19 and luhn,
                3: 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_personal_data_patterns():
    # Made-up numbers and addresses.
    parts = ["1", "25", "4111111111111111", ".", " ", "-", "+", "(", ")", "@", "a", "b.c", "1.2", "x@y.z", "_"]
    for text in random_texts(5000, parts, most=25) + ["9" * 50_000, "1." * 20_000, "@" * 20_000, "+1" * 20_000]:
        if len(text) < 1000:
            assert pii.pattern_spans(text)[0] == plain_spans(text)
        else:
            pii.pattern_spans(text)


def test_random_field_parts_numbers_that_stand_together(spark):
    # Made-up phone and card numbers, alone to learn from and side by side to find.
    draw = random.Random(2)
    texts = []
    for _ in range(200):
        phone = f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
        texts.append(f"call {phone} or 4111111111111111 from 10.0.0.{draw.randint(1, 255)} order {draw.randint(10**15, 10**16)}")
    weights = pii.fit(frame(spark, texts))
    both = "so +1 (262) 555-3752 4111111111111111 it is"
    rows = pii.find(frame(spark, [both, None, "order 1234567890123456"]), weights).orderBy("doc_id").collect()
    assert [(s.kind, both[s.start : s.end], s.by_pattern) for s in rows[0].pii] == [
        ("phone", "+1 (262) 555-3752", False),
        ("card", "4111111111111111", False),
    ]
    assert rows[1].pii == [] and rows[2].pii == []
    assert pii.redact(frame(spark, [both, None]), weights).orderBy("doc_id").first().text == "so [PHONE] [CARD] it is"


def test_shared_beginnings_give_the_counts_of_single_words(spark):
    scores = {"▁": -5.0, "a": -3.0, "b": -3.5, "ab": -4.0, "▁a": -4.5, "aba": -5.5, "bab": -5.2}
    counter = token_counts.Counter(scores)
    vocabulary = {w for w in random_texts(300, ["a", "b", "é"], most=9) if w}
    counter.learn(vocabulary)

    def splits(text):
        if not text:
            yield 0.0, 0
            return
        n = len(text[-1].encode())
        for score, count in splits(text[:-1]):
            yield score + n * counter.byte_score, count + n
        for piece, own in scores.items():
            if text.endswith(piece):
                for score, count in splits(text[: -len(piece)]):
                    yield score + own, count + 1

    for word in vocabulary:
        ways = list(splits("▁" + word))
        top = max(score for score, _ in ways)
        assert counter[word] in {count for score, count in ways if score > top - 1e-9}
    counter.learn(["ab"])
    rows = token_counts.count_tokens(frame(spark, ["ab ab", None, ""]), scores).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_tokens) for r in rows] == [(2, 2 * counter["ab"]), (0, 0), (0, 0)]


def test_mix_meets_targets_to_the_word(spark):
    rows = [(i, "w " * (i % 7), None if i % 5 == 0 else "hot" if i % 3 else "cold") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9999, None, "silent")], "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    taken = mixed.toPandas()
    again = {r.doc_id: r.taken for r in mixing.mix(docs).collect()}
    assert again == dict(zip(taken.doc_id, taken.taken, strict=True))
    assert (taken.taken <= 3 * taken["size"]).all()
    for _, group in taken.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 0.5
    copies = mixing.take(docs, mixed).select(words.word_count(F.col("text")).alias("n")).toPandas()
    assert copies.n.sum() == taken.taken.sum()


def test_full_sources_pass_their_share_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 50), (None, 7)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 30, "b": 866, "c": 150, None: 21}


def test_empty_tables(spark):
    none = frame(spark, []).withColumn("source", F.lit("s"))
    weights = pii.fit(none)
    for made in (
        quality.quality(none),
        fingerprints.add_fingerprints(none),
        bpe.decode(bpe.encode(none)),
        pii.find(none, weights),
        token_counts.count_tokens(none, {"a": -1.0}),
        mixing.mix(none),
    ):
        assert made.count() == 0
