"""The set join against all pairs."""

import random
import re

from pyspark.sql import functions as F

from basketry.llm import set_join


def plain_components(texts):
    """Number of runs of three words and least linked row of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))})
    label = list(range(len(texts)))
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), at) for i, (s, at) in enumerate(zip(sets, label))]


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clashing = docs.withColumns({name: F.lit("x") for name in ("id", "n", "group", "token", "label")})
    return sorted(map(tuple, set_join.set_join(clashing).collect()))


def edited(draw, words, n):
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


def test_odd_texts(spark):
    ten = " ".join(f"w{i}" for i in range(11))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One  two", "É a b", "é a b", ten, ten + " w11", ten + " w11 w12", "one", "x " * 500, "x"]
    assert found(spark, texts) == plain_components(texts)
    assert found(spark, []) == []


def test_copies_of_templates_near_the_threshold(spark, monkeypatch):
    # Small groups, so that one template's copies fill many of them.
    monkeypatch.setattr(set_join, "GROUP", 8)
    draw = random.Random(2)
    texts = []
    for length in (12, 40, 150):
        template = [f"t{length}x{i}" for i in range(length)]
        texts += [" ".join(edited(draw, template, draw.randrange(length // 12 + 1))) for _ in range(90)]
    passage = " ".join(f"common{i}" for i in range(30))
    texts += [passage + " " + " ".join(f"own{draw.randrange(10**6)}" for _ in range(40)) for _ in range(60)]
    draw.shuffle(texts)
    expected = plain_components(texts)
    assert 80 < len({at for _, _, at in expected}) < 300
    assert found(spark, texts) == expected


def test_chains_of_links_across_groups(spark, monkeypatch):
    monkeypatch.setattr(set_join, "GROUP", 2)
    # Each text drops a word at the front and gains one at the end.
    texts = [" ".join(f"w{i}" for i in range(at, at + 60)) for at in range(0, 120, 3)]
    expected = plain_components(texts)
    assert {at for _, _, at in expected} == {0}
    assert found(spark, texts) == expected
