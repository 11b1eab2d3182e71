"""Near-duplicate reviews against an all-pairs comparison in Python."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from basketry.operators.similarity import candidate_pairs, near_duplicate_pairs, shingle_set
from basketry.plans import facts
from basketry.sources.tables import purchase_facts


def _shingles(text):
    words = [w for w in re.split(r"[^\w]+|_", text.lower()) if w]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def _brute(texts, threshold):
    sets = {t: _shingles(t) for t in set(texts)}
    out = {}
    for a, b in itertools.combinations(sorted(t for t in sets if sets[t]), 2):
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if sim >= threshold:
            out[(a, b)] = sim
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reviews_match_all_pairs(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    reviews = [r.review for r in purchase_facts(spark, folder).where("char_length(review) >= 200").select("review").distinct().collect()]
    got = {(r.review_a, r.review_b): r.similarity for r in facts.near_duplicate_reviews(spark, folder).collect()}
    want = _brute(reviews, 0.9)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_prefix_filter_finds_every_close_pair(spark):
    # Made-up texts: a base sentence and edited copies of it.
    base = " ".join(f"word{i}" for i in range(60))
    texts = [base, base + " extra", base.replace("word30", "other"), "unrelated " * 40, base[::-1], "a b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for threshold in (0.5, 0.7, 0.9):
        got = {(r.text_a, r.text_b): r.similarity for r in near_duplicate_pairs(df, "t", threshold).collect()}
        want = _brute(texts, threshold)
        assert set(got) == set(want)


def test_texts_of_few_words_hardly_meet(spark):
    # Made-up reviews over twelve words, so that all share many shingles, and one edited copy.
    rnd = random.Random(5)
    texts = [" ".join(rnd.choice("abcdefghijkl") for _ in range(200)) for _ in range(150)]
    texts.append(texts[0] + " z")
    hashes = F.transform(shingle_set(F.col("text")), lambda shingle: F.xxhash64(shingle))
    rows = spark.createDataFrame(list(enumerate(texts)), "tid long, text string").select("tid", hashes.alias("hashes"))
    found = candidate_pairs(rows.withColumn("n", F.size("hashes")), 0.9).collect()
    assert (0, 150) in {(r.a, r.b) for r in found}
    assert len(found) < 50
