"""Operators that compare rows: near-duplicates, labelled examples, lists, licences."""

import datetime as dt
import random

from pyspark.sql import functions as F

from basketry.operators.graph import components
from basketry.llm.licenses import scan
from basketry.llm.near_duplicates import class_links, classes_to_open, near_duplicates, rare_runs
from basketry.llm.toxicity import fit, score
from basketry.llm.url_filters import filter_captures, intervals


def text(draw, n=200):
    return [f"w{draw.randrange(10**6)}" for _ in range(n)]


def edited(draw, words, n):
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = "changed"
    return words


def test_near_duplicates(spark):
    draw = random.Random(3)
    rows, groups = [], []
    for size in (1, 2, 5, 200):
        first = text(draw)
        groups.append(range(len(rows), len(rows) + size))
        rows += [" ".join(first if i == 0 else edited(draw, first, 2)) for i in range(size)]
    shared = text(draw, 60)
    alone = range(len(rows), len(rows) + 20)
    rows += [" ".join(shared + text(draw)) for _ in alone]
    blank = range(len(rows), len(rows) + 3)
    rows += ["", None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("class_id", F.lit("x"))
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    expected = {i: g[0] for g in [*groups, *([i] for i in alone), blank] for i in g}
    assert found == expected
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_among_many_texts_near_the_threshold(spark):
    draw = random.Random(8)
    rows = [text(draw, 200)]
    while len(rows) < 150:
        rows.append(edited(draw, draw.choice(rows), draw.choice([4, 6, 9])))
    runs = [{tuple(row[i : i + 5]) for i in range(len(row) - 4)} for row in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert 10 < len(set(label)) < 140
    docs = spark.createDataFrame([(i, " ".join(row)) for i, row in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == dict(enumerate(label))


def test_links_between_texts_that_no_hub_joins(spark):
    # Made up for the test: one template with 40 own words each, and few true pairs.
    draw = random.Random(5)
    template, rows = text(draw, 400), []
    for i in range(300):
        row = list(template)
        for at in draw.sample(range(400), 16):
            row[at] = f"own{i}x{at}"
        rows.append(row)
    pairs = draw.sample(range(300), 20)
    for a, b in zip(pairs[::2], pairs[1::2], strict=True):
        rows[b] = [*rows[a][:200], "edit", *rows[a][201:]]
    runs = [{tuple(row[i : i + 5]) for i in range(len(row) - 4)} for row in rows]
    expected = {(i, j) for j in range(300) for i in range(j) if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])}
    docs = spark.createDataFrame([(i, i, " ".join(row)) for i, row in enumerate(rows)], "id long, label long, text string")
    found = {tuple(sorted(r)) for r in class_links(docs, 0.8).collect()}
    assert 10 <= len(expected) < 300 and expected == found


def test_texts_meet_a_large_class_by_groups(spark):
    # Made up for the test: a class of 600 near copies and texts that lie just out of its reach.
    draw = random.Random(6)
    template = text(draw, 300)
    members = [edited(draw, template, 1) for _ in range(600)]
    outside = [[f"own{i}x{n}" if n % 60 < 9 else word for n, word in enumerate(template)] for i in range(40)]
    rows = [(i, 0 if i < 600 else i, " ".join(row)) for i, row in enumerate([*members, *outside])]
    docs = spark.createDataFrame(rows, "id long, label long, text string")
    groups = docs.select("id", F.when(F.col("label") == 0, F.col("id") % 5).otherwise(F.col("id")).alias("group"))
    groups = groups.withColumn("members", F.when(F.col("id") < 600, 600).otherwise(1))
    looks = classes_to_open(rare_runs(docs, 0.8), groups, 0.8).collect()
    assert {r.id for r in looks} <= set(range(600, 640)) and len(looks) <= 40 * 5
    assert class_links(docs, 0.8).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.id: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def labelled(spark, n):
    # Made-up words: those beginning in "zorg" mark the toxic examples.
    draw = random.Random(4)
    rows = []
    for i in range(n):
        toxic = int(i % 5 == 0)
        words = text(draw, 60) + ["common"] * 3 + [f"Zorg{draw.choice('abcdef')}x"] * (2 * toxic)
        draw.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_rows(spark):
    rows = labelled(spark, 900)
    index = fit(rows.drop("toxic"), rows.drop("text"), F.col("doc_id") < 600)
    found = score(rows.withColumn("score", F.lit("old")), index).filter("doc_id >= 600").toPandas()
    assert ((found.score >= 0.7) == (found.toxic == 1)).mean() > 0.98
    assert all(len(e) > 0 for e in found.evidence[found.toxic == 1])
    odd = score(spark.createDataFrame([(None,), ("",)], "text string"), index).toPandas()
    assert (odd.score < 0.1).all()


def test_scores_keep_the_share_of_toxic_rows_when_examples_are_sampled(spark):
    # Made-up words: "zorg" stands in every toxic text and in 3 of 10 others.
    rows = [(i, "zorg" if i % 10 == 0 or i // 10 % 10 < 3 else "plain", int(i % 10 == 0)) for i in range(2000)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = fit(rows.drop("toxic"), rows.drop("text"), max_examples=200)
    found = {r.text: r.score for r in score(rows.select("text").distinct(), index, k=400).collect()}
    assert abs(index.base_rate - 0.1) < 0.01
    assert abs(found["zorg"] - 200 / (200 + 540)) < 0.06
    assert found["plain"] < 0.1


def test_block_bounds_leave_out_no_neighbour(spark):
    rows = labelled(spark, 900)
    index = fit(rows.drop("toxic"), rows.drop("text"))
    for query in index.vectors[::7]:
        term = query.nonzero()[0]
        _, cosines = index.nearest(term, query[term], 10)
        assert abs(cosines - sorted(index.vectors @ query, reverse=True)[: len(cosines)]).max() < 1e-5


def test_no_labels(spark):
    rows = labelled(spark, 10)
    index = fit(rows.drop("toxic"), rows.drop("text").limit(0))
    assert score(rows, index).count() == 10


def day(n):
    return dt.datetime(2023, 1, 1) + dt.timedelta(days=n)


def test_captures_meet_the_list_of_their_day(spark):
    changes = [
        ("ads", "example.com", day(10), True),
        ("ads", "example.com", day(12), True),
        ("ads", "example.com", day(20), False),
        ("ads", "example.com", day(30), True),
        ("ads", "other.org/bad", day(0), True),
        ("ads", None, day(0), True),
    ]
    changes = spark.createDataFrame(changes, "list_name string, entry string, changed_at timestamp, listed boolean")
    assert intervals(changes).count() == 3
    captures = [
        (1, "https://www.a.example.com/x", day(9), False),
        (2, "https://www.a.example.com/x", day(10), True),
        (3, "http://EXAMPLE.com:80", day(19), True),
        (4, "http://example.com", day(20), False),
        (5, "http://example.com/?q", day(99), True),
        (6, "http://notexample.com/", day(15), False),
        (7, "http://other.org/bad/page.html?x=1", day(5), True),
        (8, "http://other.org/badger", day(5), False),
        (9, None, day(5), False),
        (9, None, day(5), False),
        (10, "http://example.com", None, False),
    ]
    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, expected boolean")
    found = sorted((r.page_id, r.blocked) for r in filter_captures(table, changes).collect())
    assert found == sorted((c[0], c[3]) for c in captures)


def test_licences_come_from_notices_or_folders_above(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/main.py", "plain text"),
        ("a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("a/x.py", "x\n# Licensed under the Apache License, Version 2.0.\ny"),
        ("a/y.py", None),
        ("top.py", "we talk about a license here and there, but grant none at all"),
        (None, "text"),
    ]
    rows = scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.license, r.basis) for r in rows} == {
        "a/LICENSE": ("MIT", "notice"),
        "a/b/c/main.py": ("GPL-3.0", "folder"),
        "a/b/COPYING.txt": ("GPL-3.0", "notice"),
        "a/x.py": ("Apache-2.0", "notice"),
        "a/y.py": ("MIT", "folder"),
        "top.py": (None, None),
        None: (None, None),
    }
