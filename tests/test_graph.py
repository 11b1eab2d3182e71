import random

import pytest

from basketry.operators.graph import components


@pytest.mark.parametrize("one_task", [0, 10**6], ids=["rounds", "one task"])
def test_components(spark, one_task):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    links += [(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(220)]
    label = {x: x for link in links for x in link}
    for a, b in links * 2:
        low, high = sorted((label[a], label[b]))
        label = {x: low if at == high else at for x, at in label.items()}
    found = components(spark.createDataFrame(links, "a long, b long"), one_task)
    assert {r.id: r.label for r in found.collect()} == {x: at for x, at in label.items() if x != at}
    assert components(spark.createDataFrame([], "a long, b long"), one_task).count() == 0
