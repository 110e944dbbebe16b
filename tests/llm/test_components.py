import random

from salescope.llm.components import components


def expected(links):
    of = {x: x for link in links for x in link}
    for _ in of:
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_chains_stars_and_random_links(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(20, 40)] + [(60, i) for i in range(50, 60)] + [(7, 7), (3, 9), (9, 3)]
    links += [(draw.randrange(100, 160), draw.randrange(100, 160)) for _ in range(40)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == expected([x for x in links if x[0] != x[1]])


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
