import random

from ledgerline.operators.graph import connected_components, edge_components


def plain_labels(edges):
    label = {}

    def root(x):
        while label.setdefault(x, x) != x:
            x = label[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        label[high] = low
    return {x: root(x) for x in label if root(x) != x}


def test_chains_stars_and_random_graphs(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(400, 600) if i != 500]
    loose = [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)]
    edges = chain + star + loose + [(7, 7)]
    rng.shuffle(edges)
    found = edge_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.label for r in found.collect()} == plain_labels([e for e in edges if e[0] != e[1]])


def test_binary_nodes_and_a_hub_with_nearly_all_edges(spark):
    name = lambda i: i.to_bytes(4, "big")
    edges = [(name(70_000), name(i)) for i in range(5, 20_005)] + [(name(i), name(i + 1)) for i in range(90_000, 90_004)]
    found = edge_components(spark.createDataFrame(edges, "a binary, b binary"))
    assert {bytes(r.node): bytes(r.label) for r in found.collect()} == plain_labels(edges)


def test_shared_links(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), (None,)], "node string")
    links = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", None), ("d", 3)], "node string, link int")
    found = {r.node: r.label for r in connected_components(nodes, links, "node", "link").collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "d": "d", None: None}
