"""Barcode linking on made-up graphs, against a union-find."""

from pricelens.operators.graph import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_article = {}
    for barcode, article in edges:
        by_article.setdefault(article, []).append(barcode)
    for members in by_article.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def _graph():
    # made-up barcodes: a long path (each article links two neighbours), a star
    # around one shared code, and barcodes with no article at all
    path = [f"p{i:02d}" for i in range(14)]
    edges = [(path[i], f"k|{i}") for i in range(13)] + [(path[i + 1], f"k|{i}") for i in range(13)]
    star = ["s0"] + [f"s{i}" for i in range(1, 8)]
    edges += [("s0", f"m|{i}") for i in range(1, 8)] + [(f"s{i}", f"m|{i}") for i in range(1, 8)]
    edges += [("p13", "k|0")]
    nodes = path + star + ["lone1", "lone2"]
    return nodes, edges


def test_components_match_union_find(spark):
    nodes, edges = _graph()
    first = {}
    links = [(first.setdefault(article, barcode), barcode) for barcode, article in edges]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    expected = _union_find(nodes, edges)
    assert got == {n: c for n, c in expected.items() if not n.startswith("lone")}


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
