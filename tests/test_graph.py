"""Connected components on shapes that need many merges."""

from wattlake.operators.graph import connected_components


def test_chains_stars_loops_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(400, i) for i in range(401, 450)]
    edges = chain + star + star + [(500, 500), (None, 1), (7, 3), (3, 7), (7, 9)]
    got = {r.node: r.component for r in connected_components(
        spark, spark.createDataFrame(edges, "src long, dst long")).collect()}
    want = {i: 100 for i in range(100, 301)} | {i: 400 for i in range(400, 450)} | {500: 500, 3: 3, 7: 3, 9: 3}
    assert got == want


def test_text_nodes_and_no_edges(spark):
    edges = spark.createDataFrame([("b", "c"), ("a", "b")], "src string, dst string")
    assert {tuple(r) for r in connected_components(spark, edges).collect()} == {("a", "a"), ("b", "a"), ("c", "a")}
    assert connected_components(spark, edges.limit(0)).count() == 0
