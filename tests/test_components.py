"""Connected components of long chains and stars."""

from __future__ import annotations

from perkflow.operators.components import components


def test_chain_star_and_single_nodes(spark):
    chain = [(i, f"c{j}") for i in range(300) for j in (i, i + 1)]  # neighbours share a value
    star = [(i, "hub") for i in range(1000, 1100)]
    edges = spark.createDataFrame([*chain, *star, (5000, None), (None, "hub")], "node long, via string")
    want = {i: 0 for i in range(300)} | {i: 1000 for i in range(1000, 1100)} | {5000: 5000}
    assert {r.node: r.label for r in components(edges).collect()} == want
