from __future__ import annotations

from termstats.operators.components import connected_components


def test_long_chain_and_star_are_one_component_each(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = spark.createDataFrame([*chain, *star, (5, 5)], "u long, v long")
    found = {r.node: r.component for r in connected_components(edges, "u", "v").collect()}
    assert found == {**{i: 0 for i in range(201)}, **{1000 + i: 1000 for i in range(50)}}
