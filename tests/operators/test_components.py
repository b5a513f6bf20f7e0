from collections import defaultdict

from obsflow.operators.components import connected_components
from tests.support.rows import make_df


def collect_components(spark, edges):
    nodes_by_component = defaultdict(set)
    for row in connected_components(
        make_df(spark, "node int, other int", edges)
    ).collect():
        nodes_by_component[row.component].add(row.node)
    assert all(label == min(nodes) for label, nodes in nodes_by_component.items())
    return sorted(nodes_by_component.values(), key=min)


def test_chain_star_and_pair_form_separate_components(spark):
    chain = [(n, n + 1) for n in range(199)]
    star = [(leaf, 1000) for leaf in range(1001, 4000)]
    pair = [(5000, 5001), (5001, 5000), (5000, 5000)]

    expected = [set(range(200)), set(range(1000, 4000)), {5000, 5001}]
    assert collect_components(spark, chain + star + pair) == expected


def test_excludes_node_with_only_a_self_loop(spark):
    assert collect_components(spark, [(1, 1)]) == []
