import random

from rowtide.operators.graph import connected_components, resolve_chains
from tests.support import to_multiset, make_df


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)]
    edges += [(1000, 1000 + n) for n in range(300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for node, peer in edges:
        merged = expected[node] | expected[peer]
        expected.update(dict.fromkeys(merged, merged))

    rows = [{"node": node, "peer": peer} for node, peer in edges + edges[:20]]
    components_df = connected_components(
        make_df(spark, rows, {"node": "bigint", "peer": "bigint"})
    )

    actual = {}
    for node, component in components_df.collect():
        actual.setdefault(component, []).append(node)
    assert all(component in members for component, members in actual.items())
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(members) for members in set(expected.values()) if len(members) > 1
    )


def test_resolves_chains_to_terminal_node_within_scope(spark):
    successors = {(1, n): n + 1 for n in range(100)} | {(1, 100): None}
    successors |= {(1, -n): 50 for n in range(1, 40)} | {(2, 0): 1, (2, 1): None}
    expected = []
    for scope, node in successors:
        tail, length = node, 1
        while successors[scope, tail] is not None:
            tail, length = successors[scope, tail], length + 1
        expected.append((scope, node, 10 * tail, length))

    schema = dict.fromkeys(["scope", "node", "next", "value"], "bigint")
    rows = [
        dict(zip(schema, (*key, successor, 10 * key[1])))
        for key, successor in successors.items()
    ]
    assert to_multiset(
        resolve_chains(make_df(spark, rows, schema), ["scope"])
    ) == to_multiset(expected)
