"""Compare graph jobs with brute-force results on a graph with a hub, long chains, nested cycles and non-payments."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from chainhouse import schemas
from chainhouse.graph import clusters, cycles, pagerank, spreading, tracing
from tests.rows import (
    address,
    block,
    create_chain,
    create_df,
    sort_rows,
    tx,
    tx_hash,
    values,
)


def build_payments():
    rng = random.Random(3)
    random_edges = [tuple(rng.sample(range(30), 2)) for _ in range(45)] + [
        (leaf, 0) for leaf in range(30, 70)
    ]
    rng.shuffle(random_edges)
    long_cycle = [*pairwise(range(100, 220)), (219, 100)]
    long_chain = list(pairwise(range(300, 500)))
    linked_cycles = [
        (600, 601),
        (601, 600),
        (601, 602),
        (602, 603),
        (603, 604),
        (604, 603),
        (604, 603),
    ]
    watched_chain = [*pairwise(range(700, 711)), (710, 1)]
    # The direct path to 802 occurs after the longer one, and only the longer one precedes the payment to 803.
    detour = [(700, 801), (801, 802), (802, 803), (700, 802), (803, 700)]
    edges = (
        watched_chain + detour + random_edges + long_cycle + long_chain + linked_cycles
    )
    return [(address(payer), address(payee)) for payer, payee in edges]


PAYMENTS = build_payments()
NODES = sorted({node for payment in PAYMENTS for node in payment})
WATCHED_ADDRESSES = [address(700), address(801), address(602), address(9_999)]


def create_payment_chain(spark, payments, *extra_rows):
    rows = [
        tx(n, 1 + n // 100, n % 100, *payment) for n, payment in enumerate(payments)
    ]
    return create_chain(
        spark, [block(number) for number in range(20)], [*rows, *rows[::3], *extra_rows]
    )


@pytest.fixture(scope="module")
def chain(spark):
    bridge = (address(700), address(300))
    non_payments = [
        tx(9_001, 9, 1, *bridge, success=False),
        tx(9_002, 9, 2, *bridge, success=None),
        tx(9_003, 9, 3, *bridge, value_string=" 00 "),
        tx(9_004, 9, 4, *bridge, value_string="1.5"),
        tx(9_005, 0, 5, *bridge),
        tx(9_006, 77, 6, *bridge),
        tx(9_007, 9, 7, address(900), address(900)),
        tx(9_008, 9, 8, address(700), b""),
    ]
    return create_payment_chain(spark, PAYMENTS, *non_payments)


def watchlist(spark, addresses):
    return create_df(
        spark,
        [{"address": watched} for watched in [*addresses, *addresses, None]],
        schemas.WATCHLIST,
    )


def shortest_distances(edges, start):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def test_connected_components(chain):
    undirected = PAYMENTS + [payment[::-1] for payment in PAYMENTS]
    reach = {node: shortest_distances(undirected, node) for node in NODES}
    assert values(clusters.address_components(chain)) == [
        (node, min(reach[node]), len(reach[node])) for node in NODES
    ]


def test_circular_flow_groups_match_strongly_connected_components(chain):
    reach = {node: shortest_distances(PAYMENTS, node) for node in NODES}
    components = {
        node: {other for other in reach[node] if node in reach[other]} for node in NODES
    }
    expected = [
        (
            node,
            min(component),
            len(component),
            sum(component.issuperset(payment) for payment in PAYMENTS),
        )
        for node, component in components.items()
        if len(component) > 1
    ]
    assert values(cycles.circular_flow_groups(chain)) == expected


def test_pagerank_with_sharded_senders(chain):
    weights = Counter(PAYMENTS + [(address(700), address(300))] * 2)
    out_degree = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degree
        )
        inflow = Counter()
        for (source, target), weight in weights.items():
            inflow[target] += scores[source] * weight / out_degree[source]
        scores = {
            node: 0.15 / len(NODES) + 0.85 * (inflow[node] + dangling_mass / len(NODES))
            for node in NODES
        }
    assert dict(
        pagerank.address_pagerank(chain, edges_per_shard=2).collect()
    ) == pytest.approx(scores, rel=1e-12)


@pytest.fixture(params=[1, spreading.PLAIN_STEPS])
def any_number_of_plain_steps(request, monkeypatch):
    monkeypatch.setattr(spreading, "PLAIN_STEPS", request.param)


@pytest.mark.usefixtures("any_number_of_plain_steps")
def test_watchlist_hops_match_shortest_paths(spark, chain):
    routes = defaultdict(list)
    for origin in WATCHED_ADDRESSES:
        for node, hops in shortest_distances(PAYMENTS, origin).items():
            routes[node].append((hops, origin))
    expected = sorted((node, *min(candidates)) for node, candidates in routes.items())
    assert (
        values(tracing.watchlist_hops(chain, watchlist(spark, WATCHED_ADDRESSES)))
        == expected
    )


@pytest.mark.usefixtures("any_number_of_plain_steps")
def test_funds_are_traced_only_forward_in_time(spark, chain):
    watched = [address(700), address(602)]
    received = defaultdict(list)
    for n, (payer, payee) in enumerate(PAYMENTS):
        if payer in watched or payer in received:
            received[payee].append((1 + n // 100, n % 100, tx_hash(n), payer))
    expected = sorted(
        (node, *traced[0], len(traced))
        for node, traced in received.items()
        if node not in watched
    )
    assert (
        values(tracing.trace_watched_funds(chain, watchlist(spark, watched)))
        == expected
    )


def test_tracing_long_path_stops_at_out_of_order_payment(spark):
    edges = [(address(payer), address(payee)) for payer, payee in pairwise(range(800))]
    chain = create_payment_chain(spark, edges[700:] + edges[:700])
    traced_df = tracing.trace_watched_funds(chain, watchlist(spark, [address(0)]))
    assert values(traced_df, "payer", "address") == edges[:700]


def test_tracing_path_with_parallel_edges_converges_in_few_iterations(
    spark, monkeypatch
):
    calls = []
    original = spreading.materialize_measured
    monkeypatch.setattr(
        spreading, "materialize_measured", lambda df: calls.append(1) or original(df)
    )
    edges = [(address(payer), address(payee)) for payer, payee in pairwise(range(801))]
    # On every edge except the first, the earlier payment occurs before the traced funds arrive.
    traced = tracing.trace_watched_funds(
        create_payment_chain(spark, edges[::-1] + edges), watchlist(spark, [address(0)])
    )
    assert values(traced, "payer", "address", "traced_payments") == [
        (*edge, 1 + (edge == edges[0])) for edge in edges
    ]
    assert len(calls) < 36


def test_funding_roots(chain):
    lineage = {}
    for payer, payee in PAYMENTS:
        _, root, depth = lineage.setdefault(payer, (None, payer, 0))
        lineage.setdefault(payee, (payer, root, depth + 1))
    tree_sizes = Counter(root for _, root, _ in lineage.values())
    expected = sort_rows(
        (node, *entry, tree_sizes[entry[1]]) for node, entry in lineage.items()
    )
    assert values(tracing.funding_roots(chain)) == expected


def test_community_detection_splits_ring_of_cliques(spark):
    cliques = [
        [address(10 * clique + member) for member in range(6)] for clique in range(5)
    ]
    intra_edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    inter_edges = [
        (left[0], right[1]) for left, right in pairwise([*cliques, cliques[0]])
    ]
    actual = values(
        clusters.address_communities(
            create_payment_chain(spark, intra_edges + inter_edges)
        )
    )
    assert actual == [
        (member, clique[0], 6, 5 + (member in clique[:2]), 5)
        for clique in cliques
        for member in clique
    ]


@pytest.mark.parametrize(
    "job",
    [
        clusters.address_components,
        clusters.address_communities,
        cycles.circular_flow_groups,
        tracing.funding_roots,
    ],
)
def test_chain_without_payments_returns_no_rows(spark, job):
    assert job(create_payment_chain(spark, [])).isEmpty()
