from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest

from ledgerlake.operators import components, page_rank, trails, transfers
from ledgerlake.queries.transfers import TRANSFERS_CTE, transfer_rank
from ledgerlake.schemas import DATE, DOUBLE, TEXT, columns
from tests.compare import assert_rows, to_row_tuples, run_sql

EDGES_SCHEMA = columns(sender=TEXT, receiver=TEXT, date=DATE, amount=DOUBLE)
START_DATE = date(2026, 1, 1)


def reference_page_rank(edges: list[tuple]) -> list[tuple]:
    out_weights = defaultdict(float)
    in_neighbors = defaultdict(set)
    for sender, receiver, _, amount in edges:
        out_weights[sender] += amount
        in_neighbors[receiver].add(sender)
    nodes = {*out_weights, *in_neighbors}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes - out_weights.keys())
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for sender, receiver, _, amount in edges:
            contributions[receiver] += scores[sender] * amount / out_weights[sender]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, scores[node], len(in_neighbors.get(node, ()))) for node in nodes]


def reference_trace(edges: list[tuple]) -> list[tuple]:
    arrival_dates, previous_dates = {}, None
    while arrival_dates != previous_dates:
        previous_dates = dict(arrival_dates)
        for sender, receiver, day, amount in edges:
            if amount > 8000 or arrival_dates.get(sender, date.max) <= day:
                arrival_dates[receiver] = min(day, arrival_dates.get(receiver, day))
    direct_receivers = {receiver for _, receiver, _, amount in edges if amount > 8000}
    return [
        (account, day, account in direct_receivers)
        for account, day in arrival_dates.items()
    ]


@pytest.fixture
def steps(monkeypatch) -> list:
    """Record one entry for each `materialize_measured` call made by a graph job."""
    calls = []
    original_materialize = trails.materialize_measured
    for module in (components, trails):
        monkeypatch.setattr(
            module,
            "materialize_measured",
            lambda *args: calls.append(1) or original_materialize(*args),
        )
    return calls


@pytest.mark.parametrize(("folder", "large"), [("data_dir", False), ("odd_dir", True)])
def test_rank_matches_reference_page_rank(spark, request, folder, large):
    folder = request.getfixturevalue(folder)
    if large:
        request.getfixturevalue("as_if_large")
    edges = to_row_tuples(
        run_sql(
            f"WITH {TRANSFERS_CTE} SELECT sender, receiver, date, amount FROM transfers",
            folder,
        )
    )
    assert_rows(
        transfer_rank(spark, folder), reference_page_rank(edges), tolerance=1e-12
    )


def test_rank_without_dangling_nodes(table):
    edges = [
        ("a", "b", None, 1.0),
        ("b", "a", None, 3.0),
        ("b", "c", None, 0.001),
        ("c", "a", None, 2.0),
    ]
    assert_rows(
        page_rank.transfer_rank(table(EDGES_SCHEMA, *edges)),
        reference_page_rank(edges),
        tolerance=1e-12,
    )


@pytest.mark.parametrize(
    "job", [transfers.transfer_groups, trails.trace_money, page_rank.transfer_rank]
)
def test_empty_input_returns_no_rows(table, job):
    assert job(table(EDGES_SCHEMA)).isEmpty()


def test_pass_through_requires_forwarding_most_of_inflow_within_window(table):
    # Per account: (amount received on START_DATE, day offset of the outflow, amount sent).
    cases = {
        "mule": (250.0, 2, 225.0),
        "slow": (500.0, 3, 500.0),
        "early": (500.0, -1, 500.0),
    }
    cases |= {"keeps some": (500.0, 0, 449.99), "small": (249.99, 0, 249.99)}
    edges = [
        ("source", account, START_DATE, received)
        for account, (received, _, _) in cases.items()
    ]
    edges += [
        (account, "sink", START_DATE + timedelta(days), sent)
        for account, (_, days, sent) in cases.items()
    ]
    assert_rows(
        transfers.find_pass_through_accounts(table(EDGES_SCHEMA, *edges)),
        [("mule", START_DATE, 250.0, 225.0, 0.9)],
    )


def test_outflow_is_allocated_once_to_inflows_in_fifo_order(table):
    inflows = {
        "once": {0: 250.0, 1: 250.0, 2: 250.0},
        "split": {0: 100.0, 1: 300.0},
        "stale": {0: 900.0, 3: 300.0},
    }
    outflows = {"once": {2: 250.0}, "split": {1: 200.0, 3: 185.0}, "stale": {3: 5000.0}}
    edges = [
        ("x", account, START_DATE + timedelta(day), amounts[day])
        for account, amounts in inflows.items()
        for day in amounts
    ]
    edges += [
        (account, "y", START_DATE + timedelta(day), amounts[day])
        for account, amounts in outflows.items()
        for day in amounts
    ]
    expected = [
        ("once", 0, 250.0, 250.0, 1.0),
        ("split", 1, 300.0, 285.0, 0.95),
        ("stale", 3, 300.0, 300.0, 1.0),
    ]
    result_df = transfers.find_pass_through_accounts(table(EDGES_SCHEMA, *edges))
    assert_rows(
        result_df,
        [
            (account, START_DATE + timedelta(day), *metrics)
            for account, day, *metrics in expected
        ],
    )


def test_long_chain_converges_to_one_component_in_few_steps(table, steps, as_if_large):
    chain = [f"n{n:04d}" for n in range(2000)]
    edges = [
        *pairwise(chain),
        *(("hub", f"leaf{n}") for n in range(50)),
        ("y", "x"),
        ("x", "y"),
    ]
    expected = [(node, "n0000", 2000) for node in chain] + [
        ("x", "x", 2),
        ("y", "x", 2),
    ]
    expected += [
        (node, "hub", 51) for node in ("hub", *(f"leaf{n}" for n in range(50)))
    ]
    assert_rows(transfers.transfer_groups(table(EDGES_SCHEMA, *edges)), expected)
    assert 6 < len(steps) < 40


def test_long_path_is_fully_traced_in_few_steps(table, steps):
    rng = Random(8)
    edges = [
        (f"n{n}", f"n{n + 1}", START_DATE + timedelta(n // 20), 10.0 if n else 9000.0)
        for n in range(600)
    ]
    # Add transfers that predate the traced funds, a later alternative path, and a same-day cycle.
    edges += [
        (f"n{n}", f"n{n + 1}", START_DATE - timedelta(1), 10.0)
        for n in rng.sample(range(620), 100)
    ]
    edges += [
        ("n5", "n300", START_DATE + timedelta(40), 10.0),
        ("n590", "n585", START_DATE + timedelta(29), 10.0),
    ]
    assert_rows(trails.trace_money(table(EDGES_SCHEMA, *edges)), reference_trace(edges))
    assert len(steps) < 30


def test_hub_edges_into_long_path_do_not_slow_convergence(table, monkeypatch):
    calls, original_earliest = [], trails._earliest
    monkeypatch.setattr(
        trails, "_earliest", lambda *dfs: calls.append(1) or original_earliest(*dfs)
    )
    edges = [
        (f"n{n}", f"n{n + 1}", START_DATE, 10.0 if n else 9000.0) for n in range(600)
    ]
    # One hub has no incoming edges. The other is reachable only from the end of the path.
    edges += [
        (hub, f"n{n}", START_DATE, 10.0)
        for hub in ("a hub", "b hub")
        for n in range(601)
    ]
    edges += [("n600", "b hub", START_DATE, 10.0)]
    assert_rows(trails.trace_money(table(EDGES_SCHEMA, *edges)), reference_trace(edges))
    assert len(calls) < 25


def test_shortcut_edges_preserve_reachability(table, as_if_large, monkeypatch):
    monkeypatch.setattr(trails, "_STEPS_BEFORE_SHORTCUTS", 0)
    rng = Random(9)
    edges = [
        (
            *(f"n{node}" for node in rng.sample(range(70), 2)),
            START_DATE + timedelta(rng.randrange(4)),
            8000.0,
        )
        for _ in range(220)
    ]
    edges += [
        ("source", "n0", START_DATE, 8000.01),
        ("source", "n1", START_DATE + timedelta(2), 8000.01),
    ]
    assert_rows(trails.trace_money(table(EDGES_SCHEMA, *edges)), reference_trace(edges))
