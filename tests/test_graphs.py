"""Test hierarchies, connected components and random walks against pure Python references."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from starspan.operators.graphs import find_ancestors, connected_components
from starspan.reports.lifecycles import status_outcome_odds
from starspan.reports.staff import handoff_groups
from starspan.sources.tables import create_literal_df
from starspan.sql_text import load_sql
from tests.support import assert_rows, run_sql


def reference_connected_components(node_sets) -> list[set]:
    components = []
    for nodes in map(set, node_sets):
        merged = nodes.union(
            *(component for component in components if component & nodes)
        )
        components = [
            component for component in components if not component & nodes
        ] + [merged]
    return components


def test_find_ancestors_follows_long_chains_and_stops_at_cycles(spark):
    chain = {node: node + 1 for node in range(20)} | {20: None}
    cycles = {30: 30, 31: 30, 40: 41, 41: 42, 42: 43, 43: 44, 44: 40, 45: 42, 46: 45}
    parents, expected = chain | cycles, []
    for node in parents:
        path = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
        expected += [(node, ancestor, depth) for depth, ancestor in enumerate(path)]
    assert_rows(
        find_ancestors(
            create_literal_df(spark, parents.items(), "node int, parent int")
        ),
        expected,
    )


def test_connected_components_of_chains_hubs_and_random_edges(spark):
    rng = Random(0)
    edges = [
        *pairwise(range(100)),
        *pairwise(rng.sample(range(100, 200), 100)),
        *((250, leaf) for leaf in range(200, 300)),
        *((rng.randint(-200, -1), rng.randint(-200, -1)) for _ in range(120)),
        (500, 500),
    ]
    expected = [
        (node, min(component))
        for component in reference_connected_components(edges)
        for node in sorted(component)[1:]
    ]
    assert_rows(
        connected_components(create_literal_df(spark, edges, "a int, b int")), expected
    )


def test_handoff_groups_connect_assignees_of_same_item(
    spark, sample_dir, awkward_dir, for_each
):
    @for_each([sample_dir, awkward_dir])
    def check(data_dir):
        assignees_by_item = defaultdict(set)
        for row in run_sql("FROM raw_work_item", data_dir):
            assignees_by_item[row["work_item_id"]].add(row["assigned_to"])
        expected = [
            (
                member,
                min(group),
                len(group),
                sum(assignees <= group for assignees in assignees_by_item.values()),
            )
            for group in reference_connected_components(assignees_by_item.values())
            for member in group
        ]
        assert_rows(handoff_groups(spark, data_dir), expected)


@pytest.mark.usefixtures("eager_splitting")
@pytest.mark.parametrize(("tables", "steps"), [("sample_dir", 30), ("awkward_dir", 3)])
def test_outcome_odds_match_markov_chain_reference(spark, request, tables, steps):
    data_dir = request.getfixturevalue(tables)
    transitions = defaultdict(Counter)
    for stay in run_sql(load_sql("stays"), data_dir):
        next_states = (
            []
            if stay["is_current"]
            else [(stay["next_location_id"], stay["next_status_id"])]
        )
        transitions[stay["location_id"], stay["status_id"]].update(next_states)

    def compute_probabilities(outcome: int) -> dict:
        probabilities = {state: float(state[1] == outcome) for state in transitions}
        for _ in range(steps):
            probabilities = probabilities | {
                state: sum(
                    probabilities[target] * count for target, count in outgoing.items()
                )
                / outgoing.total()
                for state, outgoing in transitions.items()
                if outgoing and state[1] not in (3, 5)
            }
        return probabilities

    resolved = compute_probabilities(3)
    withdrawn = compute_probabilities(5)
    expected = [
        (*state, outgoing.total(), resolved[state], withdrawn[state])
        for state, outgoing in transitions.items()
    ]
    assert_rows(status_outcome_odds(spark, data_dir, steps), expected)
