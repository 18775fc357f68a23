"""Check the graph algorithms against dense or single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from newsdesk.graph.arcs import contract_graph
from newsdesk.graph.components import connected_components
from newsdesk.operators import similarity
from newsdesk.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from newsdesk.reports.network import entity_centrality, entity_communities
from newsdesk.schemas import HEADLINES
from tests.rows import make_df, headline, table, collect_sorted_tuples


def make_headlines_with_entities(spark, person_lists):
    rows = [
        headline(n, persons=persons, places=None)
        for n, persons in enumerate(person_lists)
    ]
    return make_df(spark, HEADLINES, rows)


def get_member_sets(assignment):
    members = defaultdict(set)
    for member, group in assignment:
        members[group].add(member)
    return {frozenset(group) for group in members.values()}


def test_centrality_matches_exact_solution_within_tolerance(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "-1"})
    star = [["hub", f"leaf {n}"] for n in range(40)]
    chain = [[f"link {n}", f"link {n + 1}"] for n in range(15) for _ in range(n + 1)]
    edge_cases = [None, [], ["alone"], ["", "a:b", None, ""], ["hub", "link 0", "hub"]]
    person_lists = star + chain + edge_cases

    weights = Counter(
        pair
        for persons in person_lists
        for pair in combinations(sorted(set(persons or []) - {None}), 2)
    )
    names = sorted({name for pair in weights for name in pair})
    adjacency = np.array(
        [[weights[a, b] + weights[b, a] for b in names] for a in names]
    )
    coefficients = np.eye(len(names)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(names), 0.15 / len(names)))

    centrality = entity_centrality(make_headlines_with_entities(spark, person_lists))
    assert collect_sorted_tuples(centrality, "lemma", "n_neighbours", "score") == [
        (name, np.count_nonzero(row), pytest.approx(score, rel=0.005))
        for name, row, score in zip(names, adjacency, exact_scores)
    ]


def test_communities_match_planted_cliques_despite_bridge_edges(spark):
    cliques = [[f"{prefix}{n}" for n in range(5)] for prefix in "abc"]
    bridges = [["a0", "b1"], ["a0", "c1"], ["b1", "c1"]]
    edge_cases = [None, ["alone"], ["", "a:b", None]]
    communities = entity_communities(
        make_headlines_with_entities(spark, cliques * 3 + bridges + edge_cases)
    )
    assert get_member_sets(
        collect_sorted_tuples(communities, "lemma", "community")
    ) == set(map(frozenset, [*cliques, ["", "a:b"]]))
    assert collect_sorted_tuples(communities.filter("lemma = 'a3'")) == [
        ("persons", "a3", 12, "persons:a0", 5)
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = range(1000, 1200)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star[:-1]),
        (-1, -2),
        (-2, -1),
    ]
    components = connected_components(table(spark, "a bigint, b bigint", edges))
    assert get_member_sets(collect_sorted_tuples(components)) == set(
        map(frozenset, [chain, star, [-1, -2]])
    )


def test_cosine_similarity_is_independent_of_block_size(spark, monkeypatch):
    monkeypatch.setattr(similarity, "OWNERS_PER_BLOCK", 4)
    monkeypatch.setattr(similarity, "FEATURES_PER_BLOCK", 7)
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 9, (13, 20)) * (rng.random((13, 20)) < 0.2)
    entries = [
        (f"{i:02}", str(j), int(matrix[i, j])) for i, j in zip(*matrix.nonzero())
    ]
    profiles = table(spark, "owner string, feature string, weight bigint", entries)
    assert collect_sorted_tuples(similarity.cosine_similarities(profiles)) == [
        (
            f"{i:02}",
            f"{j:02}",
            sum(a * b > 0),
            pytest.approx(a @ b / np.sqrt(a @ a * (b @ b))),
        )
        for (i, a), (j, b) in combinations(enumerate(matrix), 2)
        if a @ b
    ]


def test_cosine_similarity_uses_multiple_tasks_with_few_owners(spark, monkeypatch):
    original_multiply = similarity._multiply

    def multiply_and_tag_partition(key, entries):
        return original_multiply(key, entries).assign(
            n_shared=1 << 4 * TaskContext.get().partitionId()
        )

    monkeypatch.setattr(similarity, "_multiply", multiply_and_tag_partition)
    profiles = spark.range(600).selectExpr(
        "hex(id % 2) owner", "hex(id DIV 2) feature", "1 weight"
    )
    assert similarity.cosine_similarities(profiles).first().n_shared.bit_count() > 3


def test_contract_graph_avoids_hub_skew_with_broadcast_disabled(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "-1", "spark.sql.adaptive.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "32"})
    arcs = spark.range(1, 9001, numPartitions=32).selectExpr("id AS src", "0L AS dst")
    contracted = contract_graph(
        arcs, Lookup.of(spark.range(9001).selectExpr("id", "-id"))
    )
    partition_sizes = [
        n for _, n in contracted.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 5


def test_communities_are_detected_with_broadcast_disabled(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "-1"})
    cliques = [[f"{prefix}{n}" for n in range(4)] for prefix in "ab"]
    communities = entity_communities(
        make_headlines_with_entities(spark, [*cliques * 2, ["a0", "b0"]])
    )
    assert get_member_sets(
        collect_sorted_tuples(communities, "lemma", "community")
    ) == set(map(frozenset, cliques))
