"""Tests for connected components, including components that span multiple tasks."""

from __future__ import annotations

import random

from termweave.llm.components import find_roots
from tests.llm.support import component_min_ids
from tests.support import frame, settings, collect_sorted_tuples


def test_finds_roots_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(0).sample(range(90), 90)
    path = nodes[:24]
    star = nodes[24:80]
    cycle = nodes[80:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = collect_sorted_tuples(
            find_roots(frame(spark, edges * 2, "a long, b long")).frame
        )
    expected = enumerate(component_min_ids(range(90), edges))
    assert roots == [(node, root) for node, root in expected if node != root]
