"""Tests for distributed connected components against a reference graph search."""

from random import Random

import pyarrow as pa
import pytest

from billsentry.llm.components import connected_components
from tests.llm.corpora import find_min_reachable_nodes
from tests.support import session_settings

_random = Random(1)
GRAPHS = {
    "long path": [(node, node + 1) for node in range(-300, 300)],
    "large star": [(7, node) for node in range(5000)] * 2,
    "sparse": [(_random.randrange(2000), _random.randrange(2000)) for _ in range(1100)],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_assigns_component_root_to_each_node(spark, links):
    edges = pa.table(dict(zip(("node", "other"), zip(*links))))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 7}):
        rows = connected_components(
            spark.createDataFrame(edges).repartition(5)
        ).collect()
    roots = dict(rows)
    expected = find_min_reachable_nodes(links)
    assert len(roots) == len(rows)
    root_pairs = {
        (roots.get(node, node), min_node) for node, min_node in expected.items()
    }
    assert len(root_pairs) == len(dict(root_pairs)) == len(set(expected.values()))
