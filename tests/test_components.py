"""Test that graph contraction converges in few passes regardless of the shuffle partition count."""

from itertools import pairwise
from random import Random

from kithnet.operators import components
from tests.helpers import new_session


def test_remaining_edges_are_not_spread_across_all_partitions(spark, monkeypatch):
    spark_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    passes = []
    original_materialize = components.materialize_measured

    def materialize_spy(df, label, **metrics):
        passes.append(label)
        return original_materialize(df, label, **metrics)

    monkeypatch.setattr(components, "materialize_measured", materialize_spy)
    path_edges = [(0, *edge) for edge in pairwise(Random(1).sample(range(300), 300))]
    edges_df = new_session(spark, spark_conf).createDataFrame(
        path_edges, "scope long, one long, other long"
    )
    labelled_nodes = components.component_labels(edges_df).collect()
    assert sorted(row.node for row in labelled_nodes) == list(range(300))
    assert len({row.label for row in labelled_nodes}) == 1
    assert len(passes) == 2
