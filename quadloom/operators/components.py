"""Scalable connected components for arbitrarily large graphs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadloom.operators.joins import salted_join
from quadloom.raster.labels import find_connected_components
from quadloom.session import materialize, repartition_by_keys

MAX_LOCAL_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return a component ``label`` for each ``node`` that has an edge.

    The label is the ID of one of the component's nodes. ``edges`` has BIGINT node IDs ``src`` and
    ``dst``, and an optional ``district`` column that groups a bounded number of nearby edges.
    Each district is first contracted locally. Randomised contraction (Boegeholz, Brand and Todor,
    2020) then shrinks the graph by a constant fraction per iteration, regardless of topology,
    until at most ``local_edges`` edges remain for a single task to finish. Joins are salted to
    avoid skew from high-degree nodes and giant components.
    """
    edges = materialize(edges.distinct())
    label_mappings = []
    if "district" in edges.columns:
        local_labels = _contract_local_components(
            repartition_by_keys(edges, "district")
        )
        label_mappings.append(
            materialize(local_labels.groupBy("node").agg(F.min("label").alias("label")))
        )
        edges = _relabel_edges(edges, label_mappings[-1])
    while edges.count() > local_edges:
        label_mappings.append(
            materialize(_label_by_min_hash_neighbour(edges, seed=len(label_mappings)))
        )
        edges = _relabel_edges(edges, label_mappings[-1])
    labels = _contract_local_components(
        edges.coalesce(1).withColumn("district", F.lit(0))
    )
    for mapping in reversed(label_mappings):
        merged = salted_join(mapping, labels.toDF("label", "merged"), ["label"], "left")
        labels = merged.selectExpr("node", "coalesce(merged, label) AS label")
    return labels


def _contract_local_components(edges: DataFrame) -> DataFrame:
    def label_nodes(district_edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [district_edges["src"].to_numpy(), district_edges["dst"].to_numpy()]
        )
        nodes, indexes = np.unique(endpoints, return_inverse=True)
        roots = find_connected_components(len(nodes), *np.split(indexes, 2))
        return pa.table({"node": nodes, "label": nodes[roots]})

    return edges.groupBy("district").applyInArrow(
        label_nodes, "node bigint, label bigint"
    )


def _label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    min_hash_sql = (
        f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS lower"
    )
    endpoints = edges.selectExpr("explode(array(src, dst)) AS node", min_hash_sql)
    return endpoints.groupBy("node").agg(
        F.expr(f"min_by(lower, xxhash64({seed}, lower)) AS label")
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, dropping self-loops and duplicate edges."""
    labeled = edges.select("src", "dst")
    for endpoint, label in (("src", "a"), ("dst", "b")):
        degrees = edges.groupBy(endpoint).count()
        labeled = salted_join(
            labeled, labels.toDF(endpoint, label), [endpoint], counts=degrees
        )
    cross_edges = labeled.filter("a <> b")
    return materialize(
        cross_edges.selectExpr("least(a, b) AS src", "greatest(a, b) AS dst").distinct()
    )
