"""Groupings over many rows use more tasks, not larger ones, and give the same rows."""

import pytest
from meshwork.operators.components import component_labels, fewer_links

CELLS = [(i, j, float(i + j)) for i in range(30) for j in range(10) if (i + j) % 3]


def test_fewer_links_connect_the_same(spark):
    chain = [(k * 7919 % 5000, (k + 1) * 7919 % 5000) for k in range(4000)]
    edges = spark.createDataFrame(chain + chain[:50] + [(3, 3)], "src bigint, dst bigint").repartition(3)
    vertices = spark.range(5000)
    links = fewer_links(edges)
    assert dict(component_labels(links, vertices).collect()) == dict(component_labels(edges, vertices).collect())
    assert fewer_links(edges.coalesce(1)).count() == 4000 and fewer_links(edges.limit(0)).count() == 0
