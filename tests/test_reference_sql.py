"""Every job with a reference SQL statement returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest
from tessera.plans import graph_jobs as gr
from tests.helpers import assert_same_bag, duck, rows


def test_unbounded_partitioning_equals_a_limit_past_its_deepest_vertex(spark, tables):
    got = rows(gr.graph_partition_unbounded(spark, tables))
    deepest = max(r[2] for r in got if r[2] is not None)
    sql = gr.bfs_partition_sql(gr.FIRST_LINE_SEEDS_SQL.format(n=10), deepest + 1)
    assert_same_bag(got, duck(tables).execute(sql).fetchall())
