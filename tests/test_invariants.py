from pyspark.sql import functions as F

from spark_pnl.operators import measures
from spark_pnl.sources.tables import gl_postings, read_table


def _inputs(spark, base):
    return gl_postings(spark, base), read_table(spark, base, "accounts")


def test_bridge_walks_from_budget_to_actual(spark, sf01):
    rows = measures.variance_bridge(*_inputs(spark, sf01)).orderBy("year", "step_order").collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r.year, []).append(r)
    for steps in by_year.values():
        assert [s.step_label for s in steps] == ["Budget", "Revenue", "COGS", "Opex", "Other", "Actual"]
        for prev, cur in zip(steps[1:-1], steps[2:-1]):
            assert cur.start_value == prev.end_value
        assert steps[-1].end_value == steps[-2].end_value
        assert all(s.end_value == s.start_value + s.delta for s in steps[1:-1])


def test_matrix_children_sum_to_parents(spark, odd):
    m = measures.pnl_matrix(*_inputs(spark, odd))
    lvl = {level: m.where(F.col("level") == level) for level in range(4)}
    child = lvl[3].groupBy("year", "level1", "level2").agg(F.sum("actual").alias("a"), F.sum("budget").alias("b"))
    joined = child.join(lvl[2], ["year", "level1", "level2"])
    assert joined.where((F.col("a") != F.col("actual")) | (F.col("b") != F.col("budget"))).count() == 0
    total = lvl[1].groupBy("year").agg(F.sum("actual").alias("a"))
    assert total.join(lvl[0], "year").where(F.col("a") != F.col("actual")).count() == 0


def test_kpi_cards_single_row_even_without_rows(spark, sf001):
    gl = gl_postings(spark, sf001)
    (row,) = measures.kpi_cards(gl, 1999).collect()
    assert row.revenue is None and row.gp_pct is None and row.variance is None
