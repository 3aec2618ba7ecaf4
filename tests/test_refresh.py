import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from spark_pnl.operators import refresh
from spark_pnl.operators.common import tasks_for
from spark_pnl.plans import refresh_jobs
from spark_pnl.sources.tables import gl_postings
from tests.duckdb_compare import assert_same, duck, spark_rows


def test_refresh_periods_matches_sql(spark, sf01):
    assert_same(refresh_jobs.refresh_periods(spark, sf01), duck(sf01), refresh.REFRESH_PERIODS_SQL)


def test_refresh_workbooks_matches_sql(spark, odd):
    assert_same(refresh_jobs.refresh_workbooks(spark, odd), duck(odd), refresh.REFRESH_WORKBOOKS_SQL)


def test_batching_order_and_reapply_do_not_change_result(spark, sf001):
    deliveries = refresh.normalize_deliveries(gl_postings(spark, sf001))
    expected = sorted(spark_rows(refresh.refresh_periods(gl_postings(spark, sf001))), key=repr)
    root = tempfile.mkdtemp(prefix="refresh-test-")
    table = os.path.join(root, "t")
    cuts = refresh_jobs.arrival_batches(deliveries, 4)
    # newest batch first, then the rest, then one batch again (a restart)
    for cond in [cuts[3], cuts[0], cuts[2], cuts[1], cuts[2]]:
        refresh.apply_deliveries(
            deliveries.where(cond), table, refresh.PERIOD_KEY, refresh.ledger_partitions(), os.path.join(root, "s")
        )
    got = sorted(spark_rows(spark.read.parquet(table).select(*refresh.LEDGER_COLUMNS)), key=repr)
    assert got == expected


def test_resent_period_replaces_and_keeps_repeats(spark):
    schema = (
        "posting_id bigint, load_id bigint, source string, loaded_at timestamp, month_end_date date, scenario string, "
        "entity string, cost_center string, product string, account_code string, amount decimal(18,2), memo string"
    )
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    m = dt.date(2024, 1, 31)
    rows = [
        (1, 10, "S/GL", t1, m, "Actual", "E", "Sales", "", "4001", Decimal("1.00"), None),
        (2, 11, "S/GL", t2, m, "ACTUAL ", "E", "Sales", "", "4001", Decimal("2.00"), None),
        (2, 11, "S/GL", t2, m, "ACTUAL ", "E", "Sales", "", "4001", Decimal("2.00"), None),  # exact repeat kept
        (3, 10, "S/GL", t1, None, "Actual", "E", "Sales", "", "4001", Decimal("5.00"), None),  # NULL month period
        (4, 12, "S/GL", t1, m, "Budget", "E", "Sales", "", "4001", Decimal("9.00"), None),
    ]
    cur = refresh.refresh_periods(spark.createDataFrame(rows, schema))
    assert sorted(r.posting_id for r in cur.collect()) == [2, 2, 3, 4]
    assert {r.scenario for r in cur.collect()} == {"ACTUAL", "BUDGET"}


def _partition_files(table):
    out = {}
    for d, _, files in os.walk(table):
        parts = os.path.relpath(d, table)
        data = sorted(f for f in files if f.endswith(".parquet"))
        if data:
            out[parts] = data
    return out


def test_resent_period_rewrites_only_its_partition(spark, sf001):
    deliveries = refresh.normalize_deliveries(gl_postings(spark, sf001))
    root = tempfile.mkdtemp(prefix="refresh-parts-")
    table = os.path.join(root, "t")
    refresh.apply_deliveries(deliveries, table, refresh.PERIOD_KEY, refresh.ledger_partitions(), os.path.join(root, "s"))
    before = _partition_files(table)
    # A made-up later resend of one period of one source.
    one = deliveries.where("month_end_date = '2024-06-30' AND scenario = 'ACTUAL'").limit(1).select("source").first()
    resent = deliveries.where(
        (F.col("source") == one.source) & (F.col("month_end_date") == "2024-06-30") & (F.col("scenario") == "ACTUAL")
    ).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 400 DAYS"))
    refresh.apply_deliveries(resent, table, refresh.PERIOD_KEY, refresh.ledger_partitions(), os.path.join(root, "s"))
    after = _partition_files(table)
    changed = {p for p in set(before) | set(after) if before.get(p) != after.get(p)}
    assert len(changed) == 1 and next(iter(changed)).startswith("year=2024/source_bucket=")
    want = sorted(spark_rows(refresh.refresh_periods(gl_postings(spark, sf001).unionByName(
        resent.select(*gl_postings(spark, sf001).columns)))), key=repr)
    got = sorted(spark_rows(spark.read.parquet(table).select(*refresh.LEDGER_COLUMNS)), key=repr)
    assert got == want


def test_delivery_split_over_batches_and_replayed(spark, sf001):
    gl = refresh.normalize_deliveries(gl_postings(spark, sf001))
    root = tempfile.mkdtemp(prefix="refresh-split-")
    table = os.path.join(root, "t")
    for name, part in [("even", 0), ("odd", 1), ("odd", 1), ("even", 0)]:
        refresh.apply_deliveries(
            gl.where(f"posting_id % 2 = {part}"), table, refresh.PERIOD_KEY, refresh.ledger_partitions(), root, batch_id=name
        )
    got = sorted(spark_rows(spark.read.parquet(table).select(*refresh.LEDGER_COLUMNS)), key=repr)
    assert got == sorted(spark_rows(refresh.refresh_periods(gl_postings(spark, sf001))), key=repr)


def test_stopped_refresh_resumes_with_new_deliveries(spark, sf001):
    gl = refresh.normalize_deliveries(gl_postings(spark, sf001))
    root = tempfile.mkdtemp(prefix="refresh-resume-")
    early = gl.where(refresh_jobs.arrival_batches(gl, 2)[0])
    args = (root, refresh.PERIOD_KEY, refresh.ledger_partitions(), 2)

    def stop(table, batch_id):
        raise InterruptedError

    try:
        refresh_jobs.apply_in_batches(spark, early, *args, after_batch=stop)
    except InterruptedError:
        pass
    refresh_jobs.apply_in_batches(spark, early, *args)
    table = refresh_jobs.apply_in_batches(spark, gl, *args)
    got = sorted(spark_rows(spark.read.parquet(table).select(*refresh.LEDGER_COLUMNS)), key=repr)
    assert got == sorted(spark_rows(refresh.refresh_periods(gl_postings(spark, sf001))), key=repr)


def test_second_file_with_the_same_arrival_time_is_not_lost(spark, sf001):
    # arrival times cut to years, so that many deliveries share the newest one
    gl = refresh.normalize_deliveries(gl_postings(spark, sf001))
    gl = gl.withColumn("loaded_at", F.date_trunc("year", "loaded_at"))
    newest = gl.agg({"loaded_at": "max"}).first()[0]
    root = tempfile.mkdtemp(prefix="refresh-same-time-")
    args = (root, refresh.PERIOD_KEY, refresh.ledger_partitions(), 2)
    late = (gl["loaded_at"] == newest) & (F.xxhash64("posting_id") % 2 == 0)
    assert gl.where(late).count() > 0
    refresh_jobs.apply_in_batches(spark, gl.where(~late), *args)
    for _ in range(2):  # the second run finds nothing new
        table = refresh_jobs.apply_in_batches(spark, gl, *args)
        got = sorted(spark_rows(spark.read.parquet(table).select(*refresh.LEDGER_COLUMNS)), key=repr)
        assert got == sorted(spark_rows(refresh.current_versions(gl, refresh.PERIOD_KEY)), key=repr)


def test_stored_partitions_are_found_by_their_values(spark, sf001):
    gl = refresh.normalize_deliveries(gl_postings(spark, sf001))
    parts = refresh.ledger_partitions()
    table = os.path.join(tempfile.mkdtemp(prefix="refresh-values-"), "t")
    gl.withColumns(parts).write.partitionBy(*parts).parquet(table)
    some = gl.where("month_end_date IS NULL OR (month_end_date = '2024-06-30' AND posting_id % 7 = 0)").withColumns(parts)
    stored = spark.read.parquet(table).where(refresh.in_partitions(some, list(parts)))
    keys = lambda rows: {tuple(r) for r in rows.select(*parts).distinct().collect()}
    assert keys(stored) == keys(some) and any(year is None for year, _ in keys(some))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_rows_of_one_task_are_written_by_several(spark, sf001):
    gl = refresh.normalize_deliveries(gl_postings(spark, sf001)).where("month_end_date = '2024-06-30'").coalesce(1)
    root = tempfile.mkdtemp(prefix="refresh-tasks-")
    one_folder = {"year": F.year("month_end_date"), "source_bucket": F.lit(0)}
    refresh.apply_deliveries(gl, os.path.join(root, "t"), refresh.PERIOD_KEY, one_folder, os.path.join(root, "s"))
    assert len(_partition_files(os.path.join(root, "t"))["year=2024/source_bucket=0"]) > 1
    assert tasks_for(spark.range(100), rows_a_task=10) == 11
