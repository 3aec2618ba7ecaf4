import os
import tempfile

from spark_pnl.operators import clean, refresh
from spark_pnl.plans import stream_jobs
from spark_pnl.sources.tables import gl_postings
from tests.duckdb_compare import assert_same, duck, spark_rows


def test_stream_refresh_matches_sql(spark, sf01):
    assert_same(stream_jobs.stream_refresh_periods(spark, sf01), duck(sf01), refresh.REFRESH_PERIODS_SQL)


def test_stream_statement_ingest_matches_sql(spark, sf01):
    assert_same(stream_jobs.stream_statement_ingest(spark, sf01), duck(sf01), clean.STATEMENTS_TO_FACT_SQL)


def test_streams_read_a_table_of_part_files(spark, sf001):
    folder = tempfile.mkdtemp(prefix="part-files-")
    for name in ("gl_postings", "sheet_cells"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for job in (stream_jobs.stream_refresh_periods, stream_jobs.stream_kpi_pack):
        assert sorted(spark_rows(job(spark, folder)), key=repr) == sorted(spark_rows(job(spark, sf001)), key=repr)
    assert stream_jobs.stream_statement_ingest(spark, folder).columns == stream_jobs.STATEMENT_FACT_COLUMNS
