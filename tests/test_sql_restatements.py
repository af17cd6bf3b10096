"""Spark jobs against their SQL restatements, run by DuckDB over the same Parquet tables."""

from collections import Counter

import duckdb

from feedloom.plans import feeds, landing_jobs, validation
from feedloom.sources.tables import DOCUMENT_TABLES


def duckdb_rows(folder, tables, sql):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def test_duplicate_deliveries(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = feeds.run_duplicate_deliveries(spark, folder).collect()
    want = duckdb_rows(folder, DOCUMENT_TABLES, feeds.DUPLICATE_DELIVERIES_SQL)
    assert Counter(map(tuple, got)) == Counter(want)
    assert want


def test_list_landing_files(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = landing_jobs.run_list_landing_files(spark, folder).collect()
    want = duckdb_rows(folder, ["landing_files"], landing_jobs.LANDING_ZIP_FILES_SQL)
    assert Counter(map(tuple, got)) == Counter(want)


def test_column_type_check(spark, data_dir):
    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        got = validation.run_column_type_check(spark, folder).collect()
        want = duckdb_rows(folder, ["metric_snapshots"], validation.COLUMN_TYPE_CHECK_SQL)
        assert Counter(map(tuple, got)) == Counter(want)
        assert want


def test_validate_latest_day(spark, data_dir):
    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        got = validation.run_validate_migration(spark, folder).collect()
        want = duckdb_rows(folder, ["metric_snapshots"], validation.VALIDATE_LATEST_DAY_SQL)
        assert Counter(map(tuple, got)) == Counter(want)
        assert want


def test_validate_every_day(spark, data_dir):
    from feedloom.sources.tables import read_table
    folder = f"{data_dir}/odd"
    metrics = read_table(spark, folder, "metric_snapshots")
    days = [r[0] for r in metrics.select("snapshot_date").distinct().collect()]
    messages = Counter()
    for day in days:
        sql = validation.VALIDATE_LATEST_DAY_SQL.replace(
            "SELECT max(snapshot_date) AS day FROM metric_snapshots", f"SELECT DATE '{day:%Y-%m-%d}' AS day")
        want = duckdb_rows(folder, ["metric_snapshots"], sql)
        got = validation.validate(metrics, day).collect()
        assert Counter(map(tuple, got)) == Counter(want), day
        messages.update(r[-1] != "" for r in want)
    assert messages[True] > 0
