"""Migration validation on small metric snapshots built by the test (table names are made up)."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from feedloom.plans import validation as V

DAY = dt.date(2021, 3, 1)
SCHEMA = ("side string, snapshot_date date, table_name string, has_nulls string, has_empty string, "
          "row_count string, column_count string, col_data_type_lists string")
ROWS = [
    ("source", DAY, "clean", "True", "False", "10", "3", "int,nvarchar,money"),
    ("source", DAY, "short", "False", "False", "10", "1", "bit"),
    ("source", DAY, "retyped", "True", "False", "5", "2", "int,datetime"),
    ("source", DAY, "lost", "False", "False", "1", "1", "int"),
    ("source", DAY, "cased", "true", "False", "1", "2", "int,tinyint"),
    ("target", DAY, "clean", "True", "False", "10", "3", "['int', 'string', 'double']"),
    ("target", DAY, "short", "False", "False", "9", "1", "['boolean']"),
    ("target", DAY, "retyped", "False", "False", "5", "2", "['bigint', 'string']"),
    ("target", DAY, "cased", "True", "False", "1", "2", "['int']"),
    ("target", DAY, "cased", "True", "False", "1", "2", "['int']"),
]


def test_report(spark):
    metrics = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.table_name: r for r in V.validate(metrics, DAY).collect()}
    assert got["clean"].information == "" and got["clean"].col_type_check
    assert got["short"].information == "src row count is 10 and tgt row count is 9 | "
    assert not got["short"].row_count_check and got["short"].null_check
    assert got["retyped"].information == "col type mismatch between datetime |"
    assert not got["retyped"].null_check
    lost = got["lost"]
    assert lost.information == "table missing in tgt"
    assert not any([lost.null_check, lost.empty_check, lost.row_count_check, lost.column_count_check,
                    lost.col_type_check])
    # 'true' differs from 'True'; a listed source type past the end of the target list fails.
    assert got["cased"].information == "col type mismatch between tinyint/smallint |"
    assert not got["cased"].null_check


def test_requested_table_missing_on_both_sides(spark):
    metrics = spark.createDataFrame(ROWS, SCHEMA)
    got = V.validate(metrics, DAY, ["nowhere"]).first()
    assert got.information == "table missing in both" and got.col_type_check is False


def test_column_type_check_labels(spark):
    got = {r.table_name: r for r in V.column_type_check(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got["retyped"].mismatch_label == "datetime" and got["clean"].mismatch_label is None
    assert "lost" not in got


def test_profile(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(1, "", None), (2, " ", Decimal("1.5"))], "a int, b string, c decimal(10,2)")
    row = V.profile(df, "t").first()
    assert (row.has_nulls, row.has_empty, row.row_count, row.column_count, row.col_data_type_lists) == \
        ("True", "True", "2", "3", "int,string,decimal")


def test_report_file_replaced(spark, scratch):
    metrics = spark.createDataFrame(ROWS, SCHEMA)
    V.write_reports(V.validate(metrics, DAY), scratch, [DAY])
    V.write_reports(V.validate(metrics, DAY, ["clean"]), scratch, [DAY])
    assert len(glob.glob(f"{V.report_folder(scratch, DAY)}/*.csv")) == 1
    back = V.day_report(spark, scratch, DAY)
    assert [r.table_name for r in back.collect()] == ["clean"]


def test_report_file_keeps_messages(spark, scratch):
    report = V.validate(spark.createDataFrame(ROWS, SCHEMA), DAY)
    V.write_reports(report, scratch, [DAY])
    assert sorted(V.day_report(spark, scratch, DAY).collect()) == sorted(report.collect())
    assert {"", " "} <= {row.information[-1:] for row in report.collect()}


SOURCE_CSV = '''table_name,has_nulls,has_empty,row_count,column_count,col_data_type_lists
clean,True,False,10,3,"int,nvarchar,money"
short,False,False,10,1,bit
'''
TARGET_CSV = '''table_name,has_nulls,has_empty,row_count,column_count,col_data_type_lists
clean,True,False,10,3,"['int', 'string', 'double']"
short,False,False,9,1,['boolean']
'''


def test_validate_dated_folders(spark, scratch):
    import os
    for side, text in (("source", SOURCE_CSV), ("target", TARGET_CSV)):
        os.makedirs(f"{scratch}/{side}/2021/03/01")
        with open(f"{scratch}/{side}/2021/03/01/metrics.csv", "w") as fh:
            fh.write(text)
    got = {r.table_name: r.information for r in V.validate_folders(spark, scratch, DAY).collect()}
    assert got == {"clean": "", "short": "src row count is 10 and tgt row count is 9 | "}
    assert os.path.isdir(f"{scratch}/validation/2021/03/01")


def test_failed_report_leaves_the_old_one(spark, scratch):
    report = V.validate(spark.createDataFrame(ROWS, SCHEMA), DAY)
    V.write_reports(report, scratch, [DAY])
    before = glob.glob(f"{V.report_folder(scratch, DAY)}/*.csv")
    with pytest.raises(Exception):
        V.write_reports(report.withColumn("information", F.raise_error(F.lit("stopped"))), scratch, [DAY])
    assert glob.glob(f"{V.report_folder(scratch, DAY)}/*.csv") == before
    V.write_reports(report.limit(0), scratch, [DAY])
    after = glob.glob(f"{V.report_folder(scratch, DAY)}/*.csv")
    assert len(after) == 1 and after != before and V.day_report(spark, scratch, DAY).count() == 0


def test_readiness_over_all_days(spark, scratch):
    def day(n, side, table, rows="1"):
        return side, DAY + dt.timedelta(n), table, "False", "False", rows, "1", "int" if side == "source" else "['int']"

    rows = [day(n, side, "clean") for n in (0, 2) for side in ("source", "target")]
    rows += [day(n, side, "mended", "2" if n == 1 and side == "source" else "1") for n in (0, 1, 2, 4) for side in ("source", "target")]
    rows += [day(0, "source", "broken"), day(0, "target", "broken"), day(4, "source", "broken"), day(4, "source", "broken")]
    found = sorted(map(tuple, V.readiness(V.validate_all_days(spark.createDataFrame(rows, SCHEMA))).collect()))
    on = lambda n: DAY + dt.timedelta(n)
    assert found == [("broken", 2, 1, on(4), "table missing in tgt", None), ("clean", 2, 0, None, None, on(0)),
                     ("mended", 4, 1, on(1), "src row count is 2 and tgt row count is 1 | ", on(2))]


def test_every_day_has_one_report(spark, data_dir, scratch):
    assert V.run_migration_readiness(spark, f"{data_dir}/sf0.001", scratch).count() > 0
    metrics = spark.read.parquet(f"{data_dir}/sf0.001/metric_snapshots.parquet")
    for (day,) in metrics.select("snapshot_date").distinct().collect():
        assert sorted(V.day_report(spark, scratch, day).collect()) == sorted(V.validate(metrics, day).collect())
        assert len(glob.glob(f"{V.report_folder(scratch, day)}/*.csv")) == 1
