"""The lasting compensation table, on documents made up for the tests."""

import datetime as dt
import itertools

from feedloom.plans.compensation import read_compensation
from feedloom.streaming.jobs import merge_pay_on_arrival, run_merge_pay_updates, stream_table


def document(date, *periods, company="A"):
    body = "".join(f'<CompensationPeriod EndDate="{end}"><CompensationCurrency>{currency}</CompensationCurrency><StandardizedCompensation>'
                   + "".join(f'<Compensation COA="{code}">{amount}</Compensation>' for code, amount in amounts.items())
                   + "</StandardizedCompensation></CompensationPeriod>" for end, currency, amounts in periods)
    return f'<Doc><RepNo>{company}</RepNo><Production Date="{date}"/><OfficerList><Officer OfficerPermID="1">{body}</Officer></OfficerList></Doc>'


OLD = ("f1", document("2021-01-01T00:00:00", ("2020-12-31", "EUR", {"SAL": "10", "BON": "2"}), ("2019-12-31", "EUR", {"SAL": "9"})))
NEW = ("f2", document("2021-02-01T00:00:00+02:00", ("2020-12-31", "EUR", {"SAL": "5"}), ("2020-12-31", "USD", {"SAL": "12.5"}), ("", "EUR", {"SAL": "1"})))
TIED = ("f0", document("2021-02-01T00:00:00", ("2020-12-31", "GBP", {"TAC": "7"})))
ODD = [("f3", "<Doc><RepNo>A"), ("f4", document("2022-01-01", ("2020-12-31", "EUR", {"SAL": "1"}), company="")), ("f5", document("2022-01-01", ("2020-12-31", "EUR", {})))]


def add(spark, folder, table, number, *documents):
    rows = spark.createDataFrame([*documents, *documents], "source_file string, xml string")
    rows.coalesce(1).toPandas().to_parquet(f"{folder}/{table}-{number}.parquet")


def merged(rows):
    return sorted((str(r.CompensationPeriodEndDate), r.CompensationCurrency, r.SAL and int(r.SAL), r.BON and int(r.BON), r.TAC and int(r.TAC), r.ProductionDate, r.source)
                  for r in rows.collect())


def test_the_newest_document_replaces_a_period_in_any_order(spark, tmp_path):
    first = ("2019-12-31", "EUR", 9, None, None, dt.datetime(2021, 1, 1), "officer")
    for n, order in enumerate(itertools.permutations([("officer_docs", OLD), ("officer_docs", NEW), ("pay_docs", TIED)], 3)):
        folder, root = tmp_path / f"in{n}", str(tmp_path / f"out{n}")
        folder.mkdir()
        for i, (table, delivered) in enumerate(order):
            add(spark, folder, table, i, delivered, *ODD)
            source = table.removesuffix("_docs")
            merge_pay_on_arrival(stream_table(spark, str(folder), table), source, root, f"{root}/_checkpoints/{source}")
        assert merged(read_compensation(spark, root)) == [first, ("2020-12-31", "GBP", None, None, 7, dt.datetime(2021, 2, 1), "pay")]


def test_later_runs_merge_into_the_same_table(spark, tmp_path):
    add(spark, tmp_path, "officer_docs", 1, OLD)
    add(spark, tmp_path, "pay_docs", 1, *ODD)
    before = merged(run_merge_pay_updates(spark, str(tmp_path)))
    assert [row[2:4] for row in before] == [(9, None), (10, 2)]
    assert merged(run_merge_pay_updates(spark, str(tmp_path))) == before
    add(spark, tmp_path, "officer_docs", 2, NEW)
    assert merged(run_merge_pay_updates(spark, str(tmp_path))) == [before[0], ("2020-12-31", "USD", 13, None, None, dt.datetime(2021, 2, 1), "officer")]


def test_tables_stored_as_folders_are_merged(spark, tmp_path):
    for table, delivered in (("officer_docs", OLD), ("pay_docs", TIED)):
        spark.createDataFrame([delivered, *ODD], "source_file string, xml string").repartition(2).write.parquet(f"{tmp_path}/{table}.parquet")
    assert [row[0:2] for row in merged(run_merge_pay_updates(spark, str(tmp_path)))] == [("2019-12-31", "EUR"), ("2020-12-31", "GBP")]
