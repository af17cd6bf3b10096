"""Exactly-once loading across reruns, restarts and repeated notifications (all objects made up)."""

import datetime as dt
import io
import shutil
import time
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import docs_frame
from fixture_docs import GENERAL_INFO_DOC

from feedloom.sources import objects as O
from feedloom.sources.publish import job_folder
from feedloom.streaming import jobs as S

T0 = dt.datetime(2024, 1, 1)


def arrivals_table(rows):
    cols = list(zip(*rows))
    return pa.table({"event_id": list(cols[0]), "event_time": list(cols[1]), "bucket": list(cols[2]),
                     "object_key": list(cols[3]), "object_size": [len(b.encode()) for b in cols[4]],
                     "body": list(cols[4])})


WAVE_1 = [
    ("e1", T0, "b", "k/1.csv", '1,"Alder, Ltd",10\n2,"",\n'),
    ("e2", T0, "b", "k/2.csv", "3,Birch,3.5\n"),
    ("e2", T0, "b", "k/2.csv", "3,Birch,3.5\n"),                # repeated notification
    ("e3", T0, "b", "k/bad.csv", "4,Cedar,4\nx9,Bad,1\n"),       # one record has no numeric id
]
WAVE_2 = [
    ("e4", T0 - dt.timedelta(hours=50), "b", "k/1.csv", '1,"Alder, Ltd",10\n2,"",\n'),  # late, announced again
    ("e5", T0, "b", "k/3.csv", "5,Dune,\n"),
]


def frame_of(spark, rows):
    return spark.createDataFrame(arrivals_table(rows).to_pandas())


def ids(spark, table):
    return sorted(r.id for r in O.read_records(spark, table).collect())


def test_batch_load_is_idempotent(spark, scratch):
    O.load_objects(frame_of(spark, WAVE_1), f"{scratch}/t")
    O.load_objects(frame_of(spark, WAVE_1), f"{scratch}/t")
    rows = sorted((r.id, r.name, r.amount) for r in O.read_records(spark, f"{scratch}/t").collect())
    assert rows == [(1, "Alder, Ltd", 10.0), (2, "", None), (3, "Birch", 3.5)]
    rejected = O.rejected_objects(spark, f"{scratch}/t").collect()
    assert [(r.object_key, "id" in r.reason) for r in rejected] == [("k/bad.csv", True)]
    assert len(O.complete_folders(spark, f"{scratch}/t")) == 1      # the second load had nothing to write


def test_odd_records_reject_their_object_only(spark, scratch):
    # Made up: digits of other scripts, numbers too long for 64 bits or for a plain parse, numbers with many zeros.
    bodies = {"arabic": "\u0661\u0662,x,1\n", "long": "9" * 5000 + ",x,1\n", "edge": f"{2**63},x,1\n", "amount": "1,x,\u0661\n", "nan": "1,x,nan\n",
              "quote": '1,"x,1\n', "fields": "1,x\n", "good": "0" * 5000 + f"7,x,1e400\n-{2**63},y,.5\n\n", "empty": ""}
    O.load_objects(frame_of(spark, [(k, T0, "b", k, body) for k, body in bodies.items()]), f"{scratch}/t")
    assert {r.object_key for r in O.rejected_objects(spark, f"{scratch}/t").collect()} == set(bodies) - {"good", "empty"}
    assert {(r.id, r.amount) for r in O.read_records(spark, f"{scratch}/t").collect()} == {(7, float("inf")), (-2**63, 0.5)}


DAYS = [("d1", T0, "b", "k/1", "1,a,\n2,b,\n"), ("d1", T0, "b", "k/1", "1,a,\n2,b,\n"), ("d2", T0, "b", "k/bad", "x,a,\n"), ("d3", T0, "b", "k/none", ""),
        ("d4", T0 + dt.timedelta(hours=30), "b", "k/1", "1,a,\n2,b,\n"), ("d5", T0 + dt.timedelta(hours=30), "b", "k/bad", "x,a,\n"),
        ("d6", T0 + dt.timedelta(hours=71, minutes=59), "b", "k/2", "3,c,4\n"), ("d7", T0 + dt.timedelta(hours=72), "c", "k/2", "4,c,4\n")]
REPORT = [(T0.date(), 3, 2, 1, 2), (T0.date() + dt.timedelta(1), 2, 0, 0, 0), (T0.date() + dt.timedelta(2), 1, 1, 0, 1),
          (T0.date() + dt.timedelta(3), 1, 1, 0, 1)]


def daily(spark, frame, table):
    O.load_objects_by_day(frame, table)
    return sorted(map(tuple, O.daily_report(frame, O.read_ledger(spark, table)).collect()))


def test_daily_runs_report_what_each_day_brought(spark, scratch):
    table = f"{scratch}/t"
    assert daily(spark, frame_of(spark, DAYS), table) == REPORT
    assert daily(spark, frame_of(spark, DAYS[::-1]), table) == REPORT
    assert daily(spark, frame_of(spark, DAYS[::-1]), f"{scratch}/reversed") == REPORT
    assert ids(spark, table) == ids(spark, f"{scratch}/reversed") == [1, 2, 3, 4]
    assert len(O.complete_folders(spark, table)) == 3


def test_many_days_take_as_many_spark_jobs_as_few(spark, scratch):
    def jobs(days):
        frame = frame_of(spark, [(f"m{n}", T0 + dt.timedelta(n), "b", f"k/{n}", f"{n},a,\n") for n in range(days)])
        spark.sparkContext.setJobGroup(f"days-{days}", "daily load")
        O.load_objects_by_day(frame, f"{scratch}/{days}")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(O.complete_folders(spark, f"{scratch}/{days}")) == days
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"days-{days}"))

    assert jobs(20) == jobs(2)


@pytest.mark.parametrize("stop", [0, 1, 2])
def test_daily_runs_stopped_and_started_again_add_nothing_twice(spark, scratch, monkeypatch, stop):
    table, frame, append, done = f"{scratch}/t", frame_of(spark, DAYS), O._append, []

    def stopping(objects, target):
        if len(done) == stop:
            # What a stopped write leaves: files without the mark of a committed one.
            append(objects, f"{scratch}/other")
            run = O.complete_folders(spark, f"{scratch}/other")[0]
            shutil.copytree(f"{scratch}/other/{run}", f"{target}/{run}", ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))
            raise RuntimeError("stopped")
        done.append(append(objects, target))

    monkeypatch.setattr(O, "_append", stopping)
    with pytest.raises(RuntimeError):
        O.load_objects_by_day(frame, table)
    monkeypatch.setattr(O, "_append", append)
    assert daily(spark, frame, table) == REPORT
    assert ids(spark, table) == [1, 2, 3, 4]


def test_registered_jobs_go_on_where_they_stopped(spark, scratch):
    pq.write_table(arrivals_table(WAVE_1), f"{scratch}/arrivals.parquet")
    for job in (S.run_ingest_arrivals_stream, S.run_load_headerless_objects):
        assert sorted(r.id for r in job(spark, scratch).collect()) == [1, 2, 3]
        assert sorted(r.id for r in job(spark, scratch).collect()) == [1, 2, 3]
    before = job_folder(spark, scratch, "arrivals", "arrivals-stream")
    runs = O.complete_folders(spark, f"{before}/objects")
    time.sleep(0.01)
    pq.write_table(arrivals_table(WAVE_2), f"{scratch}/arrivals_2.parquet")
    assert job_folder(spark, scratch, "arrivals", "arrivals-stream") == before
    assert sorted(r.id for r in S.run_ingest_arrivals_stream(spark, scratch).collect()) == [1, 2, 3, 5]
    assert len(O.complete_folders(spark, f"{before}/objects")) == len(runs) + 1


def test_stream_restart_reloads_nothing(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    import os
    os.makedirs(src)
    pq.write_table(arrivals_table(WAVE_1), f"{src}/arrivals_1.parquet")

    def run():
        S.ingest_on_arrival(S.stream_table(spark, src, "arrivals"), f"{out}/t", f"{out}/ckpt")
        return ids(spark, f"{out}/t")

    assert run() == [1, 2, 3]
    assert run() == [1, 2, 3]
    pq.write_table(arrivals_table(WAVE_2), f"{src}/arrivals_2.parquet")
    assert run() == [1, 2, 3, 5]


def test_tables_stored_as_folders_are_streamed(spark, scratch):
    src = f"{scratch}/src"
    frame_of(spark, WAVE_1).repartition(3).write.parquet(f"{src}/arrivals.parquet")

    def run():
        S.ingest_on_arrival(S.stream_table(spark, src, "arrivals"), f"{scratch}/t", f"{scratch}/ckpt")
        return ids(spark, f"{scratch}/t")

    assert run() == [1, 2, 3]
    frame_of(spark, WAVE_2).write.mode("append").parquet(f"{src}/arrivals.parquet")
    pq.write_table(arrivals_table([("e6", T0, "b", "k/4.csv", "6,Elm,\n")]), f"{src}/arrivals_2.parquet")
    assert run() == [1, 2, 3, 5, 6]


def test_shred_on_arrival_replay_is_idempotent(spark, scratch):
    import os
    src = f"{scratch}/src"
    os.makedirs(src)
    docs_frame(spark, GENERAL_INFO_DOC).toPandas().to_parquet(f"{src}/company_docs_1.parquet")
    stream = S.stream_table(spark, src, "company_docs")
    S.shred_auditors_on_arrival(stream, f"{scratch}/aud", f"{scratch}/ckpt")
    # A replay of batch 0 (as after a failure before the checkpoint commit) adds nothing.
    batch = spark.read.parquet(f"{src}/company_docs_1.parquet")
    from feedloom.operators.xmltree import parse_documents, well_formed
    from feedloom.plans.general_info import auditors
    S.write_batch(auditors(well_formed(parse_documents(batch))), f"{scratch}/aud", 0)
    assert spark.read.parquet(f"{scratch}/aud").count() == 2


def test_company_documents_stored_as_a_folder_are_shredded(spark, scratch):
    docs_frame(spark, GENERAL_INFO_DOC, GENERAL_INFO_DOC, "<Doc>").repartition(2).write.parquet(f"{scratch}/company_docs.parquet")
    assert S.run_shred_on_arrival(spark, scratch).count() == 4
    assert S.run_shred_on_arrival(spark, scratch).count() == 4


def test_deliveries_stored_as_a_folder_are_unpacked(spark, scratch):
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as members:
        members.writestr("GI_1.xml", "<Doc/>")
        members.writestr("GI_2.xml", "<Doc>")
    rows = [(f"in/{n}.zip", bytearray(archive.getvalue())) for n in range(3)]
    spark.createDataFrame(rows, "path string, content binary").repartition(2).write.parquet(f"{scratch}/landing_files.parquet")
    assert sorted(r.source_file for r in S.run_stream_xml_deliveries(spark, scratch).collect()) == [f"in/{n}/GI_1.xml" for n in range(3)]
