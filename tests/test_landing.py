"""Landing-area loads on small files built by the test (names and amounts are made up)."""

import datetime as dt
import gzip
import io
import zipfile

import pyarrow as pa

from feedloom.plans import landing_jobs as J
from feedloom.sources import landing as L
from feedloom.sources.publish import published_root, read_published

QUOTED = ('id,name,amount\n1,"Comma, Inc",10.5\n2,"Say ""hi""",\n3,"two\nlines",3\n4,"",4\n5,,5\n').encode()
STAMPED = b"id,name,amount,DATA_WAREHOUSE_INSERT_DATE\n6,Old,1,2020-01-01 00:00:00\n"


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def landing(spark):
    now = dt.datetime(2024, 1, 1)
    files = {
        "file:/l/2024/01/01/Finance_1.csv.gz": gzip.compress(QUOTED),
        "file:/l/2024/01/01/Financial_1.csv": STAMPED,
        "file:/l/2024/01/01/Segment_1.csv": b"id,name,amount\n7,Seg,7\n",
        "file:/l/2024/01/01/Other.csv": b"id,name,amount\n8,Other,8\n",
        "file:/d/a.zip": zip_bytes({"x.xml": "<Doc><A>1</A></Doc>", "y.xml": "<Doc><A></Doc>", "n.txt": "x"}),
        "file:/d/sub/b.zip": zip_bytes({"z.xml": "<Doc/>"}),
        "file:/d/empty.zip": zip_bytes({}),
        "file:/d/fake.zip": b"not an archive",
    }
    rows = [(p, now, len(c), c) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_manifest_and_archives(spark):
    land = landing(spark)
    assert sorted(r.path for r in L.list_files(land, ".zip").collect()) == \
        ["file:/d/a.zip", "file:/d/empty.zip", "file:/d/fake.zip", "file:/d/sub/b.zip"]
    members = sorted((r.archive, r.member) for r in L.expand_archives(land).collect())
    assert members == [("file:/d/a", "n.txt"), ("file:/d/a", "x.xml"), ("file:/d/a", "y.xml"),
                       ("file:/d/sub/b", "z.xml")]
    assert [r.path for r in L.unreadable_archives(land).collect()] == ["file:/d/fake.zip"]
    good, bad = L.load_xml_deliveries(land)
    assert sorted(r.source_file for r in good.collect()) == ["file:/d/a/x.xml", "file:/d/sub/b/z.xml"]
    assert sorted(r.source_file for r in bad.collect()) == ["file:/d/a/y.xml", "file:/d/fake.zip"]


def test_csv_quoting_gzip_and_nulls(spark):
    rows = {r.id: r for r in L.csv_records(landing(spark)).collect()}
    assert rows[1].name == "Comma, Inc" and rows[1].amount == 10.5
    assert rows[2].name == 'Say "hi"' and rows[2].amount is None
    assert rows[3].name == "two\nlines"
    assert rows[4].name is None and rows[5].name is None
    assert rows[6][L.INSERT_DATE] == "2020-01-01 00:00:00"


def test_route_stamp_and_audit(spark, scratch):
    at = dt.datetime(2024, 5, 6, 7, 8, 9)
    records = J.route_landing_csv(landing(spark), scratch, at).collect()
    assert {r.target for r in records} == {"finance", "financial", "segment"}
    assert all(r[L.INSERT_DATE] == at for r in records)
    assert 8 not in {r.id for r in records}
    log = spark.read.parquet(f"{scratch}/load_log").collect()
    assert sorted((r.target, r.pattern) for r in log) == [("finance", "Finance.*"), ("financial", "Financial.*"),
                                                          ("segment", "Segment.*")]
    tables = spark.read.parquet(f"{scratch}/tables")
    assert tables.filter("target = 'finance'").count() == 5


def test_unstamp_drops_only_the_stamp(spark):
    out = L.unstamp(L.csv_records(landing(spark)))
    assert L.INSERT_DATE not in out.columns and out.count() == 8


def test_rewrites_round_trip(spark, scratch):
    records = L.csv_records(landing(spark)).select("id", "name", "amount")
    want = sorted(map(tuple, records.collect()), key=lambda r: r[0])
    quoted = J.rewrite_csv_quoted(records, f"{scratch}/q", quote_non_numeric=True)
    assert sorted(map(tuple, quoted.collect()), key=lambda r: r[0]) == want
    first = open(next(p for p in __import__("glob").glob(f"{scratch}/q/*.txt"))).readline()
    assert first.strip() == '"id","name","amount"'
    shards = J.export_gzip_csv_shards(records, f"{scratch}/s", n=3)
    assert sorted(map(tuple, shards.collect()), key=lambda r: r[0]) == want
    assert len(__import__("glob").glob(f"{scratch}/s/*.csv.gz")) == 3


def test_bad_members_leave_the_good_ones(spark):
    import io
    import zipfile

    from feedloom.sources import landing as L

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:  # stored, so that bytes can be damaged on purpose
        for name in ("a.xml", "b.xml", "c.xml"):
            archive.writestr(name, f"<Doc>{name}</Doc>")
    damaged = buffer.getvalue().replace(b"<Doc>b.xml", b"<Dxc>b.xml")
    files = spark.createDataFrame([("x/one.zip", bytearray(damaged)), ("x/two.zip", bytearray(b"no archive"))], "path string, content binary")
    assert {r.member for r in L.expand_archives(files).collect()} == {"a.xml", "c.xml"}
    assert {r.path for r in L.unreadable_archives(files).collect()} == {"x/one/b.xml", "x/two.zip"}


def test_csv_with_byte_order_mark_long_field_and_outer_spaces(spark, scratch):
    from feedloom.sources import landing as L

    text = '\ufeffid,name,amount\n1,"' + "x" * 1_000_000 + '",2\n2," lead ",3\n'
    files = spark.createDataFrame([("landing/Map_1.csv", bytearray(text.encode()))], "path string, content binary")
    records = L.csv_records(files).select("id", "name", "amount")
    assert {r.id: len(r.name) for r in records.collect()} == {1: 1_000_000, 2: 6}
    L.write_csv(records.filter("id = 2"), f"{scratch}/out")
    assert [r.name for r in L.read_csv(spark, f"{scratch}/out", "id long, name string, amount double").collect()] == [" lead "]


def test_object_with_an_unclosed_quote_is_rejected():
    from feedloom.sources.objects import _records

    assert _records('1,a,2\n3,b,"4')[0] == []
    assert _records("1,a,2\n")[1] is None


def test_unreadable_archives_are_reported_by_the_job(spark, scratch):
    landing(spark).write.parquet(f"{scratch}/landing_files.parquet")
    assert J.run_expand_zip_archives(spark, scratch).count() == 4
    report = read_published(spark, f"{published_root(spark, scratch)}/archives", "unreadable_archives")
    assert [row.path for row in report.collect()] == ["file:/d/fake.zip"]


def test_large_csv_files_are_read_in_batches(monkeypatch):
    monkeypatch.setattr(L, "BATCH_RECORDS", 100)
    text = "\ufeffid, name\n" + "".join(f'{i},"a\r\nb{i}"\n\n' for i in range(250))
    files = pa.RecordBatch.from_pydict({"path": ["a.csv.gz", "b.csv", "c.csv"], "content": [gzip.compress(text.encode()), b"", b"id\n"]})
    batches = list(L._parse_landing_csv(iter([files])))
    assert [batch.num_rows for batch in batches] == [100, 100, 50]
    assert batches[2].to_pylist()[-1] == {"path": "a.csv.gz", "id": "249", "name": "a\r\nb249", "amount": None, "stamp": None}
