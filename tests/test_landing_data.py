"""Landing CSV and announced objects on the real tables against plain-Python parsing."""

import csv
import gzip
import io
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from feedloom.plans import landing_jobs as J
from feedloom.streaming import jobs as S

FOLDERS = ["sf0.01", "odd"]
ROUTES = [("Finance", "finance"), ("Financial", "financial"), ("Map", "map"), ("Segment", "segment")]


def target_of(path):
    name = path.rsplit("/", 1)[-1]
    for prefix, table in ROUTES:
        if name.startswith(prefix) and not (prefix == "Finance" and name.startswith("Financial")):
            return table
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_routed_records(spark, data_dir, folder):
    t = pq.read_table(f"{data_dir}/{folder}/landing_files.parquet").to_pandas()
    want = []
    for path, content in zip(t.path, t.content):
        if not (path.endswith(".csv") or path.endswith(".csv.gz")):
            continue
        data = gzip.decompress(content) if path.endswith(".gz") else content
        rows = [r for r in csv.reader(io.StringIO(data.decode("utf-8"), newline="")) if r]
        header = rows[0]
        target = target_of(path)
        for r in rows[1:]:
            rec = dict(zip(header, r))
            if target:
                want.append((target, path, int(rec["id"]), rec["name"] or None,
                             float(rec["amount"]) if rec["amount"] else None))
    got = J.run_route_landing_csv(spark, f"{data_dir}/{folder}").select("target", "path", "id", "name", "amount")
    assert Counter(map(tuple, got.collect())) == Counter(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_headerless_objects(spark, data_dir, folder):
    t = pq.read_table(f"{data_dir}/{folder}/arrivals.parquet").to_pandas()
    objects = {}
    for bucket, key, body in zip(t.bucket, t.object_key, t.body):
        objects[(bucket, key)] = body
    want = []
    for (bucket, key), body in objects.items():
        rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        good = all(len(r) == 3 and re.fullmatch(r"[+-]?\d+", r[0]) and
                   (r[2] == "" or re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", r[2])) for r in rows)
        if good:
            want += [(bucket, key, int(r[0]), r[1], float(r[2]) if r[2] else None) for r in rows]
    batch = S.run_load_headerless_objects(spark, f"{data_dir}/{folder}")
    assert Counter(map(tuple, batch.collect())) == Counter(want)
    stream = S.run_ingest_arrivals_stream(spark, f"{data_dir}/{folder}")
    assert Counter(map(tuple, stream.select(*batch.columns).collect())) == Counter(want)
