"""Source audit, line removal and centroid clusters against plain-Python versions, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from feedloom.llm import centroids, line_dedup, source_audit

SCHEMA = "doc_id long, text string, lang string, source string, value string, item string, keys string, n long"


def documents(spark, rows):
    return spark.createDataFrame([(*row, "v", "i", "k", 1) for row in rows], SCHEMA).repartition(5)


def audited(rows, min_docs, top):
    """The audit by its definition: every kept term of every group is valued."""
    groups, in_docs, whole = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        whole[lang or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = []
    for (lang, source), counts in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[u] for u in kept) + 5 * len(kept)) for t in kept}
        own, common = share(counts), share(whole[lang])
        pairs = [(other, sum(abs(own[t] - p) for t, p in share(c).items()))
                 for (other_lang, other), c in groups.items() if other_lang == lang and other != source]
        terms = [(t, own[t] - common[t]) for t in kept if counts[t] and own[t] > common[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, i) for i, (item, value) in enumerate(found[:most], start=1)]
    return sorted(out)


@pytest.mark.parametrize("min_docs,top", [(3, 5), (1, 50), (1000, 5)])
def test_source_audit_equals_its_definition(spark, min_docs, top, monkeypatch):
    monkeypatch.setattr(source_audit, "TERMS_AT_ONCE", 7)
    monkeypatch.setattr(source_audit, "BYTES_AT_ONCE", 11)
    chance = random.Random(5)
    vocabulary = ["Cat", "cat", "dog", "élan", "Élan", "straße", "日本", "z", "a1b", "under_score", "x-y", "\U0001F600"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(chance.choices(vocabulary, k=chance.randrange(30))), chance.choice(["en", "en", "de", None]),
             chance.choice(["a", "a", "b", "B", "é", None])) for i in range(150)]
    rows += [rows[3], rows[3], (900, None, "en", "silent"), (901, "12 34", "xx", "only"), (902, "", None, "")]
    found = source_audit.audit_sources(documents(spark, rows), min_docs, top=top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == audited(rows, min_docs, top)


def test_source_audit_of_no_rows(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def without_repeats(rows, min_docs):
    keys = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r")) for line in (text or "").split("\n")]
    having = defaultdict(set)
    for doc_id, text, *_ in rows:
        for key in keys(text):
            having[key].add(-1 if doc_id is None else doc_id)
    gone = {key: max(ids) for key, ids in having.items() if len(key) >= 40 and len(ids) >= min_docs}
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys(text)) if gone.get(key, doc_id) == (-1 if doc_id is None else doc_id) or key not in gone]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_repeated_lines_stay_in_the_last_document(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "AT_ONCE", 50)
    chance = random.Random(6)
    lines = [f"{'Shared' if i % 2 else 'é' * 20} line number {i:03d} with some more words" for i in range(40)] + ["short", "", "é" * 39, "é" * 40, "x" * 39, "x" * 40, " " + "x" * 39]
    outer = ["", " ", "\t", "\r", " "]
    rows = [(i, "\n".join(chance.choice(outer) + (line.upper() if chance.random() < .2 and line.isascii() else line) + chance.choice(outer)
                          for line in chance.choices(lines, k=chance.randrange(12))), None, None) for i in range(120)]
    rows += [(500, None, None, None), (501, "", None, None), (502, "\n\n", None, None), (None, lines[0] + "\n" + lines[1], None, None), rows[7],
             (503, "\n".join(lines * 300), None, None)]
    found = line_dedup.drop_repeated_lines(documents(spark, rows))
    assert sorted(map(tuple, found.collect()), key=str) == without_repeats(rows, 5)
    assert sum(row[3] for row in without_repeats(rows, 5)) > 100
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def clustered(rows, k, rounds, size):
    kept = [(i, [math.floor(x * 64) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    draw = lambda row: (hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1])
    centres = [v for _, v in sorted(kept, key=draw)[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(members[j]) for x in zip(*members[j])] if members[j] else c for j, c in enumerate(centres)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, cluster, distance in found:
        inertia[cluster] += distance
    return sorted(((i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
                   for i, c, d in found), key=str)


@pytest.mark.parametrize("size,k,n", [(4, 3, 200), (5, 4, 60), (4, 16, 5)])
def test_centroids_equal_plain_rounds(spark, size, k, n):
    chance = random.Random(size)
    rows = [(i, [chance.gauss(i % 3, 0.4) for _ in range(size)]) for i in range(n)]
    rows += [rows[0]] * 9 + [(None, [0.25] * size), (None, [-7.5] * size), (2**53 + 1, [1e5] * size), (801, None), (802, []), (803, [1.0] * (size + 1)),
             (804, [None] + [1.0] * (size - 1)), (805, [math.nan] * size), (806, [-math.inf] + [0.0] * (size - 1))]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, cluster string, distance int").repartition(4)
    found = centroids.cluster_vectors(table, k, 3, size)
    assert sorted(map(tuple, found.collect()), key=str) == clustered(rows, k, 3, size)
    assert centroids.cluster_vectors(table.limit(0), k, 3, size).count() == 0
