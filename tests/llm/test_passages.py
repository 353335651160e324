import hashlib
import re

from feedmatch.llm import passages
from feedmatch.llm.passages import cut_repeated, distinct_passages


def plain(docs, window=13):
    """(n_words, n_removed, digest of the rest) by id, from the smallest id of every word sequence."""
    words = [(i, re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in docs]
    order = lambda i: float("inf") if i is None else i
    least = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            least[key] = min(least.get(key, order(i)), order(i))
    out = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - window + 1) if least[tuple(w[k:k + window])] < order(i) for j in range(window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_stored_documents(spark, data_root, monkeypatch):
    monkeypatch.setattr(passages, "BUCKET_BYTES", 300_000)
    folder = f"{data_root}/sf0.01"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    expected = plain(docs)
    assert any(n for _, _, n, _ in expected)
    assert sorted((tuple(r)[:4] for r in distinct_passages(spark, folder).collect()), key=str) == expected


def test_odd_rows(spark):
    run = " ".join(f"w{i}" for i in range(30))
    rows = [(5, run), (3, f"x {run} y"), (3, run), (None, run), (None, f"{run} z"), (1, None), (2, ""), (7, "to " * 60_000),
            (-4, "to " * 20), (8, "w0 w1 w2"), (9, f"w5 w6 {run[:60]}")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, bucket int")
    found = cut_repeated(docs).collect()
    got = sorted(((r.key, r.n_words, sum(s.end - s.start for s in r.removed), hashlib.sha256(r.kept.encode()).hexdigest())
                  for r in found), key=str)
    assert got == plain(rows)
    assert cut_repeated(docs.limit(0)).count() == 0
