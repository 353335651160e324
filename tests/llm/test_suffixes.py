import hashlib
import random
from collections import Counter

from feedmatch.llm import passages, suffixes
from feedmatch.llm.suffixes import cut_repeated_bytes, distinct_bytes


def plain(docs, length):
    """(n_bytes, n_removed, n_spans, digest of the rest) by id, from the count of every string."""
    texts = [(i, (t or "").encode()) for i, t in docs]
    count = Counter(hash(t[p:p + length]) for _, t in texts for p in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t) + 1)
        for p in range(len(t) - length + 1):
            if count[hash(t[p:p + length])] > 1:
                gone[p:p + length] = b"\1" * length
        spans = sum(1 for p in range(len(t)) if gone[p] and not (p and gone[p - 1]))
        kept = bytes(b for p, b in enumerate(t) if not gone[p])
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(rows):
    return sorted(((r.key, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), hashlib.sha256(r.kept).hexdigest())
                   for r in rows), key=str)


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    expected = plain(docs, 400)
    assert any(n for _, _, n, _, _ in expected)
    assert sorted((tuple(r) for r in distinct_bytes(spark, folder).collect()), key=str) == expected


def test_shared_passages_of_every_length(spark, monkeypatch):
    monkeypatch.setattr("feedmatch.llm.suffixes.BUCKET_BYTES", 20_000)
    rng = random.Random(6)
    make = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [make(rng.randrange(20, 200)) for _ in range(30)]
    docs = [(i, "".join(rng.choice([make(rng.randrange(60)), (s := rng.choice(shared))[rng.randrange(9):len(s) - rng.randrange(9)]])
                        for _ in range(rng.randrange(12)))) for i in range(300)]
    docs += [(1000, "a" * 500), (1001, "ab" * 200), (1002, "x" + "ab" * 60), (1003, "to be " * 9_000), (1004, None), (1005, ""),
             (None, shared[0] * 3), (1006, shared[1] * 2), (1006, shared[1] * 2), (1006, "other " + shared[2])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, bucket int")
    assert found(cut_repeated_bytes(table, length=48).collect()) == plain(docs, 48)
    assert cut_repeated_bytes(table.limit(0)).count() == 0


def test_common_line_between_different_texts(spark, monkeypatch):
    """However many texts share a line, the strings at its edges are not gathered in one place."""
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(suffixes, "STRINGS_AT_ONCE", 1_000)
    tables, write = {}, suffixes.materialize_and_free
    monkeypatch.setattr(suffixes, "materialize_and_free", lambda df, label: tables.setdefault(label, write(df, label)))
    rng = random.Random(8)
    make = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line, ends = make(60), [make(30) for _ in range(40)]
    docs = [(i, make(80) + rng.choice(ends)[rng.randrange(30):] + line + rng.choice(ends)[:rng.randrange(30)] + make(80)) for i in range(600)]
    docs += [(600 + i, docs[i][1][40:]) for i in range(20)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert found(cut_repeated_bytes(table, length=48).collect()) == plain(docs, 48)
    strings = Counter()
    for r in tables["compared_runs"].where("suffix is not null").collect():
        strings[bytes(r.suffix)] += len(r.run) - 47
    assert max(strings.values(), default=0) <= 1_000
