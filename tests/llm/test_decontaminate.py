import random
import re
from collections import Counter

from feedmatch.llm import decontaminate
from feedmatch.llm.decontaminate import drop_contaminated, find_items


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def best_similarity(text, item):
    """Over every window as long as the item."""
    words, wanted = words_of(text), shingles(words_of(item))
    n = len(words_of(item))
    best = 0.0
    for at in range(max(1, len(words) - n + 1)):
        window = shingles(words[at:at + n])
        union = sum((window | wanted).values())
        best = max(best, sum((window & wanted).values()) / union if union else 0.0)
    return best


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    expected = {(d.doc_id, i.item_id) for d in docs.collect() for i in items.collect()
                if best_similarity(d.text, i.text) >= 0.8}
    assert expected
    assert {(r.key, r.item_id) for r in find_items(docs, items).collect()} == expected


def test_edited_passages(spark):
    rng = random.Random(4)
    make = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    items = [(i, make(rng.randrange(40, 90))) for i in range(40)]
    docs = []
    for k in range(200):
        passage = items[k % 40][1].split()
        for _ in range(rng.randrange(3)):  # a word changed, added or left out
            at = rng.randrange(len(passage))
            passage[at:at + rng.randrange(2)] = [make(1)] * rng.randrange(2)
        docs.append((k, f"{make(30)}. {' '.join(passage).upper()}! {make(30)}"))
    truth = {(k, k % 40): best_similarity(t, items[k % 40][1]) for k, t in docs}
    rows = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                      spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(r.key, r.item_id): r.similarity for r in rows}
    similar = {p for p, s in truth.items() if s >= 0.8}
    assert len(similar) > 50
    assert found == {p: truth[p] for p in similar}


def test_odd_rows(spark):
    item = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, item, 0), (3, item, 0), (None, f"x {item} y", 0), (5, "one two", 0),
                                  (6, "filler words here " * 40_000 + item, 0), (7, "na " * 500, 0)], "doc_id long, text string, tie int")
    items = spark.createDataFrame([(1, item, 1), (2, item, 1), (3, None, 1), (4, "one two", 1), (5, "na na na na na na", 1)],
                                  "item_id long, text string, length int")
    rows = find_items(docs, items).collect()
    assert {(r.key, r.item_id) for r in rows} == {(3, 1), (3, 2), (None, 1), (None, 2), (6, 1), (6, 2), (7, 5)}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5]
    assert find_items(docs.limit(0), items).count() == find_items(docs, items.limit(0)).count() == 0


def test_only_shared_shingles_leave_the_documents(spark, monkeypatch):
    tables, write = {}, decontaminate.materialize
    monkeypatch.setattr(decontaminate, "materialize", lambda df, label: tables.setdefault(label, write(df, label)))
    rng = random.Random(5)
    make = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    items = [(i, make(50)) for i in range(100)]
    docs = [(i, f"{make(500)} {items[i][1]} {make(500)}") for i in range(20)]
    rows = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                      spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.key, r.item_id, r.similarity, r.start_word) for r in rows) == [(i, i, 1.0, 500) for i in range(20)]
    assert 20 * 46 <= tables["shared_shingles"].count() < 20 * 46 + 0.05 * 20 * 1000


def test_window_between_two_aligned_ones(spark):
    """Words inserted in the middle shift both halves; the best window lies between their two alignments."""
    words = [f"w{i}" for i in range(100)]
    text = " ".join([f"x{i}" for i in range(33)] + words[3:50] + [f"y{i}" for i in range(5)] + words[50:97] + [f"z{i}" for i in range(33)])
    best = best_similarity(text, " ".join(words))
    assert best > 0.8
    rows = find_items(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                      spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()
    assert [r.similarity for r in rows] == [best]
