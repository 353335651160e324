import re
from collections import Counter

from feedmatch.llm.quality import document_quality, judge, keep_good


def plain(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), n < 50 or 100 * len(covered) > 50 * n)


FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_stored_documents_match_a_plain_count(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_quality(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[f] for f in FIELDS) == plain(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_odd_texts_and_clashing_columns(spark):
    long_text = " ".join(f"the word{i % 977} of" for i in range(30_000))
    texts = [None, "", " \n\t", "a b c a b c a b c", "x\x0by\x1fz\u00a0w", "a\n\na\n a\na", "é ü\r\nß" * 40, long_text, long_text]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, row string")
    rows = {r.row.doc_id: r for r in judge(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(rows[i][f] for f in FIELDS) == plain(text), i
    assert judge(docs.limit(0)).count() == 0


def test_rules_keep_prose_and_drop_junk(spark):
    prose = " ".join(f"the house{i} of stone and river{i}" for i in range(30))
    junk = " ".join(f"word{i}$$$" for i in range(200))
    docs = spark.createDataFrame([(1, prose), (1, prose), (2, junk), (3, "too short")], "doc_id long, text string")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1]
