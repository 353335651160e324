"""Scalar column functions: times, texts, vectors and the hashing encoder."""

import math
from datetime import datetime

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmatch.functions.hashing import HashingEncoder, hash_text, token_codes
from feedmatch.functions.text import edit_text, news_text
from feedmatch.functions.timefuncs import epoch_format, epoch_to_timestamp, stamp_to_timestamp
from feedmatch.functions.vectors import cosine_similarity, nonzero_count, passes_threshold, vector_norm
from feedmatch.operators.embedding import embed_text


def test_epoch_functions(spark):
    df = spark.createDataFrame([(1720915200,), (None,)], "t bigint")
    rows = df.select(epoch_format(F.col("t")).alias("s"), epoch_to_timestamp(F.col("t")).alias("ts")).collect()
    assert rows[0].s == "2024-07-14 00:00:00" and rows[0].ts == datetime(2024, 7, 14)
    assert rows[1].s == "1970-01-01 00:00:00" and rows[1].ts is None


def test_stamp_parsing(spark):
    df = spark.createDataFrame([("20240714101500",), ("2024071410",), ("20240231000000",), (None,),
                                ("2024071410150x",)], "s string")
    got = [r[0] for r in df.select(stamp_to_timestamp(F.col("s"))).collect()]
    assert got == [datetime(2024, 7, 14, 10, 15), None, None, None, None]


def test_texts_keep_separators(spark):
    df = spark.createDataFrame([(None, "010", None), (None, None, None), ("A", "1", "B")], "a string, c string, p string")
    got = [r[0] for r in df.select(news_text(F.col("a"), F.col("c"), F.col("p"))).collect()]
    assert got == [" 010 ", "  ", "A 1 B"]
    e = spark.createDataFrame([(None, None), ("T", " x ")], "t string, c string")
    assert [r[0] for r in e.select(edit_text(F.col("t"), F.col("c"))).collect()] == [" ", "T  x "]


def test_cosine_rules(spark):
    rows = [([1.0, 0.0], [1.0, 0.0]), ([3.0, 4.0], [1.0, 0.0]), (None, [0.0, 0.0]), ([0.0, 0.0], [1.0, 1.0]),
            ([1.0, 2.0], [1.0, 2.0, 3.0]), ([float("nan"), 1.0], [1.0, 1.0]), ([1.0, None], [1.0, 1.0]),
            ([-1.0, 0.0], [1.0, 0.0])]
    df = spark.createDataFrame(rows, "a array<float>, b array<float>")
    got = [r[0] for r in df.select(cosine_similarity(F.col("a"), F.col("b"))).collect()]
    assert got[0] == 1.0 and abs(got[1] - 0.6) < 1e-12
    assert got[2] is None and got[3] == 0.0 and got[4] is None and got[5] is None and got[6] is None
    assert got[7] == -1.0
    passed = [r[0] for r in df.select(passes_threshold(cosine_similarity(F.col("a"), F.col("b")), 0.05)).collect()]
    assert passed == [True, True, False, False, False, False, False, False]


def test_norm_and_nonzero(spark):
    df = spark.createDataFrame([([3.0, 0.0, 4.0],), ([0.0],), (None,)], "v array<float>")
    got = df.select(vector_norm(F.col("v")), nonzero_count(F.col("v"))).collect()
    assert got[0][0] == 5.0 and got[0][1] == 2 and got[1][0] == 0.0 and got[2][0] is None


def test_hashing_sums_signed_tokens():
    hello, world = hash_text("hello", 384), hash_text("world", 384)
    assert np.count_nonzero(hello) == 1 and abs(hello.sum()) == 1
    assert np.array_equal(hash_text("Hello, hello WORLD!", 384), 2 * hello + world)
    assert not hash_text(" ... ", 384).any()


# Mixed scripts, accents, digits, punctuation and underscores, made up for the test.
TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ éÉßçñ Σσς ЖжИи 日本 ١٢ 0123 _-,.!? \t") + ["İ", "ǅ", "²"]),
               max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_jvm_and_python_hashing_agree(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = embed_text(df, "t").collect()
    for row in got:
        want = HashingEncoder(384).encode([row.t])[0] if row.t else None
        if want is None:
            assert row.embedding is None
        else:
            assert np.array_equal(np.array(row.embedding, dtype=np.float32), want), row.t


def test_empty_and_blank_texts(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("a b a",)], "t string")
    rows = embed_text(df, "t").collect()
    assert rows[0].embedding is None and rows[2].embedding is None
    assert rows[1].embedding == [0.0] * 384
    assert np.array_equal(np.array(rows[3].embedding, dtype=np.float32), hash_text("a b a", 384))


def test_token_codes_match_python(spark):
    import hashlib
    df = spark.createDataFrame([("Zürich 2024",)], "t string")
    codes = df.select(token_codes(F.col("t"), 384)).first()[0]
    want = []
    for tok in ["zürich", "2024"]:
        h = hashlib.md5(tok.encode()).hexdigest()
        want.append((int(h[:8], 16) % 384) * 2 + (0 if h[8] < "8" else 1))
    assert codes == want
    assert math.isfinite(float(codes[0]))
