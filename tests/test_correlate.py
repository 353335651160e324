"""The hour join and the semantic correlation: hand-computed cases,
copies, tiling and scoring-path agreement, and a brute-force comparison."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from feedmatch.functions.hashing import hash_text
from feedmatch.operators.correlate import bucket_join, semantic_correlate
from feedmatch.operators.silver import wiki_filter
from feedmatch.schemas import EDIT_SILVER, NEWS_SILVER


def vec(*xs):
    return None if xs == (None,) else [float(x) for x in xs] + [0.0] * (5 - len(xs))


def golden(spark):
    day = datetime(2024, 7, 14)
    def t(h, m, s=0):
        return day.replace(hour=h, minute=m, second=s)
    news = [("n1", t(10, 5), vec(1)), ("n2", t(10, 59, 59), vec(0, 1)), ("n3", t(11, 0), vec(1)),
            ("n4", t(10, 30), vec(0)), ("n5", t(10, 30), None), ("n6", t(10, 30), vec(float("nan")))]
    edits = [("e1", "enwiki", t(10, 0), vec(1)), ("e2", "enwiki", t(10, 45), vec(3, 4)),
             ("e3", "enwiki", t(10, 50), vec(1, 19, 6, 1, 1)), ("e4", "dewiki", t(10, 10), vec(1)),
             ("e5", "enwiki", t(11, 0, 1), vec(0, 1)), ("e6", "enwiki", t(10, 20), vec(-1))]
    n = spark.createDataFrame([(i, "010", "actor", "place", "url", ts, "text", v) for i, ts, v in news], NEWS_SILVER)
    e = spark.createDataFrame([(i, "u", ts, w, "c", ts, "text", v) for i, w, ts, v in edits], EDIT_SILVER)
    return n, wiki_filter(e)


EXPECTED = Counter({("n1", "e1", 1.0): 1, ("n1", "e2", 0.6): 1, ("n2", "e2", 0.8): 1, ("n2", "e3", 0.95): 1})


def pairs(df):
    return Counter((r.EventID, r.title, round(r.cosine_sim, 9)) for r in df.collect())


@pytest.mark.parametrize("method", ["matrix", "native"])
@pytest.mark.parametrize("tiles", [{}, {"pairs_per_tile": 2, "rows_per_side": 1}])
def test_golden_correlation(spark, method, tiles):
    n, e = golden(spark)
    assert pairs(semantic_correlate(n, e, method=method, **tiles)) == EXPECTED
    assert bucket_join(n.drop("embedding"), e).count() == 21


@pytest.mark.parametrize("method", ["matrix", "native"])
def test_repeated_rows_multiply(spark, method):
    n, e = golden(spark)
    n3 = n.unionByName(n.where("EventID = 'n1'")).unionByName(n.where("EventID = 'n1'"))
    e2 = e.unionByName(e.where("title = 'e1'"))
    got = pairs(semantic_correlate(n3, e2, method=method, pairs_per_tile=3, rows_per_side=2, copies_per_chunk=2))
    want = Counter({("n1", "e1", 1.0): 6, ("n1", "e2", 0.6): 3, ("n2", "e2", 0.8): 1, ("n2", "e3", 0.95): 1})
    assert got == want


def test_bucket_join_copies(spark):
    n, e = golden(spark)
    n2 = n.unionByName(n.where("EventID = 'n3'"))
    out = bucket_join(n2, e.unionByName(e.where("title = 'e5'")), copies_per_chunk=1, pairs_per_tile=1)
    got = Counter((r.EventID, r.title) for r in out.collect())
    assert got[("n3", "e5")] == 4 and sum(got.values()) == 24


def test_threshold_is_a_parameter(spark):
    n, e = golden(spark)
    got = pairs(semantic_correlate(n, e, threshold=0.7))
    assert got == Counter({("n1", "e1", 1.0): 1, ("n2", "e2", 0.8): 1, ("n2", "e3", 0.95): 1})


def all_candidates(folder):
    """Every same-hour (news, enwiki edit) pair: (hour, EventID, cosine),
    plus timed rows per hour on each side; in plain Python."""
    news, edits = _brute_sides(folder)
    by_hour = defaultdict(list)
    for title, user, ts, w in edits:
        by_hour[ts.replace(minute=0, second=0)].append(w)
    news_hours = Counter(ts.replace(minute=0, second=0) for _, ts, _ in news if ts is not None)
    edit_hours = Counter({h: len(v) for h, v in by_hour.items()})
    out = []
    for eid, ts, v in news:
        if ts is None:
            continue
        h = ts.replace(minute=0, second=0)
        for w in by_hour.get(h, []):
            na, nb = np.linalg.norm(v), np.linalg.norm(w)
            out.append((h, eid, 0.0 if na == 0 or nb == 0 else float(v @ w / (na * nb))))
    return out, news_hours, edit_hours


def _brute_sides(folder):
    import pandas as pd

    from feedmatch.schemas import NEWS_FIELD_NAMES

    lines = pd.read_parquet(f"{folder}/news_lines.parquet")
    news = []
    for line in lines.line:
        f = line.split("\t")
        if len(f) == 61:
            f = f[:39] + f[40:47] + f[48:55] + f[56:]
        if len(f) != 58:
            continue
        f = [x if x != "" else None for x in f]
        try:
            for i in (30, 34, 39, 40, 46, 47, 53, 54):
                if f[i] is not None:
                    float(f[i])
            for i in (31, 32, 33):
                if f[i] is not None:
                    int(f[i])
        except ValueError:
            continue
        rec = dict(zip(NEWS_FIELD_NAMES, f))
        stamp = rec["DATEADDED"]
        try:
            ts = datetime.strptime(stamp, "%Y%m%d%H%M%S") if stamp and len(stamp) == 14 and stamp.isdigit() else None
        except ValueError:
            ts = None
        text = " ".join(x or "" for x in (rec["Actor1Name"], rec["EventCode"], rec["ActionGeo_Fullname"]))
        news.append((rec["GLOBALEVENTID"], ts, hash_text(text, 384).astype(float)))
    table = pd.read_parquet(f"{folder}/wiki_edits.parquet")
    edits = []
    for r in table[table.wiki == "enwiki"].itertuples():
        if pd.isna(r.timestamp):
            continue
        ts = datetime.fromtimestamp(int(r.timestamp), timezone.utc).replace(tzinfo=None)
        text = (r.title or "") + " " + (r.parsedcomment or "")
        edits.append((r.title, r.user, ts, hash_text(text, 384).astype(float)))
    return news, edits


def brute_force(folder):
    news, edits = _brute_sides(folder)
    by_hour = defaultdict(list)
    for title, user, ts, w in edits:
        by_hour[ts.replace(minute=0, second=0)].append((title, user, w))
    out = Counter()
    for eid, ts, v in news:
        if ts is None:
            continue
        for title, user, w in by_hour.get(ts.replace(minute=0, second=0), []):
            na, nb = np.linalg.norm(v), np.linalg.norm(w)
            c = 0.0 if na == 0 or nb == 0 else float(v @ w / (na * nb))
            if c > 0.05:
                out[(eid, title, user, round(c, 9))] += 1
    return out


def test_a_tile_is_scored_on_packed_vectors():
    import pyarrow as pa

    from feedmatch.operators.correlate import score_tile
    from feedmatch.streaming.udfs import pack

    side = lambda *vectors: pack(pa.array(vectors, pa.list_(pa.float32())))
    left = side(None, [0.0, 3.0, 4.0], [1.0, 0.0], [float("nan"), 1.0, 0.0], [0.0, 0.0, 0.0])
    li, ri, cos = score_tile(left, side([0.0, 1.0, 0.0], [2.0, 0.0], None), 0.05)
    assert sorted(zip(li.tolist(), ri.tolist(), cos.round(9).tolist())) == [(1, 0, 0.6), (2, 1, 1.0)]
