"""Jobs over the stored tables compared with plain-Python computations
(brute force) or exact round trips."""

import io
import zipfile
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest

from feedmatch.functions.hashing import hash_text
from feedmatch.plans import archives, ingest, labels, silver
from feedmatch.schemas import NEWS_FIELD_NAMES

from test_correlate import _brute_sides


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def py_parse(line):
    f = line.split("\t")
    if len(f) == 61:
        f = f[:39] + f[40:47] + f[48:55] + f[56:]
    if len(f) != 58:
        return None
    f = [x if x != "" else None for x in f]
    try:
        for i in (30, 34, 39, 40, 46, 47, 53, 54):
            if f[i] is not None:
                float(f[i])
        for i in (31, 32, 33):
            if f[i] is not None:
                int(f[i])
    except ValueError:
        return None
    return dict(zip(NEWS_FIELD_NAMES, f))


def test_news_landing_ingest(spark, folder):
    lines = pd.read_parquet(f"{folder}/news_lines.parquet")
    want = {}
    for r in lines.itertuples():
        rec = py_parse(r.line)
        if rec is not None:
            want[(r.file, r.line_no)] = (rec["GLOBALEVENTID"], rec["EventCode"], rec["ActionGeo_Fullname"],
                                         rec["SOURCEURL"], rec["NumMentions"] and int(rec["NumMentions"]))
    got = {(r.file, r.line_no): (r.GLOBALEVENTID, r.EventCode, r.ActionGeo_Fullname, r.SOURCEURL, r.NumMentions)
           for r in ingest.news_landing_ingest(spark, folder).collect()}
    assert got == want


def test_append_keeps_existing_rows(spark, folder):
    appended = ingest.edit_bronze_append(spark, folder)
    existing = spark.read.parquet(f"{folder}/wiki_edits.parquet")
    accepted = ingest.edit_frame_ingest(spark, folder)
    assert appended.count() == existing.count() + accepted.count()
    assert existing.exceptAll(appended).count() == 0


def test_embeddings_and_norms(spark, folder):
    emb = {(r.source, r.text): r.embedding for r in silver.embed_texts(spark, folder).collect()}
    for (source, text), vec in emb.items():
        want = hash_text(text, 384) if text else None
        assert (vec is None and want is None) or np.array_equal(np.array(vec, dtype=np.float32), want)
    for r in silver.vector_norms(spark, folder).collect():
        v = emb[(r.source, r.text)]
        if v is None:
            assert r.norm is None
        else:
            assert r.norm == pytest.approx(float(np.linalg.norm(np.array(v, dtype=float))))
            assert r.tokens == int(np.count_nonzero(v))


def test_pair_cosine(spark, folder):
    news, _ = _brute_sides(folder)
    by_event = {}
    for eid, ts, v in news:
        by_event.setdefault(eid, (ts, v))
    table = pd.read_parquet(f"{folder}/wiki_edits.parquet")
    by_meta = {}
    for r in table.itertuples():
        if r.meta_id is not None and r.meta_id not in by_meta:
            ts = None if pd.isna(r.timestamp) else \
                datetime.fromtimestamp(int(r.timestamp), timezone.utc).replace(tzinfo=None)
            by_meta[r.meta_id] = (ts, hash_text((r.title or "") + " " + (r.parsedcomment or ""), 384).astype(float))
    for r in labels.pair_cosine(spark, folder).collect():
        if r.event_id not in by_event or r.meta_id not in by_meta:
            assert r.cosine_sim is None and r.same_hour is None
            continue
        (nt, v), (et, w) = by_event[r.event_id], by_meta[r.meta_id]
        denom = np.linalg.norm(v) * np.linalg.norm(w)
        assert r.cosine_sim == pytest.approx(0.0 if denom == 0 else float(v @ w / denom))
        same = nt is not None and et is not None and nt.replace(minute=0, second=0) == et.replace(minute=0, second=0)
        assert r.same_hour == same


def test_archive_report_and_bronze(spark, folder):
    store = {r.path: bytes(r.content) for r in spark.read.parquet(f"{folder}/news_archives.parquet").collect()}
    requests = pd.read_parquet(f"{folder}/archive_requests.parquet")
    wanted = Counter()
    for r in requests.itertuples():
        if r.stamps is None:
            continue
        for piece in r.stamps.split(","):
            stamp = piece.strip(" ")
            if stamp:
                wanted[(stamp, f"{r.base_url}/{stamp}.export.CSV.zip")] += 1
    report = {r.url: r for r in archives.archive_load_report(spark, folder).collect()}
    bronze_rows = 0
    assert set(report) == {url for _, url in wanted}
    for (stamp, url), n in wanted.items():
        row = report[url]
        assert row.requests == n
        if url not in store:
            assert row.status == "missing" and row.lines == 0
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(store[url])) as zf:
                texts = [zf.read(i).decode("utf-8", errors="replace") for i in zf.infolist()]
        except Exception:
            assert row.status == "unreadable" and row.lines == 0
            continue
        lines = [ln for t in texts if t for ln in (t[:-1] if t.endswith("\n") else t).split("\n")]
        valid = sum(1 for ln in lines if py_parse(ln) is not None)
        assert (row.status, row.lines, row.valid_lines, row.corrupt_lines) == \
            ("loaded", len(lines), valid, len(lines) - valid)
        bronze_rows += valid
    assert archives.archive_bronze_ingest(spark, folder).count() == bronze_rows
