"""Sources: news lines, edit frames, archives and telemetry, on small
hand-built inputs including malformed ones."""

import io
import json
import os
import zipfile

from pyspark.sql import functions as F

from feedmatch.schemas import NEWS_FIELD_NAMES
from feedmatch.sources import archives as A
from feedmatch.sources import edits as E
from feedmatch.sources.news import parse_news_lines, read_landed_text, wide_position


def news_fields(**values):
    rec = {n: "" for n in NEWS_FIELD_NAMES}
    rec.update(GLOBALEVENTID="1", EventCode="010", Actor1Name='Smith, "Jr', ActionGeo_Fullname="Paris, France",
               DATEADDED="20240714101500", SOURCEURL="http://x.example/a", AvgTone="-1.5", NumMentions="3")
    rec.update(values)
    return [rec[n] for n in NEWS_FIELD_NAMES]


def wide(fields):
    out = []
    for i, v in enumerate(fields):
        out.append(v)
        if NEWS_FIELD_NAMES[i].endswith("_ADM1Code"):
            out.append("ADM2")
    return out


def test_wide_positions():
    assert wide_position(38) == 38 and wide_position(39) == 40 and wide_position(57) == 60


def test_news_lines_typing(spark):
    narrow = news_fields()
    rows = [("a", 1, "\t".join(narrow)), ("a", 2, "\t".join(wide(narrow))),
            ("a", 3, "\t".join(news_fields(AvgTone="n/a"))), ("a", 4, "\t".join(narrow[:20])),
            ("a", 5, "\t".join(news_fields(NumSources="2.5"))), ("a", 6, "\t".join(narrow + ["x"]))]
    parsed = parse_news_lines(spark.createDataFrame(rows, "file string, line_no int, line string"))
    got = {r.line_no: r for r in parsed.collect()}
    assert got[1].reason is None and got[2].reason is None
    assert {k: v for k, v in got[1].asDict().items() if k != "line" and k != "line_no"} == \
        {k: v for k, v in got[2].asDict().items() if k != "line" and k != "line_no"}
    assert got[1].EventCode == "010" and got[1].Actor1Name == 'Smith, "Jr' and got[1].AvgTone == -1.5
    assert got[1].NumMentions == 3 and got[1].Actor2Name is None
    assert got[3].reason == "bad_number" and got[5].reason == "bad_number"
    assert got[4].reason == "field_count" and got[6].reason == "field_count"


def test_landed_files_both_suffix_cases(spark, scratch):
    body = "\t".join(news_fields()) + "\n"
    for name in ["a.csv", "b.CSV", "c.zip"]:
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(body + body)
    got = read_landed_text(spark, scratch).collect()
    assert sorted((os.path.basename(r.file), r.line_no) for r in got) == [
        ("a.csv", 1), ("a.csv", 2), ("b.CSV", 1), ("b.CSV", 2)]


# Frames below are made up for the test: comments, pings, unnamed frames and
# corrupt bodies as a change stream may deliver them.
FRAMES = [
    (1, ":ok"),
    (2, "event: ping\ndata: {}"),
    (3, 'event: message\nid: [{"offset":1}]\ndata: {"title":"T","timestamp":1720915200,"wiki":"enwiki",'
        '"meta":{"id":"m1","dt":"2024-07-14T00:00:01Z","uri":"u","stream":"s","extra":1},"bot":false,"x":[1]}'),
    (4, 'data: {"title":"Two",\ndata: "timestamp":1720915201}'),
    (5, "event: message\ndata: {bad"),
    (6, "event: message\ndata: [1]"),
    (7, 'event: message\ndata: {"timestamp":"yesterday"}'),
    (8, 'event: message\ndata: {"meta":null,"title":5,"bot":"yes"}'),
    (9, "event: message\nid: 7"),
    (10, 'event:message\ndata:{"timestamp":null}'),
]


def test_frame_decoding(spark):
    frames = spark.createDataFrame(FRAMES, "frame_no bigint, frame string")
    decoded = {r.frame_no: r for r in E.decode_frames(frames).collect()}
    assert set(decoded) == {2, 3, 4, 5, 6, 7, 8, 10}
    assert decoded[2].event == "ping" and decoded[3].id == '[{"offset":1}]'
    assert decoded[4].event == "message" and decoded[4].data == '{"title":"Two",\n"timestamp":1720915201}'
    assert decoded[10].data == '{"timestamp":null}' and decoded[10].id is None
    kept = {r.frame_no for r in E.message_filter(E.decode_frames(frames)).collect()}
    assert kept == {3, 4, 5, 6, 7, 8, 10}


def test_json_classification(spark):
    frames = spark.createDataFrame(FRAMES, "frame_no bigint, frame string")
    c = E.frames_to_classified(frames)
    rejected = {r.frame_no: r.reason for r in E.rejected_edits(c).collect()}
    assert rejected == {5: "not_json_object", 6: "not_json_object", 7: "bad_timestamp"}
    ok = {r.frame_no: r for r in E.accepted_edits(c).collect()}
    assert set(ok) == {3, 4, 8, 10}
    assert ok[3].meta_id == "m1" and ok[3].timestamp == 1720915200 and ok[3].event_time == "2024-07-14 00:00:00"
    assert ok[3].bot is False and ok[3].meta_dt == "2024-07-14T00:00:01Z"
    assert ok[8].title is None and ok[8].bot is None and ok[8].meta_id is None
    assert ok[10].event_time == "1970-01-01 00:00:00"


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)
    return buf.getvalue()


def test_archives(spark):
    good = zip_bytes([("a.export.CSV", "l1\nl2\n"), ("b.txt", "x")])
    cut = good[: len(good) // 2]
    store = spark.createDataFrame(
        [("/s/20240101000000.export.CSV.zip", good), ("/s/20240101001500.export.CSV.zip", b"<html>404</html>"),
         ("/s/20240101003000.export.CSV.zip", cut), ("/s/20240101004500.export.CSV.zip", zip_bytes([]))],
        "path string, content binary").withColumn("length", F.length("content"))
    requests = spark.createDataFrame(
        [(1, " 20240101000000, ,20240101001500,20240101000000", "/s"), (2, None, "/s"), (3, "latest", "/s")],
        "request_id bigint, stamps string, base_url string")
    manifest = A.archive_manifest(requests)
    assert [(r.request_id, r.position, r.stamp) for r in manifest.orderBy("request_id", "position").collect()] == [
        (1, 1, "20240101000000"), (1, 3, "20240101001500"), (1, 4, "20240101000000"), (3, 1, "latest")]
    fetched = {r.stamp: r for r in A.archive_fetch(manifest, store).collect()}
    assert fetched["20240101000000"].status == "ok" and bytes(fetched["20240101000000"].content) == good
    assert fetched["latest"].status == "missing" and fetched["latest"].error
    lines = A.archive_extract(store).collect()
    by_archive = {}
    for r in lines:
        by_archive.setdefault(r.archive.split("/")[-1][:14], []).append(r)
    assert sorted((r.member, r.line_no, r.line) for r in by_archive["20240101000000"]) == [
        ("a.export.CSV", 1, "l1"), ("a.export.CSV", 2, "l2"), ("b.txt", 1, "x")]
    assert len(by_archive["20240101001500"]) == 1 and by_archive["20240101001500"][0].error
    assert len(by_archive["20240101003000"]) == 1 and by_archive["20240101003000"][0].line is None
    assert "20240101004500" not in by_archive


# Listener lines made up for the test, including a cut line and a duplicate.
LOG = [
    (1, json.dumps({"event_type": "query_started", "query_id": "q", "timestamp": "2024-06-17T07:09:15.525Z"})),
    (2, json.dumps({"event_type": "query_progress", "query_id": "q", "timestamp": "2024-06-17T07:10:00.000Z",
                    "input_rows": 10, "duration_ms": 5, "cluster_id": "c"})),
    (3, json.dumps({"event_type": "query_progress", "query_id": "q", "timestamp": "2024-06-17T07:10:00.000Z",
                    "input_rows": 10, "duration_ms": 5, "cluster_id": "c"})),
    (4, json.dumps({"event_type": "query_progress", "query_id": "q", "timestamp": "2024-06-17T08:10:00.000Z",
                    "input_rows": None, "duration_ms": 7, "cluster_id": "c"})),
    (5, '{"event_type": "query_progress", "query_id": "q", "timest'),
    (6, json.dumps({"event_type": "query_terminated", "query_id": "q", "timestamp": "2024-06-17T09:00:00.000Z",
                    "exception": "boom"})),
    (7, json.dumps({"event_type": "other", "query_id": "q"})),
]
