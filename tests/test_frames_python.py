"""Frame decoding and feed metrics over the stored frames, compared with a
plain-Python reading of the server-sent-event and JSON rules."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pandas as pd
import pytest

from feedmatch.plans import ingest, monitoring


def py_decode(frame):
    event, data, ident = None, [], None
    for line in frame.split("\n"):
        if line.startswith(":"):
            continue
        field, _, value = line.partition(":") if ":" in line else (line, "", "")
        if value.startswith(" "):
            value = value[1:]
        if field == "event":
            event = value
        elif field == "data":
            data.append(value)
        elif field == "id":
            ident = value
    if not data:
        return None
    return (event or "message"), ident, "\n".join(data)


def py_classify(data):
    try:
        obj = json.loads(data)
    except ValueError:
        return "not_json_object", None
    if not isinstance(obj, dict):
        return "not_json_object", None
    ts = obj.get("timestamp")
    if ts is not None and (isinstance(ts, bool) or not isinstance(ts, int)):
        return "bad_timestamp", None
    return None, obj


def python_reading(folder):
    frames = pd.read_parquet(f"{folder}/edit_frames.parquet")
    accepted, rejected, messages = {}, {}, []
    for r in frames.itertuples():
        dec = py_decode(r.frame)
        if dec is None or dec[0] != "message":
            continue
        reason, obj = py_classify(dec[2])
        received = r.received_at.to_pydatetime().astimezone(timezone.utc).replace(tzinfo=None)
        messages.append((r.frame_no, received, reason, obj))
        if reason:
            rejected[r.frame_no] = reason
        else:
            title = obj.get("title") if isinstance(obj.get("title"), str) else None
            meta = obj.get("meta") if isinstance(obj.get("meta"), dict) else {}
            meta_id = meta.get("id") if isinstance(meta.get("id"), str) else None
            accepted[r.frame_no] = (title, obj.get("timestamp"), meta_id)
    return accepted, rejected, messages


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frame_ingest_matches_python_reading(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    accepted, rejected, _ = python_reading(folder)
    got = {r.frame_no: (r.title, r.timestamp, r.meta_id) for r in ingest.edit_frame_ingest(spark, folder).collect()}
    assert got == accepted
    bad = {r.frame_no: r.reason for r in ingest.malformed_edit_quarantine(spark, folder).collect()}
    assert bad == rejected


def test_latency_and_rates_match_python_reading(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, _, messages = python_reading(folder)
    per_hour = defaultdict(list)
    records = Counter()
    for _, received, reason, obj in messages:
        hour = received.replace(minute=0, second=0, microsecond=0)
        records[hour] += 1
        if reason is None and obj.get("timestamp") is not None:
            ms = int((received - datetime(1970, 1, 1)).total_seconds() * 1000 // 1)
            per_hour[hour].append(ms - obj["timestamp"] * 1000)
    exact = {r.window_start: r for r in monitoring.latency_p99(spark, folder).collect()}
    approx = {r.window_start: r for r in monitoring.latency_p99_approx(spark, folder).collect()}
    assert set(exact) == set(per_hour)
    for hour, values in per_hour.items():
        values.sort()
        pos = 0.99 * (len(values) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        want = values[lo] + (values[hi] - values[lo]) * (pos - lo)
        assert exact[hour].records == len(values) and exact[hour].p99_latency_ms == pytest.approx(want)
        a = approx[hour].p99_latency_ms
        assert a in values
        ranks = [i + 1 for i, v in enumerate(values) if v == a]
        target = 0.99 * len(values)
        assert min(abs(r - target) for r in ranks) <= max(0.01 * len(values), 1)
    rates = {r.window_start: r.records for r in monitoring.valid_record_rate(spark, folder).collect()}
    assert rates == dict(records)
