"""Feeds as careless senders make them: the odd records here are made up for the tests."""

from pyspark.sql import functions as F

from feedmatch.functions.timefuncs import epoch_format
from feedmatch.operators.correlate import tile_grid
from feedmatch.schemas import NEWS_FIELD_NAMES
from feedmatch.session import ensure_utc
from feedmatch.sources.edits import accepted_edits, frames_to_classified
from feedmatch.sources.news import explode_file_lines, parse_news_lines


def test_blank_line_at_the_end_of_a_file_is_a_line(spark):
    files = spark.createDataFrame([("a", "x\n\n"), ("b", "x\n"), ("c", ""), ("d", "x"), ("e", "\n")], "file string, text string")
    rows = explode_file_lines(files, "text").collect()
    assert sorted((r.file, r.line_no, r.line) for r in rows) == [("a", 1, "x"), ("a", 2, ""), ("b", 1, "x"), ("d", 1, "x"), ("e", 1, "")]


def test_only_plain_numbers_are_numbers(spark):
    place = NEWS_FIELD_NAMES.index("AvgTone")
    line = lambda value: "\t".join(value if i == place else "" for i in range(58))
    values = {"1.5": None, "-2e3": None, "1.5d": "bad_number", "3f": "bad_number", "0x1p3": "bad_number", "n/a": "bad_number"}
    rows = [("f", i, line(v)) for i, v in enumerate(values)]
    parsed = parse_news_lines(spark.createDataFrame(rows, "file string, line_no int, line string")).orderBy("line_no")
    assert [r.reason for r in parsed.collect()] == list(values.values())


def test_odd_edit_messages(spark):
    ensure_utc(spark)
    bodies = ['{"title": "a"} xyz', '{"title": "a"}, {"title": "b"}', '{"title": "a", "title": "b"}', '{"timestamp": 1720915200000000}', '[{}]', '{"title": "a"}] xyz', '{"title": "a"},0] xyz', ' {"title": "a"} ', '']
    frames = spark.createDataFrame([(i, f"event: message\ndata: {b}") for i, b in enumerate(bodies)], "frame_no long, frame string")
    classified = frames_to_classified(frames)
    assert {r.frame_no: r.reason for r in classified.collect()} == {
        0: "not_json_object", 1: "not_json_object", 2: None, 3: None, 4: "not_json_object",
        5: "not_json_object", 6: "not_json_object", 7: None, 8: "not_json_object"}
    rows = {r.frame_no: r for r in accepted_edits(classified).collect()}
    assert rows[2].title == "b"
    assert rows[3].timestamp == 1720915200000000 and rows[3].event_time is None
    assert spark.range(1).select(epoch_format(F.lit(None).cast("long"))).first()[0] == "1970-01-01 00:00:00"


def test_hours_are_split_only_beyond_a_limit(spark):
    sizes = {"busy news": (5000, 40), "busy edits": (30, 9000), "both": (900, 900), "fits": (90, 100), "quiet 1": (3, 4), "quiet 2": (5, 2)}
    side = lambda k: spark.createDataFrame([(h, n[k]) for h, n in sizes.items()], "time_bucket string, n int").select(
        "time_bucket", F.explode(F.sequence(F.lit(1), "n")))
    grid = {r.time_bucket: r for r in tile_grid(side(0), side(1), pairs_per_tile=10_000, rows_per_side=1000).collect()}
    for hour, (news, edits) in sizes.items():
        a, b = news / grid[hour]._a, edits / grid[hour]._b
        assert a <= 1000 and b <= 1000 and a * b <= 10_000, hour
    assert (grid["fits"]._a, grid["fits"]._b) == (1, 1)
    assert grid["quiet 1"]._tile == grid["quiet 2"]._tile
    assert len({r._tile for r in grid.values()}) == 5
