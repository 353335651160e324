"""Declared schemas of every table the feeds pass through.

Nothing is inferred: the raw feeds are untrusted, so each layer states its
columns and types up front and keeps them stable across batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import types as T

# News bronze: the 58 positional fields of a news event export, in file order,
# with their types. Everything not listed as DOUBLE or INT is a string, so
# codes such as "010" keep their leading zeros.
NEWS_BRONZE_FIELDS: list[tuple[str, str]] = [
    ("GLOBALEVENTID", "STRING"), ("Day", "STRING"), ("MonthYear", "STRING"), ("Year", "STRING"),
    ("FractionDate", "STRING"), ("Actor1Code", "STRING"), ("Actor1Name", "STRING"),
    ("Actor1CountryCode", "STRING"), ("Actor1KnownGroupCode", "STRING"), ("Actor1EthnicCode", "STRING"),
    ("Actor1Religion1Code", "STRING"), ("Actor1Religion2Code", "STRING"), ("Actor1Type1Code", "STRING"),
    ("Actor1Type2Code", "STRING"), ("Actor1Type3Code", "STRING"), ("Actor2Code", "STRING"),
    ("Actor2Name", "STRING"), ("Actor2CountryCode", "STRING"), ("Actor2KnownGroupCode", "STRING"),
    ("Actor2EthnicCode", "STRING"), ("Actor2Religion1Code", "STRING"), ("Actor2Religion2Code", "STRING"),
    ("Actor2Type1Code", "STRING"), ("Actor2Type2Code", "STRING"), ("Actor2Type3Code", "STRING"),
    ("IsRootEvent", "STRING"), ("EventCode", "STRING"), ("EventBaseCode", "STRING"),
    ("EventRootCode", "STRING"), ("QuadClass", "STRING"), ("GoldsteinScale", "DOUBLE"),
    ("NumMentions", "INT"), ("NumSources", "INT"), ("NumArticles", "INT"), ("AvgTone", "DOUBLE"),
    ("Actor1Geo_Type", "STRING"), ("Actor1Geo_Fullname", "STRING"), ("Actor1Geo_CountryCode", "STRING"),
    ("Actor1Geo_ADM1Code", "STRING"), ("Actor1Geo_Lat", "DOUBLE"), ("Actor1Geo_Long", "DOUBLE"),
    ("Actor1Geo_FeatureID", "STRING"), ("Actor2Geo_Type", "STRING"), ("Actor2Geo_Fullname", "STRING"),
    ("Actor2Geo_CountryCode", "STRING"), ("Actor2Geo_ADM1Code", "STRING"), ("Actor2Geo_Lat", "DOUBLE"),
    ("Actor2Geo_Long", "DOUBLE"), ("Actor2Geo_FeatureID", "STRING"), ("ActionGeo_Type", "STRING"),
    ("ActionGeo_Fullname", "STRING"), ("ActionGeo_CountryCode", "STRING"), ("ActionGeo_ADM1Code", "STRING"),
    ("ActionGeo_Lat", "DOUBLE"), ("ActionGeo_Long", "DOUBLE"), ("ActionGeo_FeatureID", "STRING"),
    ("DATEADDED", "STRING"), ("SOURCEURL", "STRING"),
]

NEWS_FIELD_NAMES = [name for name, _ in NEWS_BRONZE_FIELDS]

# The wider export layout has 61 fields: an extra *_ADM2Code string directly
# after each *_ADM1Code. These are the ADM1 names after which it is inserted.
NEWS_ADM2_AFTER = ("Actor1Geo_ADM1Code", "Actor2Geo_ADM1Code", "ActionGeo_ADM1Code")
NEWS_NARROW_WIDTH = len(NEWS_BRONZE_FIELDS)
NEWS_WIDE_WIDTH = NEWS_NARROW_WIDTH + len(NEWS_ADM2_AFTER)

_SPARK_TYPES = {"STRING": T.StringType(), "DOUBLE": T.DoubleType(), "INT": T.IntegerType()}

NEWS_BRONZE = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(n, _SPARK_TYPES[t]) for n, t in NEWS_BRONZE_FIELDS]
)

NEWS_QUARANTINE = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Edit bronze: flattened change events, one row per accepted message.
EDIT_BRONZE_COLUMNS = [
    "title", "user", "timestamp", "wiki", "type", "bot", "server_name", "server_url",
    "parsedcomment", "meta_uri", "meta_id", "meta_dt", "meta_stream", "event_time",
]

EDIT_BRONZE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("bot", T.BooleanType()),
    T.StructField("server_name", T.StringType()),
    T.StructField("server_url", T.StringType()),
    T.StructField("parsedcomment", T.StringType()),
    T.StructField("meta_uri", T.StringType()),
    T.StructField("meta_id", T.StringType()),
    T.StructField("meta_dt", T.StringType()),
    T.StructField("meta_stream", T.StringType()),
    T.StructField("event_time", T.StringType()),
])

EDIT_QUARANTINE = T.StructType([
    T.StructField("frame_no", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("reason", T.StringType()),
])

VECTOR = T.ArrayType(T.FloatType())

NEWS_SILVER = T.StructType([
    T.StructField("EventID", T.StringType()),
    T.StructField("EventCode", T.StringType()),
    T.StructField("Actor1Name", T.StringType()),
    T.StructField("ActionGeo_Fullname", T.StringType()),
    T.StructField("SOURCEURL", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("news_text", T.StringType()),
    T.StructField("embedding", VECTOR),
])

EDIT_SILVER = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("parsedcomment", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("edit_text", T.StringType()),
    T.StructField("embedding", VECTOR),
])

GOLD = T.StructType([
    T.StructField("EventID", T.StringType()),
    T.StructField("EventCode", T.StringType()),
    T.StructField("Actor1Name", T.StringType()),
    T.StructField("ActionGeo_Fullname", T.StringType()),
    T.StructField("SOURCEURL", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("cosine_sim", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])

NEWS_GOLD_COLUMNS = ["EventID", "EventCode", "Actor1Name", "ActionGeo_Fullname", "SOURCEURL"]
EDIT_GOLD_COLUMNS = ["title", "user", "wiki"]

TELEMETRY = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("query_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("exception", T.StringType()),
])
