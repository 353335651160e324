"""Pages that several people suddenly edit at once, found while they still do.

The edits of a page form an episode as long as each arrives soon after the one before. Once
enough different people take part, the page is breaking: its first row in the table
``page_alerts`` has ``alert`` set, so a reader is told once for each episode. Later micro-batches
write the episode again as it grows, and ``page_alerts`` gives the latest state of each.
How edits are split into micro-batches makes no difference, as long as they come in order of arrival.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmatch.config import WIKI
from feedmatch.operators.silver import wiki_filter
from feedmatch.session import ship_code
from feedmatch.streaming import layers as L

BREAKING_PEOPLE = 3
EPISODE_GAP_SECONDS = 30 * 60
PAGE_ALERT_LOG = "title string, started_at timestamp, alerted_at timestamp, ended_at timestamp, edits long, editors long, alert boolean"
_STATE = "started long, last long, edits long, alerted long, people array<string>, latest array<long>"


def arrived_edits(edits: DataFrame, wiki: str = WIKI) -> DataFrame:
    """Edits by people with a title and an arrival time, as title, arrival (epoch seconds), user,
    and ``edit``, a hash of the whole row by which a repeated one is known."""
    arrival = F.unix_seconds(F.try_to_timestamp("meta_dt", F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
    whole = F.xxhash64(*edits.columns, *[F.col(c).isNull() for c in edits.columns])
    return wiki_filter(edits, wiki).where("title is not null and not coalesce(bot, false)").select(
        "title", arrival.alias("arrival"), "user", whole.alias("edit")).where("arrival is not null")


def page_alert_log(arrived: DataFrame, people: int = BREAKING_PEOPLE, gap: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """The state of every breaking episode after each micro-batch that touched it.

    A page keeps the people of its current episode and the hashes of its latest second: a
    repeated edit has the arrival time of the first one.
    """
    ship_code(arrived.sparkSession)

    def follow(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        started, last, edits, alerted, users, latest = state.get if state.exists else (None, None, 0, None, [], [])
        users, latest, breaking = set(users), set(latest), {}
        new = pd.concat(list(batches)).sort_values("arrival")
        for arrival, user, edit in zip(new["arrival"].tolist(), new["user"], new["edit"].tolist()):
            if arrival == last and edit in latest:
                continue
            if last is None or arrival - last >= gap:
                started, edits, alerted, users = arrival, 0, None, set()
            latest = latest | {edit} if arrival == last else {edit}
            last, edits = arrival, edits + 1
            if user is not None:
                users.add(user)
            first = alerted is None and len(users) >= people
            if first:
                alerted = arrival
            if alerted is not None:
                first = first or (started in breaking and breaking[started][-1])
                breaking[started] = (started, alerted, last, edits, len(users), first)
        state.update((started, last, edits, alerted, sorted(users), sorted(latest)))
        if not breaking:
            return
        out = pd.DataFrame(list(breaking.values()), columns=["started_at", "alerted_at", "ended_at", "edits", "editors", "alert"])
        for name in ("started_at", "alerted_at", "ended_at"):
            out[name] = pd.to_datetime(out[name].astype("int64"), unit="s")
        out.insert(0, "title", key[0])
        yield out

    return arrived.groupBy("title").applyInPandasWithState(follow, PAGE_ALERT_LOG, _STATE, "append", "NoTimeout")


def start_page_alerts(edits: DataFrame, layout: L.Layout, trigger: str | None = None,
                      people: int = BREAKING_PEOPLE, gap: int = EPISODE_GAP_SECONDS) -> StreamingQuery:
    """A stream of edit bronze rows to ``page_alerts``."""
    return L.sink(page_alert_log(arrived_edits(edits), people, gap), layout, "page_alerts", trigger)


def page_alerts(spark: SparkSession, layout: L.Layout) -> DataFrame:
    """One row per breaking episode: title, started_at, alerted_at, ended_at, edits, editors."""
    log = spark.read.schema(PAGE_ALERT_LOG).parquet(layout.table("page_alerts"))
    now = log.groupBy("title", "started_at").agg(F.max_by(F.struct("alerted_at", "ended_at", "edits", "editors"), "edits").alias("now"))
    return now.select("title", "started_at", "now.*")
