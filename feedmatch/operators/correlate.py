"""The hour join and the semantic correlation built on it.

Semantics: every (left row, right row) whose hour-truncated event_time is
equal pairs up; NULL times never pair; repeated rows multiply. The scored
form keeps pairs whose cosine is strictly above the threshold.

Plan, designed for skewed feeds where one hour (or one group of identical
rows) may hold a large share of all rows:

1. Identical rows are collapsed into one row with a copy count (a grouping
   with map-side partial aggregation, so a hot copy group is combined before
   the shuffle). Copy groups above ``COPIES_PER_CHUNK`` are split into chunks.
2. Per hour, both sides' row counts give a tile grid ``a x b`` so that no tile
   holds more than ``pairs_per_tile`` candidate pairs or ``rows_per_side``
   rows of one side. Each left row goes to one of ``a`` row groups (by hash)
   and is replicated to the ``b`` column groups, and the right side the other
   way round, so every pair meets in exactly one tile. A quiet hour is one
   tile and nothing is replicated. The grid has one row per hour present on
   both sides; adaptive execution broadcasts it once its size is known.
3. Tiles are scored either by a per-tile matrix product (``matrix``: a
   cogrouped Arrow stage, bounded by the tile size) or by a JVM cosine
   expression on the equi-joined pairs (``native``; also what streams use).
   Norms are computed once per row, not once per pair. For the matrix product,
   vectors travel packed (without their zeros): a busy hour copies each row to
   hundreds of tiles.
4. Copy counts are expanded back into rows only for emitted pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmatch.config import (
    BUCKET_UNIT, COPIES_PER_CHUNK, PAIRS_PER_TILE, ROWS_PER_TILE_SIDE, SIMILARITY_THRESHOLD,
)
from feedmatch.functions.timefuncs import time_bucket
from feedmatch.functions.vectors import (
    cosine_from_parts, passes_threshold, vector_dot, vector_norm,
)
from feedmatch.schemas import EDIT_GOLD_COLUMNS, GOLD, NEWS_GOLD_COLUMNS
from feedmatch.session import materialize, ship_code
from feedmatch.streaming.udfs import dense_vectors, pack_vectors

BUCKET = "time_bucket"
RIGHT = "r_"


def collapse_copies(df: DataFrame, keys: list[str], chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Identical rows as one row per chunk of at most ``chunk`` copies, in ``_copies``."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    pieces = F.sequence(F.lit(0).cast("long"), F.expr(f"(_n - 1) div {int(chunk)}"))
    return (grouped.select(*keys, "_n", F.explode(pieces).alias("_chunk"))
            .select(*keys, "_chunk",
                    F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * chunk)
                    .alias("_copies")))


def tile_grid(left: DataFrame, right: DataFrame, pairs_per_tile: int = PAIRS_PER_TILE,
              rows_per_side: int = ROWS_PER_TILE_SIDE, key: str = BUCKET) -> DataFrame:
    """Per ``key`` value on both sides: ``_a`` left row groups, ``_b`` right
    column groups and ``_tile``, the tile family the key's pairs go to.

    A key is split only when it exceeds a limit: the pairs of a tile, or the
    rows of either side. Small keys are packed, in key order, into shared
    tiles within the same limits, so thousands of quiet hours do not each pay
    a task's fixed cost. The grid holds one row per key present on both sides.
    """
    n = left.groupBy(key).agg(F.count(F.lit(1)).alias("_ln"))
    m = right.groupBy(key).agg(F.count(F.lit(1)).alias("_rn"))
    g = n.join(m, key)
    # A side shorter than the square root of the limit leaves the other side longer tiles.
    edge = float(pairs_per_tile) ** 0.5
    pieces = lambda rows, other: F.ceil(F.col(rows) / F.least(
        F.lit(float(rows_per_side)), F.greatest(F.lit(edge), F.lit(float(pairs_per_tile)) / F.col(other)))).cast("int")
    g = g.withColumn("_a", pieces("_ln", "_rn")).withColumn("_b", pieces("_rn", "_ln"))
    # Keys of at most half a limit share tiles that are filled to half of it: together never more than the limit.
    sizes = ((F.col("_ln") * F.col("_rn"), pairs_per_tile), (F.col("_ln"), rows_per_side), (F.col("_rn"), rows_per_side))
    small = reduce(lambda x, y: x & y, (size <= limit / 2 for size, limit in sizes))
    running = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, 0)  # one row per key
    filled = sum(F.floor((F.sum(F.when(small, size).otherwise(0)).over(running) - 1) / (limit / 2)) for size, limit in sizes)
    family = F.when(small, -1 - filled).otherwise(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 62)))
    return g.withColumn("_tile", family.cast("long")).select(key, "_a", "_b", "_tile")


def _hash_group(cols: list[str], groups: Column) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")), groups.cast("long")).cast("int")


def _place(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
           pairs_per_tile: int, rows_per_side: int, key: str = BUCKET) -> tuple[DataFrame, DataFrame]:
    """Assign every row to its tiles: ``_g``/``_h`` with the rows replicated
    so that each (left, right) pair with equal ``key`` meets in one tile."""
    grid = tile_grid(left, right, pairs_per_tile, rows_per_side, key)
    # Each side gets its own copy of the tile column, so that the two sides,
    # both derived from the same grid, stay unambiguous when joined.
    lt = (left.join(grid, key)
          .withColumn("_tile", F.col("_tile") + F.lit(0))
          .withColumn("_g", _hash_group(left_keys, F.col("_a")))
          .withColumn("_h", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)))
          .drop("_a", "_b", "_chunk"))
    rt = (right.join(grid, key)
          .withColumn("_tile", F.col("_tile") + F.lit(0))
          .withColumn("_h", _hash_group(right_keys, F.col("_b")))
          .withColumn("_g", F.explode(F.sequence(F.lit(0), F.col("_a") - 1)))
          .drop("_a", "_b", "_chunk"))
    return lt, rt


def _bucketed(df: DataFrame, time_col: str, unit: str) -> DataFrame:
    return df.where(F.col(time_col).isNotNull()).withColumn(BUCKET, time_bucket(F.col(time_col), unit))


def expand_copies(df: DataFrame, left_copies: str = "_lc", right_copies: str = "_rc") -> DataFrame:
    """One row per pair of input rows: a pair of collapsed rows repeats lc * rc times."""
    once = df.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col(left_copies))))
    once = once.withColumn("_j", F.explode(F.sequence(F.lit(1).cast("long"), F.col(right_copies))))
    return once.drop("_i", "_j", left_copies, right_copies)


def bucket_pairs(left: DataFrame, right: DataFrame, left_cols: list[str], right_cols: list[str],
                 time_col: str = "event_time", unit: str = BUCKET_UNIT,
                 pairs_per_tile: int = PAIRS_PER_TILE, rows_per_side: int = ROWS_PER_TILE_SIDE,
                 copies_per_chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Collapsed same-bucket pairs, before copy expansion.

    Left columns keep their names, right ones get the ``r_`` prefix; ``_lc``
    and ``_rc`` are the copy counts. ``time_col`` must be among both column lists.
    """
    lk = collapse_copies(_bucketed(left.select(*left_cols), time_col, unit), left_cols + [BUCKET],
                         copies_per_chunk)
    rk = collapse_copies(_bucketed(right.select(*right_cols), time_col, unit), right_cols + [BUCKET],
                         copies_per_chunk)
    # Each side is read three times (grid, placement, counts); writing the
    # narrow collapsed rows once avoids re-deriving them from the raw feeds.
    lk, rk = materialize(lk, "bucket_left_side"), materialize(rk, "bucket_right_side")
    lt, rt = _place(lk, rk, left_cols, right_cols, pairs_per_tile, rows_per_side)
    rt = rt.select(*[F.col(c).alias(RIGHT + c) for c in right_cols], BUCKET, "_g", "_h",
                   F.col("_copies").alias("_rc"))
    lt = lt.withColumnRenamed("_copies", "_lc")
    return lt.join(rt, [BUCKET, "_g", "_h"]).drop("_g", "_h")


def bucket_join(news: DataFrame, edits: DataFrame, unit: str = BUCKET_UNIT, **tiles) -> DataFrame:
    """Every news row with every edit of the same hour (no score).

    Columns: EventID, news_time, title, user, edit_time, time_bucket.
    """
    pairs = bucket_pairs(news, edits, ["EventID", "event_time"], ["title", "user", "event_time"],
                         unit=unit, **tiles)
    out = pairs.select(
        "EventID", F.col("event_time").alias("news_time"), F.col(RIGHT + "title").alias("title"),
        F.col(RIGHT + "user").alias("user"), F.col(RIGHT + "event_time").alias("edit_time"),
        BUCKET, "_lc", "_rc")
    return expand_copies(out)


NEWS_SIDE = NEWS_GOLD_COLUMNS + ["event_time", "embedding"]
EDIT_SIDE = EDIT_GOLD_COLUMNS + ["event_time", "embedding"]


def prepared_sides(news: DataFrame, edits: DataFrame, unit: str = BUCKET_UNIT,
                   copies_per_chunk: int = COPIES_PER_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Both sides bucketed, with identical rows collapsed into counted rows.

    The sides feed the tile grid and the tiles (and callers' per-hour
    counts); they are written once, so the embedding stages upstream run
    once instead of once per use.
    """
    lk = collapse_copies(_bucketed(news.select(*NEWS_SIDE), "event_time", unit), NEWS_SIDE + [BUCKET],
                         copies_per_chunk)
    rk = collapse_copies(_bucketed(edits.select(*EDIT_SIDE), "event_time", unit), EDIT_SIDE + [BUCKET],
                         copies_per_chunk)
    return materialize(lk, "correlate_news_side"), materialize(rk, "correlate_edit_side")


def prepared_sides_from_text(news_texts: DataFrame, edit_texts: DataFrame, unit: str = BUCKET_UNIT,
                             encoder=None, copies_per_chunk: int = COPIES_PER_CHUNK
                             ) -> tuple[DataFrame, DataFrame]:
    """``prepared_sides`` built from projected rows with their texts
    (``news_text`` / ``edit_text``) instead of embedded silver rows.

    Identical rows are collapsed on their string columns first and each
    distinct row is embedded once: grouping never hashes vectors, and the
    Python embedding stage sees no repeated rows.
    """
    from feedmatch.operators.embedding import embed_text

    def side(df: DataFrame, cols: list[str], text: str, label: str) -> DataFrame:
        keys = cols + [text, BUCKET]
        collapsed = collapse_copies(_bucketed(df.select(*cols, text), "event_time", unit), keys, copies_per_chunk)
        embedded = embed_text(collapsed, text, encoder=encoder)
        return materialize(embedded.select(*cols, "embedding", BUCKET, "_chunk", "_copies"), label)

    return (side(news_texts, NEWS_GOLD_COLUMNS + ["event_time"], "news_text", "correlate_news_side"),
            side(edit_texts, EDIT_GOLD_COLUMNS + ["event_time"], "edit_text", "correlate_edit_side"))


def scored_pairs(news: DataFrame, edits: DataFrame, threshold: float = SIMILARITY_THRESHOLD,
                 unit: str = BUCKET_UNIT, method: str = "matrix",
                 pairs_per_tile: int = PAIRS_PER_TILE, rows_per_side: int = ROWS_PER_TILE_SIDE,
                 copies_per_chunk: int = COPIES_PER_CHUNK,
                 sides: tuple[DataFrame, DataFrame] | None = None,
                 columns: list[str] | None = None, score: Callable | None = None,
                 choose: Callable | None = None) -> DataFrame:
    """Collapsed same-hour pairs scoring strictly above ``threshold``.

    Columns: the news side (gold news fields, event_time), the edit side with
    the ``r_`` prefix (title, user, wiki, event_time), cosine_sim,
    time_bucket and the copy counts ``_lc`` and ``_rc``. ``sides`` reuses
    the output of ``prepared_sides``; ``columns`` narrows the output (the
    copy counts and the score are always kept), so callers that only count
    pairs do not carry their text through the scoring stage. ``score`` takes
    the place of ``score_tile`` in the matrix method, and ``choose`` cuts a
    tile's pairs to those the caller needs: it gets the rows of both sides, the
    row numbers of each pair and their scores, and returns positions of pairs.
    """
    columns = list(_SCORED_COLUMNS) if columns is None else \
        [c for c in _SCORED_COLUMNS if c in set(columns) | {"cosine_sim", "_lc", "_rc"}]
    lk, rk = sides if sides is not None else prepared_sides(news, edits, unit, copies_per_chunk)
    if method == "matrix":
        lk, rk = pack_vectors(lk, "embedding"), pack_vectors(rk, "embedding")
    hash_left = NEWS_GOLD_COLUMNS + ["event_time"]
    hash_right = EDIT_GOLD_COLUMNS + ["event_time"]
    lt, rt = _place(lk, rk, hash_left, hash_right, pairs_per_tile, rows_per_side)
    lt = lt.withColumnRenamed("_copies", "_lc")
    rt = rt.select(*[F.col(c).alias(RIGHT + c) for c in EDIT_SIDE], BUCKET, "_tile", "_g", "_h",
                   F.col("_copies").alias("_rc"))
    if method == "native":
        return _score_native(lt, rt, threshold).select(*columns)
    if method == "matrix":
        return _score_matrix(lt, rt, threshold, columns, score or score_tile, choose)
    raise ValueError(f"method must be 'matrix' or 'native', not {method!r}")


def _score_native(lt: DataFrame, rt: DataFrame, threshold: float) -> DataFrame:
    lt = lt.withColumn("_norm", vector_norm(F.col("embedding")))
    rt = rt.withColumn("_r_norm", vector_norm(F.col(RIGHT + "embedding")))
    pairs = lt.join(rt, [BUCKET, "_tile", "_g", "_h"])
    a, b = F.col("embedding"), F.col(RIGHT + "embedding")
    score = cosine_from_parts(vector_dot(a, b), F.col("_norm"), F.col("_r_norm"), a, b)
    scored = pairs.withColumn("cosine_sim", score).where(passes_threshold(F.col("cosine_sim"), threshold))
    return scored.select(*_SCORED_COLUMNS)


_SCORED_COLUMNS = (NEWS_GOLD_COLUMNS + ["event_time"]
                   + [RIGHT + c for c in EDIT_GOLD_COLUMNS + ["event_time"]]
                   + ["cosine_sim", BUCKET, "_lc", "_rc"])


def _scored_schema(lt: DataFrame, rt: DataFrame, columns: list[str]) -> T.StructType:
    fields = {f.name: f for f in lt.schema.fields + rt.schema.fields}
    out = []
    for name in columns:
        if name == "cosine_sim":
            out.append(T.StructField(name, T.DoubleType()))
        else:
            out.append(fields[name])
    return T.StructType(out)


def similar_rows(a, b, threshold: float):
    """Row numbers and cosines of the rows of matrix ``a`` and matrix ``b`` that score above ``threshold``."""
    import numpy as np

    with np.errstate(divide="ignore", invalid="ignore"):
        dots = a @ b.T
        na = np.sqrt((a * a).sum(axis=1))
        nb = np.sqrt((b * b).sum(axis=1))
        denom = na[:, None] * nb[None, :]
        cos = np.where(denom == 0, 0.0, dots / np.where(denom == 0, 1.0, denom))
    # A NaN element makes its norm NaN, so the pair has no cosine.
    cos = np.where(np.isnan(denom), np.nan, cos)
    x, y = np.nonzero(np.isfinite(cos) & (cos > threshold))
    return x, y, cos[x, y]


def score_tile(left, right, threshold: float):
    """Row positions and cosines of the pairs of one tile above ``threshold``.

    ``left`` and ``right`` are Arrow arrays of packed vectors. Pairs
    involving a NULL vector, or vectors of different lengths, have no cosine
    and never pass; a zero norm gives 0.0; non-finite results never pass.
    """
    import numpy as np

    li_all, ri_all, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    right_side = dense_vectors(right)
    for dim, (li, a) in dense_vectors(left).items():
        if dim not in right_side:
            continue
        ri, b = right_side[dim]
        x, y, cos = similar_rows(a, b, threshold)
        li_all.append(li[x])
        ri_all.append(ri[y])
        scores.append(cos)
    return np.concatenate(li_all), np.concatenate(ri_all), np.concatenate(scores)


def _score_matrix(lt: DataFrame, rt: DataFrame, threshold: float, columns: list[str],
                  score_vectors: Callable, choose: Callable | None) -> DataFrame:
    ship_code(lt.sparkSession)
    schema = _scored_schema(lt, rt, columns)
    left_out = [c for c in columns if c in lt.columns]
    right_out = [c for c in columns if c in rt.columns and c not in left_out]
    lt = lt.select(*left_out, "embedding", *[k for k in (BUCKET, "_tile", "_g", "_h") if k not in left_out])
    rt = rt.select(*right_out, RIGHT + "embedding", BUCKET, "_tile", "_g", "_h")

    def score(left, right):
        import numpy as np
        import pyarrow as pa

        left, right = left.combine_chunks(), right.combine_chunks()
        vectors = lambda table, name, rows: pa.concat_arrays(table[name].chunks or [pa.array([], pa.binary())]).take(pa.array(rows))
        hours = [table[BUCKET].cast(pa.int64()).to_numpy() for table in (left, right)]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for hour in np.intersect1d(*hours):
            lrows, rrows = (np.nonzero(side == hour)[0] for side in hours)
            li, ri, cos = score_vectors(vectors(left, "embedding", lrows), vectors(right, RIGHT + "embedding", rrows), threshold)
            found.append((lrows[li], rrows[ri], cos))
        li, ri, cos = map(np.concatenate, zip(*found))
        if choose:
            chosen = choose(left, right, li, ri, cos)
            li, ri, cos = li[chosen], ri[chosen], cos[chosen]
        # Arrow copies the texts of a pair without making Python objects of them.
        parts = left.select(left_out).take(pa.array(li)), right.select(right_out).take(pa.array(ri))
        out = {name: part[name] for part in parts for name in part.column_names} | {"cosine_sim": pa.array(cos, pa.float64())}
        return pa.table({name: out[name] for name in columns})

    keys = ["_tile", "_g", "_h"]
    # An explicit partition count keeps the Python scoring spread over the
    # cluster: adaptive coalescing would otherwise merge the small shuffled
    # sides into a few partitions and score every tile in a few tasks.
    parts = int(lt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lt = lt.repartition(parts, *keys)
    rt = rt.repartition(parts, *keys)
    return lt.groupBy(*keys).cogroup(rt.groupBy(*keys)).applyInArrow(score, schema)


def gold_project(scored: DataFrame) -> DataFrame:
    """The ten gold columns: five news fields, title/user/wiki of the edit,
    the score and the news event_time."""
    return scored.select(
        *NEWS_GOLD_COLUMNS, *[F.col(RIGHT + c).alias(c) for c in EDIT_GOLD_COLUMNS],
        "cosine_sim", "event_time")


def correlate_texts(news_texts: DataFrame, edit_texts: DataFrame, threshold: float = SIMILARITY_THRESHOLD,
                    unit: str = BUCKET_UNIT, encoder=None, method: str = "matrix", **tiles) -> DataFrame:
    """``semantic_correlate`` from projected rows with texts, embedding each
    distinct row once (see ``prepared_sides_from_text``); same result."""
    sides = prepared_sides_from_text(news_texts, edit_texts, unit, encoder)
    scored = scored_pairs(news_texts, edit_texts, threshold, unit, method, sides=sides, **tiles)
    return gold_project(expand_copies(scored)).select(*GOLD.fieldNames())


def semantic_correlate(news_silver: DataFrame, edit_silver: DataFrame,
                       threshold: float = SIMILARITY_THRESHOLD, unit: str = BUCKET_UNIT,
                       method: str = "matrix", **tiles) -> DataFrame:
    """Every same-hour (news, edit) pair with cosine strictly above ``threshold``.

    Emits all qualifying pairs (no best match, no dedup); repeated input rows
    multiply. Columns are the gold schema.
    """
    scored = scored_pairs(news_silver, edit_silver, threshold, unit, method, **tiles)
    return gold_project(expand_copies(scored)).select(*GOLD.fieldNames())
