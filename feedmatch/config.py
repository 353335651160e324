"""Defaults of the correlation workload, in one place."""

from __future__ import annotations

# Correlation: same clock hour, cosine strictly above the threshold, English wiki only.
SIMILARITY_THRESHOLD = 0.05
WIKI = "enwiki"
BUCKET_UNIT = "hour"
WATERMARK_DELAY = "4 hours"

# The live join spreads each hour over the square of this many tasks, and buffers each row this many times.
STREAM_HOUR_SPLITS = 2

# The most tasks that share a stream's state. Each keeps stores of its own, which are committed in every
# micro-batch, even an empty one. A stream goes on with the number it was first started with.
STREAM_STATE_TASKS = 24

# Default text encoder: signed feature hashing into this many dimensions.
EMBEDDING_DIM = 384

# Alert thresholds on the edit feed (all strict): valid share, P99 latency, events/s.
VALID_RATE_MIN = 0.98
P99_LATENCY_MAX_MS = 120000.0
THROUGHPUT_MIN_EPS = 500.0

# Latency histogram bucket bounds in milliseconds.
LATENCY_BOUNDS_MS = (1000, 5000, 30000, 120000, 300000, 3600000)

# Thresholds reported by the selectivity sweep.
SWEEP_THRESHOLDS = (0.0, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8)

# Skew control for the pair join: the most candidate pairs one task scores,
# and the most distinct rows of one side one task holds.
PAIRS_PER_TILE = 500_000
ROWS_PER_TILE_SIDE = 4096
# A task that only counts pairs holds none of them, so its tiles are larger.
ROWS_PER_COUNT_TILE_SIDE = 8192
# Identical rows are collapsed into one row with a copy count; a copy group
# larger than this is split so no single row expands into an unbounded output.
COPIES_PER_CHUNK = 1024
