"""Structured Streaming: chained bronze/silver/gold tables, the watermarked
hour join and streaming feed metrics."""
