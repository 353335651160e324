"""The short texts that represent a news event and an edit for embedding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _joined(*parts: Column) -> Column:
    # A NULL part becomes "" but its separator stays, so positions are stable.
    return F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts])


def news_text(actor: Column, code: Column, place: Column) -> Column:
    """Actor name, event code and place joined by single spaces; nothing trimmed."""
    return _joined(actor, code, place)


def edit_text(title: Column, comment: Column) -> Column:
    """Page title, one space, then the parsed comment; markup is kept."""
    return _joined(title, comment)
