"""Server-sent-event frames: lines split on ``\\n``, ``field: value`` pairs.

A line starting with ``:`` is a comment. The field is the text before the
first colon (the whole line when there is none); one space after the colon is
dropped from the value. Several ``data`` lines join with ``\\n``. The last
``event`` and ``id`` lines win; an empty or missing event name means
``message``. A frame without data carries no event.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field(line: Column) -> Column:
    return F.substring_index(line, ":", 1)


def _value(line: Column) -> Column:
    rest = F.substring(line, F.instr(line, ":") + 1, 1 << 30)
    return F.when(F.instr(line, ":") > 0, F.regexp_replace(rest, r"^ ", "")).otherwise(F.lit(""))


def _values(lines: Column, name: str) -> Column:
    fields = F.filter(lines, lambda l: ~l.startswith(":") & (_field(l) == F.lit(name)))
    return F.transform(fields, _value)


def frame_lines(frame: Column) -> Column:
    return F.split(frame, "\n", -1)


def frame_data(lines: Column) -> Column:
    values = _values(lines, "data")
    return F.when(F.size(values) > 0, F.array_join(values, "\n"))


def frame_event(lines: Column) -> Column:
    name = F.try_element_at(_values(lines, "event"), F.lit(-1))
    return F.when(name.isNull() | (name == ""), F.lit("message")).otherwise(name)


def frame_id(lines: Column) -> Column:
    return F.try_element_at(_values(lines, "id"), F.lit(-1))
