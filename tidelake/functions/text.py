"""Fixed-width text layout for plain-text reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_right(col: Column, width: int) -> Column:
    """Left-justify to ``width`` with spaces, never cutting a longer value (unlike ``rpad``)."""
    text = F.coalesce(col.cast("string"), F.lit("None"))
    return F.concat(text, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.char_length(text))))


def fixed_width_line(fields: list[tuple[Column, int]]) -> Column:
    """Join (value, width) fields, each padded with :func:`pad_right`."""
    return F.concat(*[pad_right(c, w) for c, w in fields])


def int_list_text(arr: Column) -> Column:
    """Render an integer array as '[80, 443]', '[]' when empty and 'None' when null."""
    return F.when(arr.isNull(), F.lit("None")).otherwise(
        F.concat(F.lit("["), F.array_join(F.transform(arr, lambda x: x.cast("string")), ", "), F.lit("]"))
    )
