"""Telling whether a text is exactly one JSON value; Spark's parsers stop after the first one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed_with_hash(text: Column) -> Column:
    """``[text,hash of text]``: JSON whose second element is the hash if the text is exactly one value."""
    return F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))
