"""Text column normalization shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockcast.functions.names import quoted_col


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))
