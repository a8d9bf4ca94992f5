"""Parsing and decoding of raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(text: Column) -> Column:
    """Parse a signed 64-bit integer, allowing surrounding spaces. Return null for any other text."""
    return F.regexp_extract(text, r"\A *([+-]?[0-9]+) *\z", 1).try_cast("bigint")


def latin1_to_cp1252(text: Column) -> Column:
    """Reinterpret ISO-8859-1-decoded text as Windows-1252.

    Spark's readers do not support Windows-1252. The encodings differ only in bytes 0x80 to 0x9F.
    """
    differing_bytes = bytes(range(0x80, 0xA0))
    return F.translate(
        text,
        differing_bytes.decode("latin-1"),
        differing_bytes.decode("cp1252", "replace"),
    )
