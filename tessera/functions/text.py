"""Column expressions for text, written with built-in Spark functions.

They reproduce the string rules of JVM code that processes lines one at a time:

* ``space_split``: split at each U+0020 the way ``String.split(" ")`` does. Leading and
  inner empty strings are kept, trailing ones are dropped, an empty string gives ``[""]``
  and a string of only spaces gives ``[]``.
* ``utf16_length``: string length in UTF-16 code units (``String.length()``), where a
  character beyond U+FFFF counts twice; ``F.length`` counts code points.
* ``control_trim``: ``String.trim()``, which strips every character up to U+0020
  (tabs, line breaks and other control characters) at both ends.
* ``null_as_text``: how string concatenation prints a missing value (``null``).

All of them stay inside whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_string_array() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def space_split(line: Column) -> Column:
    """Words of ``line`` split at single spaces, keeping leading and inner empty words."""
    without_trailing = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(without_trailing == F.lit(""), empty_string_array())
        .otherwise(F.split(without_trailing, " ", -1))
    )


def utf16_length(text: Column) -> Column:
    """Number of UTF-16 code units of ``text``."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / F.lit(2)).cast("int")


def control_trim(text: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends of ``text``."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def null_as_text(value: Column) -> Column:
    """``value`` as a string, with a missing value printed as ``null``."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def key_value_label(key: Column, value: Column) -> Column:
    """``Key: <key>, Value: <value>`` with missing parts printed as ``null``."""
    return F.concat(
        F.lit("Key: "), null_as_text(key), F.lit(", Value: "), null_as_text(value)
    )


def name_label(name: Column) -> Column:
    """``Name: <name>`` with a missing name printed as ``null``."""
    return F.concat(F.lit("Name: "), null_as_text(name))

