"""User-function jobs against DuckDB statements and their built-in twins."""

import operator

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import space_split


EDGE_LINES = ["", " ", "   ", "a", " a", "a ", "a  b", "\ta b\t ", "x y  ", "\u00e9t\u00e9 \U0001F600", "  lead"]


def java_space_split(line):
    """Plain-Python model of splitting at single spaces with trailing empties dropped."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("line", EDGE_LINES)
def test_column_split_matches_model(spark, line):
    got = spark.createDataFrame([(line,)], "line string").select(space_split(F.col("line"))).first()[0]
    assert got == java_space_split(line)
