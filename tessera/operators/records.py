"""Turning text into typed records: delimited lines, runtime schemas, JSON strings.

Parsing is written with built-in expressions (``split``, ``try_cast``, ``from_json``),
so it runs inside generated code on every executor. Bad input is either set aside
in a quarantine DataFrame or, in strict mode, fails the job with ``raise_error``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tessera.functions.text import control_trim

INT32_TEXT = r"^[+-]?[0-9]+$"


def _fields(body: Column, sep: str = ",") -> Column:
    return F.split(body, sep, -1)


def parse_name_age(lines: DataFrame, id_col: str = "line_no", body_col: str = "body",
                   strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse ``name,age`` lines into ``(id, name string, age int)`` and a quarantine.

    The body is split at every comma with no quoting; the name is the first field as
    is, the age the second field with characters U+0000..U+0020 trimmed, read as a
    base-10 32-bit integer with an optional sign. A line without a second field or
    with an age that does not fit is bad. In strict mode the first bad line fails
    the job instead of being set aside.
    """
    parts = _fields(F.col(body_col))
    age_text = control_trim(F.get(parts, 1))
    age = age_text.try_cast("int")
    good = (F.size(parts) >= 2) & age_text.rlike(INT32_TEXT) & age.isNotNull()
    parsed = lines.select(F.col(id_col), F.col(body_col), F.get(parts, 0).alias("name"),
                          age.alias("age"), F.coalesce(good, F.lit(False)).alias("_good"))
    if strict:
        # As a filter, the check runs whatever columns are read later, for a plain count too.
        failure = F.raise_error(F.concat(F.lit("unparsable line "), F.coalesce(F.col(id_col).cast("string"), F.lit("?")),
                                         F.lit(": "), F.coalesce(F.col(body_col), F.lit("")))).cast("boolean")
        checked = parsed.where(F.when(F.col("_good"), F.lit(True)).otherwise(failure))
        return checked.select(id_col, "name", "age"), lines.limit(0).select(id_col, body_col)
    rows = parsed.where("_good").select(id_col, "name", "age")
    quarantine = parsed.where(~F.col("_good")).select(id_col, body_col)
    return rows, quarantine


def runtime_schema(field_names: str) -> StructType:
    """A schema of nullable string columns named by a space-separated string."""
    return StructType([StructField(name, StringType(), True) for name in field_names.split(" ") if name])


def parse_with_runtime_schema(lines: DataFrame, field_names: str, id_col: str = "line_no",
                              body_col: str = "body", sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Split lines into string columns whose names are given at run time.

    The first field is kept as is and later fields are trimmed of U+0000..U+0020.
    Lines with fewer fields than names are set aside; extra fields are ignored.
    """
    schema = runtime_schema(field_names)
    parts = _fields(F.col(body_col), sep)
    values = [F.get(parts, i) if i == 0 else control_trim(F.get(parts, i))
              for i in range(len(schema.fields))]
    enough = F.size(parts) >= len(schema.fields)
    rows = (lines.where(enough)
                 .select(F.col(id_col), *[v.alias(f.name) for v, f in zip(values, schema.fields)]))
    conformed = rows.to(StructType([lines.schema[id_col], *schema.fields]))
    return conformed, lines.where(~enough).select(id_col, body_col)


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Bind columns by name to a declared record type: reorder, drop the rest, check types."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.to(schema)


def infer_json_schema(df: DataFrame, col: str) -> StructType:
    """One schema that fits the JSON objects in every string of ``col``, from one aggregation.

    Malformed and missing texts are skipped. Fields of mixed types, or only ever null, are
    strings. Without any object the schema has no fields.
    """
    found = df.agg(F.schema_of_variant_agg(F.try_parse_json(F.col(col)))).first()[0]
    # Quoted field names stay as they are; only type names change to those of a declared schema.
    declared = re.sub(r"(`(?:[^`]|``)*`)|\bOBJECT<|\b(?:VOID|VARIANT)\b(?!:)",
                      lambda m: m[1] or ("STRUCT<" if m[0] == "OBJECT<" else "STRING"), found)
    schema = DataType.fromDDL(declared)
    return schema if isinstance(schema, StructType) and declared.startswith("STRUCT<") else StructType([])


def parse_json_column(df: DataFrame, col: str, schema: StructType, out: str = "parsed") -> DataFrame:
    """Parse JSON strings into a struct column.

    Null text gives a null struct, and so does malformed text: fields read before the
    point where the text breaks off are not kept.
    """
    corrupt = "_corrupt_record"
    with_corrupt = StructType([*schema.fields, StructField(corrupt, StringType(), True)])
    raw = F.from_json(F.col(col), with_corrupt,
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt})
    return df.withColumn(out, F.when(raw.getField(corrupt).isNull(), raw.dropFields(corrupt)))
