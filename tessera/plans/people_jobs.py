"""Jobs over person data: ``people`` (records delivered in JSON form, several versions per
person) and ``person_lines`` (hand-made ``name,age`` text lines).

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view per table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import records
from tessera.plans.tables import load
from tessera.session import scratch_path, unique_name
from tessera.sources import catalog, files

log = logging.getLogger(__name__)


def people_age_plus_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's name with its age increased by one (a missing age stays missing)."""
    people = load(spark, data_dir, "people")
    return people.select("record_id", "name", (F.col("age") + 1).cast("bigint").alias("age_plus_one"))


AGE_PLUS_ONE_SQL = "SELECT record_id, name, age + 1 AS age_plus_one FROM people"


def people_older_than(spark: SparkSession, data_dir: str, age: int = 21) -> DataFrame:
    """Records of people older than ``age``; the filter reaches the Parquet scan."""
    return load(spark, data_dir, "people").where(F.col("age") > age).select("record_id", "name", "age")


OLDER_THAN_SQL = "SELECT record_id, name, age FROM people WHERE age > 21"


def people_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each person: the record with the latest ``updated_at``,
    the larger ``record_id`` when two versions share a time.

    One ``max_by`` aggregation per person, combined inside each task before the
    shuffle, so a person with many versions moves as one row per task.
    """
    people = load(spark, data_dir, "people")
    columns = [c for c in people.columns if c != "person_id"]
    latest = F.max_by(F.struct(*columns), F.struct("updated_at", "record_id"))
    return people.groupBy("person_id").agg(latest.alias("_v")).select("person_id", "_v.*").select(*people.columns)


LATEST_VERSIONS_SQL = """
SELECT * FROM people
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC, record_id DESC) = 1
"""


#: Fields whose changes the history reports, in this order.
TRACKED = ("name", "age", "favorite_color", "favorite_numbers", "profile_json")


def people_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every person: when it was valid and which fields it changed.

    Versions follow ``updated_at``, then ``record_id``. The last one has no ``valid_to``, and
    the first one changed nothing. Values are compared exactly, null being equal to null.
    """
    versions = Window.partitionBy("person_id").orderBy("updated_at", "record_id")
    before = F.lag(F.struct(*TRACKED)).over(versions)
    people = load(spark, data_dir, "people").select(
        "*", F.row_number().over(versions).alias("version"), F.lead("updated_at").over(versions).alias("valid_to"),
        before.alias("before"))
    changed = [F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in TRACKED]
    return people.select(
        "record_id", "person_id", "version", F.col("updated_at").alias("valid_from"), "valid_to",
        "name", "age", "favorite_color", F.array_compact(F.array(*changed)).alias("changed"))


CHANGE_HISTORY_SQL = """
SELECT record_id, person_id, (row_number() OVER v)::INTEGER AS version, updated_at AS valid_from,
       lead(updated_at) OVER v AS valid_to, name, age, favorite_color,
       CASE WHEN row_number() OVER v = 1 THEN []::VARCHAR[] ELSE list_filter([
           CASE WHEN name IS DISTINCT FROM lag(name) OVER v THEN 'name' END,
           CASE WHEN age IS DISTINCT FROM lag(age) OVER v THEN 'age' END,
           CASE WHEN favorite_color IS DISTINCT FROM lag(favorite_color) OVER v THEN 'favorite_color' END,
           CASE WHEN favorite_numbers IS DISTINCT FROM lag(favorite_numbers) OVER v THEN 'favorite_numbers' END,
           CASE WHEN profile_json IS DISTINCT FROM lag(profile_json) OVER v THEN 'profile_json' END
       ], lambda x: x IS NOT NULL) END AS changed
FROM people WINDOW v AS (PARTITION BY person_id ORDER BY updated_at, record_id)
"""


def people_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per age, a missing age being its own group."""
    return load(spark, data_dir, "people").groupBy("age").count()


COUNT_BY_AGE_SQL = "SELECT age, count(*)::BIGINT AS count FROM people GROUP BY age"


def people_teenagers_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 13 to 19 selected and labelled through SQL on a session view."""
    view = catalog.register_view(load(spark, data_dir, "people"), unique_name("people"))
    return spark.sql(f"""
        SELECT record_id, concat('Name: ', coalesce(name, 'null')) AS label
        FROM {view} WHERE age BETWEEN 13 AND 19
    """)


TEENAGERS_SQL = """
SELECT record_id, 'Name: ' || coalesce(name, 'null') AS label FROM people WHERE age BETWEEN 13 AND 19
"""


def people_conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """People bound by column name to the record type ``name string, age bigint``."""
    return records.conform(load(spark, data_dir, "people"), "name string, age bigint")


CONFORM_SQL = "SELECT name, age FROM people"


def people_global_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """People shared as an application-wide view and read from a second session."""
    shared = catalog.register_global_view(load(spark, data_dir, "people"), unique_name("people"))
    return spark.newSession().sql(f"SELECT record_id, name FROM {shared}")


GLOBAL_VIEW_SQL = "SELECT record_id, name FROM people"


def users_color_projection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names and favourite colours saved as Parquet, replacing earlier output, read back."""
    target = out_dir or scratch_path(spark, "users-colors")
    files.write_parquet(load(spark, data_dir, "people").select("name", "favorite_color"),
                        target, mode="overwrite")
    return files.read_parquet(spark, target)


COLOR_PROJECTION_SQL = "SELECT name, favorite_color FROM people"


def users_color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per favourite colour once case and surrounding spaces are folded away;
    a missing colour is its own group."""
    color = F.lower(F.trim(F.col("favorite_color")))
    return load(spark, data_dir, "people").groupBy(color.alias("color")).agg(F.count(F.lit(1)).alias("count"))


COLOR_COUNTS_SQL = """
SELECT lower(trim(favorite_color)) AS color, count(*)::BIGINT AS count FROM people GROUP BY 1
"""


def people_profile_parse(spark: SparkSession, data_dir: str, schema: StructType | None = None) -> DataFrame:
    """Nested JSON profiles parsed into name, city, state and zip.

    Without ``schema`` the profile schema is inferred from every non-null profile
    string, which costs one staged copy of the column; a caller that knows the schema
    passes it and skips that pass.
    """
    people = load(spark, data_dir, "people").select("record_id", "profile_json")
    if schema is None:
        schema = records.infer_json_schema(people, "profile_json")
    parsed = records.parse_json_column(people, "profile_json", schema)

    def field(path: str):
        node = F.col("parsed")
        current = schema
        for part in path.split("."):
            if current is None or part not in current.fieldNames():
                return F.lit(None).cast("string")
            node = node.getField(part)
            sub = current[part].dataType
            current = sub if hasattr(sub, "fieldNames") else None
        return node.cast("string")

    return parsed.select("record_id", field("name").alias("profile_name"),
                         field("address.city").alias("city"), field("address.state").alias("state"),
                         field("address.zip").alias("zip"))


PROFILE_PARSE_SQL = """
SELECT record_id,
       CASE WHEN json_valid(profile_json) THEN json_extract_string(profile_json, '$.name') END AS profile_name,
       CASE WHEN json_valid(profile_json) THEN json_extract_string(profile_json, '$.address.city') END AS city,
       CASE WHEN json_valid(profile_json) THEN json_extract_string(profile_json, '$.address.state') END AS state,
       CASE WHEN json_valid(profile_json) THEN json_extract_string(profile_json, '$.address.zip') END AS zip
FROM people
"""


def people_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current people by city, by state and over all: their number, median age and favourite colour.

    ``level`` tells a missing city or state from a subtotal. Ages and colours are counted by
    value inside each task, so the row over all people needs no large group.
    """
    current = records.parse_json_column(
        people_latest_versions(spark, data_dir), "profile_json", StructType.fromDDL("address struct<city: string, state: string>"))
    people = current.select("age", F.lower(F.trim("favorite_color")).alias("color"),
                            F.col("parsed.address.state").alias("state"), F.col("parsed.address.city").alias("city"))
    level = F.when(F.grouping("state") == 1, "all").when(F.grouping("city") == 1, "state").otherwise("city")
    report = people.groupingSets([["state", "city"], ["state"], []], "state", "city").agg(
        level.alias("level"), F.count("*").alias("people"), F.percentile("age", 0.5).alias("median_age"),
        F.mode("color", deterministic=True).alias("top_color"))
    return report.where("people > 0").select("level", "state", "city", "people", "median_age", "top_color")


CITY_REPORT_SQL = """
WITH latest AS (
  SELECT age, lower(trim(favorite_color)) AS color, CASE WHEN json_valid(profile_json) THEN profile_json END AS profile
  FROM people QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC, record_id DESC) = 1),
placed AS (SELECT age, color, json_extract_string(profile, '$.address.state') AS state,
                  json_extract_string(profile, '$.address.city') AS city FROM latest),
levels AS (
  SELECT 'city' AS level, * FROM placed
  UNION ALL SELECT 'state', age, color, state, NULL FROM placed
  UNION ALL SELECT 'all', age, color, NULL, NULL FROM placed),
colors AS (
  SELECT level, state, city, color FROM levels WHERE color IS NOT NULL GROUP BY level, state, city, color
  QUALIFY row_number() OVER (PARTITION BY level, state, city ORDER BY count(*) DESC, color) = 1),
figures AS (SELECT level, state, city, count(*)::BIGINT AS people, median(age)::DOUBLE AS median_age FROM levels GROUP BY ALL)
SELECT f.level, f.state, f.city, people, median_age, color AS top_color
FROM figures f LEFT JOIN colors c
ON f.level = c.level AND f.state IS NOT DISTINCT FROM c.state AND f.city IS NOT DISTINCT FROM c.city
"""


def people_text_parse(spark: SparkSession, data_dir: str, strict: bool = False,
                      quarantine_dir: str | None = None) -> DataFrame:
    """``name,age`` lines parsed into typed rows.

    Bad lines (``line_no``, ``body``) are written as Parquet to ``quarantine_dir``, which must
    be new, or to a scratch folder whose path is logged. A strict run writes no quarantine:
    any read of its result fails on the first bad line.
    """
    rows, quarantine = records.parse_name_age(load(spark, data_dir, "person_lines"), strict=strict)
    if not strict:
        target = quarantine_dir or scratch_path(spark, "quarantined-lines")
        quarantine.write.parquet(target)
        log.info("name,age parsing: unparsable lines written to %s", target)
    return rows


# DuckDB form of the name,age parse shared by the statements below.
_PARSED = r"""
WITH p AS (SELECT line_no, string_split(body, ',') AS parts FROM person_lines),
q AS (SELECT line_no, parts[1] AS name, len(parts) AS n,
             regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS age_text FROM p),
parsed AS (SELECT line_no, name, TRY_CAST(age_text AS INTEGER) AS age FROM q
           WHERE n >= 2 AND regexp_full_match(age_text, '[+-]?[0-9]+')
             AND TRY_CAST(age_text AS INTEGER) IS NOT NULL)
"""

TEXT_PARSE_SQL = _PARSED + "SELECT line_no, name, age FROM parsed"


def people_text_runtime_schema(spark: SparkSession, data_dir: str, field_names: str = "name age") -> DataFrame:
    """Lines to string columns whose names are given at run time; the number of lines set
    aside for having too few fields is logged."""
    rows, set_aside = records.parse_with_runtime_schema(load(spark, data_dir, "person_lines"), field_names)
    log.info("runtime schema %r: %d lines set aside", field_names, set_aside.count())
    return rows


RUNTIME_SCHEMA_SQL = r"""
WITH p AS (SELECT line_no, string_split(body, ',') AS parts FROM person_lines)
SELECT line_no, parts[1] AS name,
       regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS age
FROM p WHERE len(parts) >= 2
"""


def people_teenagers_from_text(spark: SparkSession, data_dir: str, strict: bool = False,
                               quarantine_dir: str | None = None) -> DataFrame:
    """Whole text job: parse lines, register a session view, select ages 13 to 19, label.

    Bad lines are handled as in :func:`people_text_parse`.
    """
    rows = people_text_parse(spark, data_dir, strict, quarantine_dir)
    view = catalog.register_view(rows, unique_name("people_text"))
    return spark.sql(f"SELECT line_no, concat('Name: ', name) AS label FROM {view} "
                     "WHERE age BETWEEN 13 AND 19")


TEENAGERS_FROM_TEXT_SQL = _PARSED + """
SELECT line_no, 'Name: ' || name AS label FROM parsed WHERE age BETWEEN 13 AND 19
"""


# Jobs of this module that take (session, data folder).
JOBS = (
    "people_age_plus_one",
    "people_older_than",
    "people_count_by_age",
    "people_teenagers_sql",
    "people_conform_schema",
    "people_global_view",
    "users_color_projection",
    "people_profile_parse",
    "people_text_parse",
    "people_text_runtime_schema",
    "people_teenagers_from_text",
    "people_latest_versions",
    "people_change_history",
    "users_color_counts",
    "people_city_report",
)
