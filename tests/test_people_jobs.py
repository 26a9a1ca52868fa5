"""People jobs against DuckDB statements, plus parsing edge cases."""

import pytest

from tessera.operators import records
from tessera.plans import people_jobs as pj
from tests.conftest import assert_matches_sql

CASES = [
    (pj.people_age_plus_one, pj.AGE_PLUS_ONE_SQL),
    (pj.people_older_than, pj.OLDER_THAN_SQL),
    (pj.people_count_by_age, pj.COUNT_BY_AGE_SQL),
    (pj.people_teenagers_sql, pj.TEENAGERS_SQL),
    (pj.people_conform_schema, pj.CONFORM_SQL),
    (pj.people_global_view, pj.GLOBAL_VIEW_SQL),
    (pj.users_color_projection, pj.COLOR_PROJECTION_SQL),
    (pj.people_profile_parse, pj.PROFILE_PARSE_SQL),
    (pj.people_text_parse, pj.TEXT_PARSE_SQL),
    (pj.people_text_runtime_schema, pj.RUNTIME_SCHEMA_SQL),
    (pj.people_teenagers_from_text, pj.TEENAGERS_FROM_TEXT_SQL),
    (pj.people_latest_versions, pj.LATEST_VERSIONS_SQL),
    (pj.people_change_history, pj.CHANGE_HISTORY_SQL),
    (pj.users_color_counts, pj.COLOR_COUNTS_SQL),
    (pj.people_city_report, pj.CITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_people_job_matches_sql(spark, job, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_city_report_tells_missing_places_from_subtotals(spark, tmp_path):
    # Made-up people: two in one city, one without a state, one without an address, one broken profile.
    profiles = ['{"address": {"city": "Oro", "state": "N"}}', '{"address": {"city": "Oro", "state": "N"}, "name": "x"}',
                '{"address": {"city": "Oro"}}', '{"name": "y"}', '{"address": {"city": "Oro", "state": "N"}, "na']
    rows = [(i, i, 20 + i if i else None, color, profile) for i, (color, profile) in enumerate(zip([" Red", "blue", "RED ", None, "blue "], profiles))]
    rows.append((9, 1, 99, "green", profiles[3]))  # An older version of person 1.
    df = spark.createDataFrame(rows, "record_id long, person_id long, age long, favorite_color string, profile_json string")
    df.selectExpr("*", "timestamp_seconds(if(record_id = 9, 0, 1)) AS updated_at").write.parquet(str(tmp_path / "people.parquet"))
    assert {tuple(r) for r in pj.people_city_report(spark, str(tmp_path)).collect()} == {
        ("city", "N", "Oro", 2, 21.0, "blue"), ("city", None, "Oro", 1, 22.0, "red"), ("city", None, None, 2, 23.5, "blue"),
        ("state", "N", None, 2, 21.0, "blue"), ("state", None, None, 3, 23.0, "blue"), ("all", None, None, 5, 22.5, "blue")}


def _lines(spark):
    bodies = ["Mirela,30", "Oskar, 19", "Tab,\t17 ", "NoComma", "", "Dec,1.5", "Big,99999999999",
              "Three,4,blue", '"Q, x",56', "Empty,", ",12", "Sign,+7", "Neg,-3", "Words,unknown"]
    return spark.createDataFrame(list(enumerate(bodies)), "line_no bigint, body string")


def test_name_age_parse_quarantines_bad_lines(spark):
    rows, bad = records.parse_name_age(_lines(spark))
    got = {r.line_no: (r.name, r.age) for r in rows.collect()}
    assert got[1] == ("Oskar", 19)
    assert got[0] == ("Mirela", 30) and got[2] == ("Tab", 17) and got[7] == ("Three", 4)
    assert got[10] == ("", 12) and got[11] == ("Sign", 7) and got[12] == ("Neg", -3)
    assert {r.line_no for r in bad.collect()} == {3, 4, 5, 6, 8, 9, 13}


def test_strict_parse_fails_on_a_bad_line(spark):
    rows, _ = records.parse_name_age(_lines(spark), strict=True)
    for read in (rows.collect, rows.count, rows.select("name").collect):
        with pytest.raises(Exception, match="unparsable line"):
            read()


@pytest.mark.parametrize("job", [pj.people_text_parse, pj.people_teenagers_from_text])
def test_bad_lines_are_kept_in_the_quarantine_folder(spark, job, tmp_path):
    lines = _lines(spark)
    lines.write.parquet(str(tmp_path / "person_lines.parquet"))
    job(spark, str(tmp_path), quarantine_dir=str(tmp_path / "bad"))
    kept = {tuple(r) for r in spark.read.parquet(str(tmp_path / "bad")).select("line_no", "body").collect()}
    assert kept == {tuple(r) for r in lines.where("line_no in (3, 4, 5, 6, 8, 9, 13)").collect()}
    with pytest.raises(Exception, match="unparsable line"):
        job(spark, str(tmp_path), strict=True).count()


def test_json_schema_covers_all_objects(spark):
    rows = [('{"a": 1, "in": {"x": null}}',), ('{"a": "s", "VOID": [1.5]}',), ('{"b c": true}',), ('{"a"',), (None,)]
    df = spark.createDataFrame(rows, "j string")
    schema = records.infer_json_schema(df, "j")
    assert {f.name: f.dataType.simpleString() for f in schema} == {
        "a": "string", "in": "struct<x:string>", "VOID": "array<decimal(2,1)>", "b c": "boolean"}
    assert records.infer_json_schema(df.where("j is null"), "j").fields == []


def test_runtime_schema_sets_aside_short_lines(spark):
    rows, aside = records.parse_with_runtime_schema(_lines(spark), "name age")
    assert rows.columns == ["line_no", "name", "age"]
    got = {r.line_no: (r.name, r.age) for r in rows.collect()}
    assert got[2] == ("Tab", "17") and got[9] == ("Empty", "")
    assert {r.line_no for r in aside.collect()} == {3, 4}


def test_global_view_name_cannot_be_taken_twice(spark, odd):
    from tessera.plans.tables import load
    from tessera.session import unique_name
    from tessera.sources import catalog
    name = unique_name("people")
    df = load(spark, odd, "people")
    catalog.register_global_view(df, name)
    with pytest.raises(Exception):
        catalog.register_global_view(df, name)
    assert spark.newSession().sql(f"SELECT count(*) FROM global_temp.{name}").first()[0] == df.count()


def test_profile_parse_with_a_declared_schema(spark, odd):
    from pyspark.sql.types import StructType
    declared = StructType.fromDDL("address struct<city: string, state: string, zip: string>, name string")
    inferred = pj.people_profile_parse(spark, odd)
    given = pj.people_profile_parse(spark, odd, schema=declared)
    assert sorted(map(tuple, given.collect()), key=repr) == sorted(map(tuple, inferred.collect()), key=repr)
