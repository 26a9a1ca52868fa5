"""Files, tables and views: round trips, save modes, managed tables, partitions."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import io_jobs, ml_jobs
from tessera.session import unique_name
from tessera.sources import archive, catalog, files
from tests.conftest import assert_matches_sql, plan_text, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_roundtrip_matches_sql(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    back = io_jobs.csv_roundtrip(spark, data_dir, out_dir=str(tmp_path / "csv"))
    assert [f.dataType.simpleString() for f in back.schema] == \
        [f.dataType.simpleString() for f in spark.read.parquet(f"{data_dir}/passengers.parquet").schema]
    assert len(back.columns) == 16
    assert_matches_sql(back, io_jobs.CSV_ROUNDTRIP_SQL, data_dir, digits=6)


def test_csv_rewrite_replaces(spark, sf001, tmp_path):
    target = str(tmp_path / "csv")
    io_jobs.csv_roundtrip(spark, sf001, out_dir=target)
    assert io_jobs.csv_roundtrip(spark, sf001, out_dir=target).count() == \
        spark.read.parquet(f"{sf001}/passengers.parquet").count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_archive_matches_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(io_jobs.feed_archive_merge(spark, data_dir), io_jobs.FEED_ARCHIVE_SQL, data_dir)


def test_archive_keeps_files_and_takes_deliveries_in_any_order(spark, tmp_path):
    # Made-up deliveries: the second repeats a line of the first and brings a late one for its hour.
    def delivery(*lines):
        return spark.createDataFrame(lines, "line_id long, sent long, line string").selectExpr(
            "line_id", "timestamp_seconds(sent) AS sent_at", "line")

    first, second, third = (delivery((1, 10, "a"), (1, 10, "a"), (2, 3700, "\t ")), delivery((1, 10, "a"), (3, 20, ""), (4, 7300, "d")),
                            delivery((5, 3800, "e")))

    def files_in(path, hour):
        return {p.name: p.stat().st_mtime_ns for p in (path / f"utc_hour={hour}").glob("*.parquet")}

    def rows_in(path):
        return sorted((r.line_id, r.line, r.sent_hour.timestamp()) for r in archive.read_archive(spark, str(path), first.schema).collect())

    one, other = tmp_path / "one", tmp_path / "other"
    archive.merge_delivery(first, str(one))
    before = files_in(one, 0), files_in(one, 1)
    archive.merge_delivery(second, str(one))
    assert files_in(one, 1) == before[1] and before[0].items() < files_in(one, 0).items()
    archive.merge_delivery(third, str(one))
    whole = [files_in(one, hour) for hour in range(3)]
    for again in (third, first, second):
        archive.merge_delivery(again, str(one))
    assert [files_in(one, hour) for hour in range(3)] == whole
    for late in (third, second, first):
        archive.merge_delivery(late, str(other))
    assert rows_in(one) == rows_in(other) == [(1, "a", 0.0), (2, "\t ", 3600.0), (3, "", 0.0), (4, "d", 7200.0), (5, "e", 3600.0)]


def test_each_merge_reads_its_own_delivery_only(spark, tmp_path, monkeypatch):
    # Made-up lines in three deliveries: a copy in one and in the next, a late line, a null text and a null time of sending.
    lines = spark.createDataFrame(
        [(1, 10, 20, "a"), (1, 10, 20, "a"), (2, 3700, 3800, None), (1, 10, 3900, "a"), (3, 30, 7300, ""), (4, None, 7400, "d")],
        "line_id long, sent long, arrived long, line string").selectExpr(
        "line_id", "timestamp_seconds(sent) AS sent_at", "timestamp_seconds(arrived) AS arrived_at", "line")
    merge, merged = archive.merge_delivery, []

    def watched(delivery, *args, **kwargs):
        merged.append((sorted(r.line_id for r in delivery.collect()), plan_text(delivery)))
        merge(delivery, *args, **kwargs)

    monkeypatch.setattr(archive, "merge_delivery", watched)
    for _ in range(2):
        archive.merge_deliveries(lines, str(tmp_path / "archive"))
    assert [ids for ids, _ in merged] == [[1, 1], [1, 2], [3, 4]] * 2
    assert all(f"PartitionFilters: [({archive.ARRIVAL_COLUMN}" in plan for _, plan in merged)
    stored = archive.read_archive(spark, str(tmp_path / "archive"), lines.schema).where("sent_at IS NOT NULL")
    assert sorted((r.line_id, r.line, r.arrived_at.timestamp(), r.sent_hour.timestamp()) for r in stored.collect()) == [
        (1, "a", 20.0, 0.0), (2, None, 3800.0, 3600.0), (3, "", 7300.0, 0.0)]


def test_managed_table_create_if_absent_and_append(spark, tmp_path):
    # A made-up delimited file: key and value separated by U+0001, empty fields missing.
    lines = ["1\x01val_1", "2\x01", "\x01", "\x01val_x", "3\x01a \"quoted\" value "]
    path = tmp_path / "kv.txt"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    table = unique_name("kv_src")
    first = io_jobs.load_into_managed_table(spark, table, str(path)).first().row_count
    assert first == len(lines)
    catalog.create_table_if_absent(spark, table, "key BIGINT, value STRING")
    assert catalog.table_row_count(spark, table).first().row_count == len(lines)
    assert io_jobs.load_into_managed_table(spark, table, str(path)).first().row_count == 2 * len(lines)
    rows = {tuple(r) for r in spark.table(table).collect()}
    assert (None, None) in rows and (3, 'a "quoted" value ') in rows and (2, None) in rows


def test_partitions_are_written_alone_and_pruned(spark, sf001, tmp_path):
    lookup = spark.read.parquet(f"{sf001}/kv_lookup.parquet")
    root = str(tmp_path / "parts")
    squares = lookup.select("key", (F.col("weight") ** 2).alias("square"))
    cubes = lookup.select("key", (F.col("weight") ** 3).alias("cube"))
    io_jobs.write_two_partitions(squares, cubes, root)
    merged = files.read_partitioned(spark, root)
    assert set(merged.columns) == {"key", "square", "cube", "part"}
    before = rows_of(merged.where("part = 2"))
    files.write_partition(squares.limit(3), root, "part", 1)
    after = files.read_partitioned(spark, root)
    assert after.where("part = 1").count() == 3
    assert rows_of(after.where("part = 2")) == before
    plan = plan_text(after.where("part = 1"))
    assert "PartitionFilters: [isnotnull(part" in plan and "(part#" in plan


def test_save_modes(spark, sf001, tmp_path):
    lookup = spark.read.parquet(f"{sf001}/kv_lookup.parquet")
    a, b = lookup.where("weight < 1"), lookup.where("weight >= 1")
    result, steps = io_jobs.save_mode_walkthrough(spark, a, b, str(tmp_path / "t"))
    outcome = dict(steps)
    assert outcome["error mode, existing target"].startswith("failed")
    assert outcome["ignore mode, existing target"] == f"kept {a.count()} rows"
    assert rows_of(result) == rows_of(b)


def test_json_to_parquet_leaves_an_existing_target(spark, odd, tmp_path):
    people = spark.read.parquet(f"{odd}/people.parquet")
    json_dir, target = str(tmp_path / "json"), str(tmp_path / "parquet")
    files.write_json_lines(people, json_dir)
    first = io_jobs.json_lines_to_parquet(spark, json_dir, target)
    assert first.schema.simpleString().startswith("struct<age:bigint,favorite_color:string,favorite_numbers:array<bigint>")
    files.write_json_lines(people.limit(5), str(tmp_path / "json2"))
    again = io_jobs.json_lines_to_parquet(spark, str(tmp_path / "json2"), target)
    assert again.count() == people.count()


def test_libsvm_file_reader_agrees_with_line_parser(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/svm_points.parquet").orderBy("point_id")
    files.write_text_lines(lines.coalesce(1), str(tmp_path / "svm"))
    read = files.read_libsvm(spark, str(tmp_path / "svm"), num_features=ml_jobs.SVM_FEATURES).collect()
    parsed = ml_jobs.libsvm_read(spark, sf001).orderBy("point_id").collect()
    assert len(read) == len(parsed)
    for a, b in zip(read, parsed):
        assert a.label == b.label and a.features.size == b.size
        dense = [0.0] * b.size
        for i, v in zip(b.indices, b.values):
            dense[i] = v
        # The file reader drops entries written as zero; the vectors are still equal.
        assert list(a.features.toArray()) == pytest.approx(dense)


def test_text_file_line_stats_reads_a_text_source(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/text_lines.parquet")
    files.write_text_lines(lines, str(tmp_path / "lines"))
    stats = io_jobs.text_file_line_stats(spark, str(tmp_path / "lines")).first()
    assert stats.line_count == lines.count()
    assert stats.total_length == lines.agg(F.sum(F.length("line"))).first()[0]
    plan = plan_text(io_jobs.text_file_line_stats(spark, str(tmp_path / "lines")))
    assert plan.count("FileScan text") == 1


def test_word_count_rerun_replaces_its_folder(spark, odd, tmp_path):
    from tessera.plans import text_jobs
    target = str(tmp_path / "counts")
    first = rows_of(text_jobs.text_file_word_count(spark, odd, out_dir=target))
    assert rows_of(text_jobs.text_file_word_count(spark, odd, out_dir=target)) == first


def test_color_projection_replaces_what_the_target_held(spark, odd, tmp_path):
    from tessera.plans import people_jobs
    target = str(tmp_path / "colors")
    spark.range(3).write.parquet(target)
    got = people_jobs.users_color_projection(spark, odd, out_dir=target)
    assert got.columns == ["name", "favorite_color"]
    assert got.count() == spark.read.parquet(f"{odd}/people.parquet").count()
