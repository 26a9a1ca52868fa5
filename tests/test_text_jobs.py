"""Text jobs against DuckDB statements of the same results, on sf0.01 and the odd tables."""

import pytest

from tessera.operators import text as ops
from tessera.plans import text_jobs as tj
from tests.conftest import assert_matches_sql, plan_text

CASES = [
    (tj.text_lines_row_count, tj.ROW_COUNT_SQL),
    (tj.text_file_word_count, tj.WORD_COUNT_SQL),
    (tj.text_line_frequency, tj.LINE_FREQUENCY_SQL),
    (tj.text_word_count_by_source, tj.WORD_COUNT_BY_SOURCE_SQL),
    (tj.text_top_words, tj.TOP_WORDS_SQL),
    (tj.split_words_per_line, tj.SPLIT_WORDS_SQL),
    (tj.explode_words, tj.EXPLODE_WORDS_SQL),
    (tj.string_length, tj.STRING_LENGTH_SQL),
    (tj.line_length_summary, tj.LINE_LENGTH_SUMMARY_SQL),
    (tj.line_frequency_by_word_split, tj.WORD_ARRAY_FREQUENCY_SQL),
    (tj.text_top_words_by_source, tj.TOP_WORDS_BY_SOURCE_SQL),
    (tj.text_trending_words, tj.TRENDING_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_text_job_matches_sql(spark, job, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_counts_worked_out_by_hand(spark, tmp_path):
    lines = [(1, "a", "tea  tea milk"), (2, "b", " Tea milk"), (3, "a", "tea")]
    spark.createDataFrame(lines, "line_id long, source string, line string").write.parquet(
        str(tmp_path / "text_lines.parquet"))
    by_source = {tuple(r) for r in tj.text_word_count_by_source(spark, str(tmp_path)).collect()}
    assert {r for r in by_source if r[1]} == {("a", "tea", 3), ("a", "milk", 1), ("b", "Tea", 1), ("b", "milk", 1)}
    top = [tuple(r) for r in tj.text_top_words(spark, str(tmp_path)).collect()]
    assert [r for r in top if "tea" in r][0] == max(top, key=lambda r: r[-1])


def test_trending_words_across_a_gap(spark, tmp_path):
    # Made-up lines: two hours in a row, then a gap of one hour; line 2 comes twice.
    lines = [(1, 0, "a a b"), (2, 3600, "a  b b b"), (2, 3600, "a  b b b"), (3, 3 * 3600, "b \tb"), (4, 3 * 3600 + 1, "  "), (5, 9 * 3600, "")]
    spark.createDataFrame(lines, "line_id long, sent long, line string").selectExpr(
        "line_id", "timestamp_seconds(sent) AS sent_at", "line").write.parquet(str(tmp_path / "text_lines.parquet"))
    found = [(r.hour_start.timestamp() / 3600, *tuple(r)[1:-1], round(r.rise, 6)) for r in tj.text_trending_words(spark, str(tmp_path)).collect()]
    assert sorted(found) == [
        (0, 1, "a", 2, 0, 0.666667), (0, 2, "b", 1, 0, 0.333333), (1, 1, "b", 3, 1, 0.416667), (1, 2, "a", 1, 2, -0.416667),
        (3, 1, "\tb", 1, 0, 0.5), (3, 2, "b", 1, 0, 0.5)]


def test_word_arrays_are_counted_as_text_and_split_afterwards(spark):
    lines = ["a b", "a b  ", " a b", "a  b", "a b\t", "", "", " ", "   ", None, None]
    counts = ops.word_array_frequency(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert "split(" not in plan_text(counts).split("Exchange", 1)[1]
    found = {None if words is None else tuple(words): count for words, count in counts.collect()}
    assert found == {("a", "b"): 2, ("", "a", "b"): 1, ("a", "", "b"): 1, ("a", "b\t"): 1, ("",): 2, (): 2, None: 2}
