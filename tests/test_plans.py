"""Plan shape: filters and column pruning reach the Parquet scan, aggregation is partial
before the shuffle, small lookups are broadcast, and built-in jobs run no Python."""

import pytest

from tessera.plans import kv_jobs, ml_jobs, people_jobs, text_jobs


from tests.conftest import plan_text as plan_of


def test_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(people_jobs.people_older_than(spark, sf001))
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,21)]" in plan
    assert "ReadSchema: struct<record_id:bigint,name:string,age:bigint>" in plan


def test_word_count_reads_one_column_and_combines_before_the_shuffle(spark, sf001):
    df = text_jobs.text_word_count_by_source(spark, sf001)
    physical = plan_of(df)
    assert "ReadSchema: struct<source:string,line:string>" in physical
    assert "partial_count" in physical
    assert "python" not in physical.lower()


def test_small_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(kv_jobs.broadcast_weight_lookup(spark, sf001))


@pytest.mark.parametrize("job", [text_jobs.split_words_per_line, text_jobs.string_length,
                                 people_jobs.people_text_parse, ml_jobs.vector_sum_by_group,
                                 kv_jobs.pair_cogroup, kv_jobs.pair_subtract])
def test_built_in_jobs_run_no_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001)).lower()
    assert "python" not in plan and "arrowevalpython" not in plan


def test_top_words_sorts_only_the_top_rows(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(text_jobs.text_top_words(spark, sf001))


def test_curves_avoid_a_single_partition_window_over_all_scores(spark, sf001):
    plan = plan_of(ml_jobs.roc_curve_exact(spark, sf001))
    assert "hashpartitioning(_range" in plan


@pytest.mark.parametrize("job", [kv_jobs.pair_join_right, kv_jobs.pair_join_full])
def test_outer_pair_joins_use_skew_splittable_joins(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "FullOuter" not in plan and "RightOuter" not in plan


def test_text_counts_keep_the_splits_of_the_scan(spark, sf001):
    from tessera.plans import text_jobs
    assert "RoundRobinPartitioning" not in plan_of(text_jobs.text_word_count_by_source(spark, sf001))
