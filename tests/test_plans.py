"""Physical plans: built-in expressions only, partial aggregation, bounded top-k."""

from __future__ import annotations

import pytest

from neighborly.operators.normalize import centered_ratings
from neighborly.plans import similarity_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, small):
    return {
        "all_pairs": _plan(similarity_jobs.similarity_cosine_job(spark, small)),
        "target": _plan(similarity_jobs.top_k_neighbors_job(spark, small)),
        "all_items": _plan(similarity_jobs.top_k_all(similarity_jobs.ratings_view(spark, small))),
    }


def test_no_python_and_no_cartesian(plans):
    for text in plans.values():
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_pair_sums_aggregate_partially(plans):
    assert "partial_sum" in plans["all_pairs"] and "partial_count" in plans["all_pairs"]


def test_pairs_are_summed_where_they_are_formed(plans):
    # The ratings are dealt to their movies; after that nothing is exchanged.
    assert "REPARTITION_BY_NUM" in plans["all_pairs"].partition("Exchange")[2].split("\n")[0]


def test_top_k_is_bounded_before_the_shuffle(plans):
    # One target plans as a global top-k; many targets as a per-target group limit.
    assert "TakeOrderedAndProject" in plans["target"] or "WindowGroupLimit" in plans["target"]
    assert "WindowGroupLimit" in plans["all_items"]


def test_current_ratings_use_hash_aggregation(spark, small):
    text = _plan(similarity_jobs.current(spark, small))
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = similarity_jobs.ratings_view(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ingested_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_ratings_are_shuffled_once_for_all_work_per_user(spark, small):
    plan = _plan(centered_ratings(similarity_jobs.current(spark, small)))
    assert plan.count("Exchange") == 2  # copies of events, then users
