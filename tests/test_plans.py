"""Physical plans of the analyses: one scan, pruned columns, pushed filters, no Python.

Plans are read with ``explain("formatted")`` on the smallest tables; nothing
is executed.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from tidewatch.plans import jobs, trends

ONE_SCAN = [
    "word_counts",
    "hashtag_counts",
    "top_words",
    "top_event_span",
    "top_hashtags_in_hours",
    "top_event_span_in_hours",
    "hashtag_span",
    "top_mentions",
    "top_k_per_batch",
    "top_words_per_hour",
    "top_hashtags_per_country",
    "top_words_per_batch",
    "top_event_span_per_batch",
    "hashtag_cooccurrence_pairs",
    "watch_terms_by_country",
    "keyword_hourly_profile",
    "post_volume_by_hour",
    "post_volume_by_minute",
    "approx_top_hashtags",
    "approx_distinct_hashtags_per_batch",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _posts_scans(plan: str) -> list[str]:
    """The detail blocks of scans of the posts table."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    return [b for b in blocks if re.match(r"\(\d+\) Scan parquet", b) and "tweets.parquet" in b]


@pytest.mark.parametrize("name", ONE_SCAN)
def test_reads_posts_once_without_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert len(_posts_scans(plan)) == 1, plan
    assert not re.search(r"EvalPython|ArrowEvalPython|PythonUDF|BatchEvalPython", plan)


def test_top_words_prunes_columns_and_plans_a_bounded_sort(spark):
    plan = _plan(jobs.top_words(spark, data_dir("sf0.001")))
    scan = _posts_scans(plan)[0]
    assert "ReadSchema: struct<created_at:string,text:string>" in scan
    assert "IsNotNull(text)" in scan
    assert "TakeOrderedAndProject" in plan


def test_country_is_read_as_a_nested_column(spark):
    plan = _plan(jobs.country_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<place:struct<country:string>>" in _posts_scans(plan)[0]
    assert plan.index("HashAggregate") < plan.index("Exchange")  # final aggregate above a partial one
    assert len(re.findall(r"HashAggregate \(\d+\)", plan)) == 2


def test_per_group_top_k_limits_before_the_shuffle(spark):
    plan = _plan(jobs.top_k_per_batch(spark, data_dir("sf0.001")))
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    # a partial limit sits below (after, in the printed tree) the exchange by batch
    assert len(limits) == 2 and any(limits[0] < e < limits[1] for e in exchanges)


def test_top_keys_are_broadcast_to_a_semi_join(spark):
    plan = _plan(jobs.restrict_to_top_keys(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_watch_lists_read_posts_once(spark):
    plan = _plan(jobs.watch_terms_by_country(spark, data_dir("sf0.001")))
    scans = _posts_scans(plan)
    assert len(scans) == 1, plan
    assert "ReadSchema: struct<text:string,place:struct<country:string>>" in scans[0]
    assert not re.search(r"EvalPython|ArrowEvalPython|PythonUDF|BatchEvalPython", plan)


def test_user_top_hashtags_reads_narrow_columns_and_limits_per_user(spark):
    plan = _plan(jobs.user_top_hashtags(spark, data_dir("sf0.001")))
    schemas = sorted(re.search(r"ReadSchema: (.*)", b).group(1) for b in _posts_scans(plan))
    # the post totals read only the user id
    assert schemas == ["struct<text:string,user_id:bigint>", "struct<user_id:bigint>"]
    assert len(re.findall(r"WindowGroupLimit \(\d+\)", plan.split("\n\n")[0])) == 2


def test_sentiment_mix_scores_tagged_posts_in_the_jvm(spark):
    plan = _plan(jobs.sentiment_by_hashtag(spark, data_dir("sf0.001")))
    scans = _posts_scans(plan)
    # once to rank the hashtags, once to score the posts that carry a top one
    assert len(scans) == 2
    assert all("StringContains(text,#)" in scan for scan in scans)
    assert not re.search(r"EvalPython|ArrowEvalPython|PythonUDF|BatchEvalPython", plan)


def test_hour_anomalies_read_their_checkpointed_cells(spark):
    plan = _plan(jobs.hashtag_hour_anomalies(spark, data_dir("sf0.001")))
    assert _posts_scans(plan) == []
    assert not re.search(r"EvalPython|ArrowEvalPython|PythonUDF|BatchEvalPython", plan)


def test_daily_profiles_build_histograms_after_ranking(spark):
    posts = jobs._posts(spark, data_dir("sf0.001"))
    plan = _plan(trends.daily_hashtag_profiles(posts, ["the"]))
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"WindowGroupLimit \(\d+\)", tree)) == 2
    counted, *_ = [b for b in re.split(r"\n(?=\(\d+\) )", plan) if "HashAggregate" in b.split("\n")[0]]
    assert "partial_count(1)" in counted and "CASE WHEN" not in counted.split("Functions")[-1]
