"""Every batch query against its DuckDB statement, on two sets of tables.

``sf0.01`` is a clean sample; ``odd`` holds nulls, repeated rows and repeated
keys.  Results are compared as multisets, and in order where the query
defines one.
"""

from __future__ import annotations

import pytest

from tests.comparing import duckdb_rows, multiset_diff, spark_rows
from tests.conftest import data_dir
from tidewatch.plans import jobs
from tidewatch.streaming import jobs as stream_jobs
from tidewatch.plans.oracles import ORACLE_SQL

ORDERED = {
    "top_words",
    "top_k",
    "top_mentions",
    "top_hashtags_in_hours",
    "sort_by_count",
    "sort_by_key",
    "hashtag_timeline",
    "keyword_by_country",
    "keyword_cooccurrence",
    "hashtag_day_counts",
    "top_words_if_hashtag",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_oracle(spark, name, folder):
    directory = data_dir(folder)
    job = getattr(stream_jobs, name) if name.startswith("stream_") else getattr(jobs, name)
    got = spark_rows(job(spark, directory))
    want = duckdb_rows(directory, ORACLE_SQL[name])
    if name in ORDERED:
        assert got == want, multiset_diff(got, want)
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr), multiset_diff(got, want)
