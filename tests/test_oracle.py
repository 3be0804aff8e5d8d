"""Every query with reference SQL returns what the SQL returns.

Runs on the smallest scale and on the copy of the tables seeded with
nulls, repeated rows and repeated keys.
"""

import os

import pytest

from oracle import compare
from shelfcast.plans import queries
from shelfcast.plans.duckdb_sql import BY_QUERY

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql(spark, data_root, scale, name):
    source = os.path.join(data_root, scale)
    if not os.path.isdir(source):
        source = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(source):
        pytest.skip(f"no {scale} tables")
    problems = compare(getattr(queries, name)(spark, source), source, BY_QUERY[name])
    assert not problems, "\n".join(problems)
