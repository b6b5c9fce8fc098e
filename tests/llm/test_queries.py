"""Check the deduplication queries against all-pairs reference SQL on the generated corpus."""

import pytest

from closebook.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    ["exact_dedup", "substring_dedup", "minhash_near_dedup", "embedding_near_dedup"],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(result_df, data_dir, getattr(queries_sql, name.upper()))
