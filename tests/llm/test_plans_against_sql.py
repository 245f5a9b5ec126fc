"""Compare training-data plans against DuckDB on a stored corpus, using production settings."""

from feedmill.llm import plans, plans_sql
from tests.support import assert_same_result, run_sql


def test_near_duplicate_groups_match_all_pairs_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_sql(data_dir, plans_sql.NEAR_DUPLICATE_GROUPS)
    assert len(expected["component_id"].unique()) < len(expected)
    assert_same_result(plans.near_duplicates(spark, data_dir).toArrow(), expected)
