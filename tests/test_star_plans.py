"""Looking the fact's keys up sends small tables to the records, not the other way round."""

from conftest import data_dir
from starmart import jobs


def test_records_are_not_shuffled_for_their_keys(spark):
    plan = jobs.fact_sales(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3 and "hashpartitioning" not in plan
