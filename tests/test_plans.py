"""Physical plans of every analysis: JVM-only expressions and no Cartesian products."""

import pytest

from tablecraft.catalog import JOBS

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_udf_or_cartesian_product(spark, root_small, name):
    plan = _plan_text(JOBS[name](spark, root_small))
    assert not [node for node in FORBIDDEN if node in plan]


def test_filters_reach_the_scan(spark, root_small):
    plan = _plan_text(JOBS["subs_annual_upgrades"](spark, root_small))
    assert "PushedFilters: [IsNotNull(plan_id), IsNotNull(start_date), EqualTo(plan_id,3)" in plan


def test_scan_reads_only_needed_columns(spark, root_small):
    plan = _plan_text(JOBS["calls_by_channel"](spark, root_small))
    assert "ReadSchema: struct<channel:string>" in plan


def test_first_rows_use_a_hash_aggregate(spark, root_small):
    plan = _plan_text(JOBS["loyalty_first_item"](spark, root_small))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def _exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


@pytest.mark.parametrize("name", ["membership_rank", "membership_rank_fixed"])
def test_membership_ranking_shuffles_only_member_sales(spark, root_small, name):
    from tablecraft.plans import loyalty
    from tablecraft.plans._io import load

    ranked, others = _plan_text(getattr(loyalty, name)(*load(spark, root_small, "diner_sales", "menu", "members"))).split("diner_sales.parquet")[:2]
    first_shuffle = ranked.rindex("Exchange hashpartitioning")
    assert "LeftSemi" in ranked[first_shuffle:]  # below the first shuffle
    assert _exchanges(others) == 0


@pytest.mark.parametrize("name", ["loyalty_pre_member_spend", "loyalty_last_before_join", "loyalty_promo_points", "loyalty_first_after_join"])
def test_sales_of_others_are_dropped_before_the_first_shuffle(spark, root_small, name):
    plan = _plan_text(JOBS[name](spark, root_small))
    assert "LeftSemi" in plan[plan.rindex("Exchange hashpartitioning"):]


@pytest.mark.parametrize("name", ["loyalty_points", "loyalty_points_all_customers"])
def test_points_shuffle_sales_once_by_customer(spark, root_small, name):
    plan = _plan_text(JOBS[name](spark, root_small))
    assert _exchanges(plan) == plan.count("Exchange hashpartitioning(customer_id") == 1


@pytest.mark.parametrize("name, final", [
    ("delivery_by_pizza", 1), ("delivery_pickup_time", 1), ("delivery_prep_time", 0), ("delivery_customer_distance", 1),
    ("delivery_customer_distance_fixed", 1), ("delivery_net_revenue", 0), ("delivery_net_revenue_fixed", 0),
])
def test_orders_are_shuffled_once_before_the_final_grouping(spark, root_small, name, final):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        plan = _plan_text(JOBS[name](spark, root_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert _exchanges(plan) == 2 + final  # both sides of the join, and the final grouping


def test_size_checked_dimensions_are_broadcast(spark, root_small):
    plan = _plan_text(JOBS["delivery_by_pizza"](spark, root_small))
    assert "BroadcastHashJoin" in plan


def test_monthly_plan_mix_reads_the_log_once_and_shuffles_no_month_per_customer(spark, root_small):
    plan = _plan_text(JOBS["subs_monthly_plan_mix"](spark, root_small))
    assert plan.count("subscriptions.parquet") == 1
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" not in plan


def test_monthly_sales_join_the_menu_without_shuffling_sales(spark, root_small):
    plan = _plan_text(JOBS["loyalty_monthly_sales"](spark, root_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _rows_shuffled(node) -> int:
    """Rows that a finished plan wrote into its shuffles."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_shuffled(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _rows_shuffled(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_rows_shuffled(node.children().apply(i)) for i in range(node.children().size()))


# Raw tables whose row count grows with the data.
GROWING = ("diner_sales", "members", "customer_orders", "runner_orders", "runners", "order_ratings",
           "subscriptions", "layoffs", "call_center")
