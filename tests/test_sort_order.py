"""Results that are read from top to bottom come in the order their readers expect."""

import re

import pytest

from tablecraft.catalog import JOBS

RISING = {
    "calls_by_region": "count", "calls_by_response_time": "response_time", "calls_daily_csat": "call_timestamp",
    "calls_daily_volume": "call_timestamp", "delivery_hourly_volume": "order_hour", "delivery_prep_time": "pizza_num",
    "delivery_runner_signups": "week_start", "delivery_runner_signups_fixed": "week_start",
    "delivery_weekday_volume": "day_number", "layoffs_by_month": "month", "layoffs_rolling_total": "month",
    "subs_trials_by_month": "months", "subs_trials_by_month_fixed": "month_start",
}
FALLING = {
    "calls_by_reason": "reason_count", "calls_center_performance": "call_count", "delivery_both_changes": "pizza_2change",
    "delivery_order_sizes": "pizza_count", "delivery_top_exclusions_fixed": "count", "delivery_top_extras_all": "count",
    "ingredient_usage": "quantity", "layoffs_by_company": "total_laid_off", "layoffs_by_country": "total_laid_off",
    "layoffs_by_industry": "total_laid_off", "layoffs_by_stage": "total_laid_off", "layoffs_by_year": "year",
    "loyalty_item_popularity": "purchase_count",
}


@pytest.mark.parametrize("name", [*RISING, *FALLING])
def test_rows_are_sorted(spark, root_odd, name):
    column = (RISING | FALLING)[name]
    found = [r[column] for r in JOBS[name](spark, root_odd).collect() if r[column] is not None]
    assert len(set(found)) > 1
    assert found == sorted(found, reverse=name in FALLING)


@pytest.mark.parametrize("name", ["subs_time_to_annual_buckets", "subs_time_to_annual_buckets_fixed"])
def test_buckets_start_with_the_shortest_time(spark, root_odd, name):
    starts = [int(re.search(r"\d+", r[0])[0]) for r in JOBS[name](spark, root_odd).collect()]
    assert len(starts) > 1 and starts == sorted(starts)
