"""Writing every report of every domain in one run.

Each raw table is cleaned once and stored; every report is then computed from
the stored tables and written to ``<out>/<report name>``. Reading the stored
cleaned tables cuts the lineage, so a lost executor recomputes at most one
report's stages, and the cleaning (with its deduplication shuffle for the
layoffs) is not repeated for each report.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans import calls, customers, delivery, dispatch, layoffs, loyalty, pizzas, subscriptions
from tablecraft.sources import read_table, write_table


class _Inputs:
    """The tables that reports read. Cleaned ones are stored under ``<out>/_clean`` when a report first asks for them."""

    def __init__(self, spark: SparkSession, root: str, out: str):
        self._spark, self._root, self._out = spark, root, out

    def raw(self, name: str) -> DataFrame:
        return read_table(self._spark, self._root, name)

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return write_table(df, name, os.path.join(self._out, "_clean", name))

    @cached_property
    def orders(self) -> DataFrame:
        return self._store("customer_orders", delivery.clean_customer_orders(self.raw("customer_orders")))

    @cached_property
    def orders_fixed(self) -> DataFrame:
        return self._store("customer_orders_blank_as_none", delivery.clean_customer_orders(self.raw("customer_orders"), True))

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._store("runner_orders", delivery.clean_runner_orders(self.raw("runner_orders")))

    @cached_property
    def deliveries_fixed(self) -> DataFrame:
        return self._store("runner_orders_all_durations", delivery.clean_runner_orders(self.raw("runner_orders"), "leading_number"))

    @cached_property
    def ratings(self) -> DataFrame:
        accepted, rejected = delivery.validate_ratings(self.raw("order_ratings"))
        self._store("order_ratings_rejected", rejected)
        return self._store("order_ratings", accepted)

    @cached_property
    def layoffs(self) -> DataFrame:
        return self._store("layoffs", layoffs.clean_layoffs(self._store("layoffs_staging", self.raw("layoffs"))))

    @cached_property
    def calls(self) -> DataFrame:
        return self._store("calls", calls.clean_calls(self.raw("call_center")))


def _reports(t: _Inputs | None) -> dict[str, Callable[[], DataFrame]]:
    return {
        "loyalty_total_spend": lambda: loyalty.total_spend(t.raw("diner_sales"), t.raw("menu")),
        "loyalty_visit_count": lambda: loyalty.visit_count(t.raw("diner_sales")),
        "loyalty_visit_days": lambda: loyalty.visit_days(t.raw("diner_sales")),
        "loyalty_first_item": lambda: loyalty.first_item(t.raw("diner_sales"), t.raw("menu")),
        "loyalty_item_popularity": lambda: loyalty.item_popularity(t.raw("diner_sales"), t.raw("menu")),
        "loyalty_favourite_item": lambda: loyalty.favourite_item(t.raw("diner_sales"), t.raw("menu")),
        "loyalty_first_after_join": lambda: loyalty.first_after_join(t.raw("diner_sales"), t.raw("menu"), t.raw("members")),
        "loyalty_last_before_join": lambda: loyalty.last_before_join(t.raw("diner_sales"), t.raw("menu"), t.raw("members")),
        "loyalty_pre_member_spend": lambda: loyalty.pre_member_spend(t.raw("diner_sales"), t.raw("menu"), t.raw("members")),
        "loyalty_points": lambda: loyalty.points(t.raw("diner_sales"), t.raw("menu"), t.raw("members")),
        "loyalty_points_all_customers": lambda: loyalty.points_all_customers(t.raw("diner_sales"), t.raw("menu")),
        "loyalty_promo_points": lambda: loyalty.promo_points(t.raw("diner_sales"), t.raw("menu"), t.raw("members")),
        "loyalty_membership": lambda: loyalty.membership(t.raw("diner_sales"), t.raw("menu"), t.raw("members")),
        "loyalty_membership_rank": lambda: loyalty.membership_rank(t.raw("diner_sales"), t.raw("menu"), t.raw("members")),
        "loyalty_membership_rank_fixed": lambda: loyalty.membership_rank_fixed(t.raw("diner_sales"), t.raw("menu"), t.raw("members")),
        "loyalty_monthly_sales": lambda: loyalty.monthly_sales(t.raw("diner_sales"), t.raw("menu")),
        "delivery_pizza_count": lambda: delivery.pizza_count(t.raw("customer_orders")),
        "delivery_unique_orders": lambda: delivery.unique_orders(t.raw("customer_orders")),
        "delivery_unique_orders_fixed": lambda: delivery.unique_orders_fixed(t.raw("customer_orders")),
        "delivery_orders_by_runner": lambda: delivery.orders_by_runner(t.deliveries),
        "delivery_by_pizza": lambda: delivery.by_pizza(t.orders, t.deliveries, t.raw("pizza_menu")),
        "delivery_customer_mix": lambda: delivery.customer_mix(t.orders, t.raw("pizza_menu")),
        "delivery_order_sizes": lambda: delivery.order_sizes(t.orders, t.deliveries),
        "delivery_changes": lambda: delivery.changes(t.orders, t.deliveries),
        "delivery_both_changes": lambda: delivery.both_changes(t.orders, t.deliveries),
        "delivery_hourly_volume": lambda: delivery.hourly_volume(t.raw("customer_orders")),
        "delivery_weekday_volume": lambda: delivery.weekday_volume(t.raw("customer_orders")),
        "delivery_runner_signups": lambda: delivery.runner_signups(t.raw("runners")),
        "delivery_runner_signups_fixed": lambda: delivery.runner_signups_fixed(t.raw("runners")),
        "delivery_pickup_time": lambda: delivery.pickup_time(t.orders, t.deliveries),
        "delivery_pickup_time_fixed": lambda: delivery.pickup_time_fixed(t.orders_fixed, t.deliveries_fixed),
        "delivery_prep_time": lambda: delivery.prep_time(t.orders, t.deliveries),
        "delivery_customer_distance": lambda: delivery.customer_distance(t.orders, t.deliveries),
        "delivery_customer_distance_fixed": lambda: delivery.customer_distance_fixed(t.orders_fixed, t.deliveries_fixed),
        "delivery_duration_range": lambda: delivery.duration_range(t.deliveries),
        "delivery_speed": lambda: delivery.speed(t.deliveries),
        "delivery_success_rate": lambda: delivery.success_rate(t.deliveries),
        "delivery_top_extras_all": lambda: delivery.top_extras(t.orders_fixed, max_items=None),
        "delivery_top_exclusions_fixed": lambda: delivery.top_exclusions(t.orders_fixed, max_items=None),
        "delivery_revenue": lambda: delivery.revenue(t.raw("customer_orders")),
        "delivery_revenue_extras": lambda: delivery.revenue_extras(t.orders),
        "delivery_revenue_fixed": lambda: delivery.revenue_fixed(t.orders_fixed, t.deliveries_fixed),
        "delivery_revenue_extras_fixed": lambda: delivery.revenue_extras_fixed(t.orders_fixed, t.deliveries_fixed),
        "delivery_report": lambda: delivery.report(t.orders, t.deliveries, t.ratings),
        "delivery_report_fixed": lambda: delivery.report_fixed(t.orders_fixed, t.deliveries_fixed, t.ratings),
        "delivery_net_revenue": lambda: delivery.net_revenue(t.orders, t.deliveries),
        "delivery_net_revenue_fixed": lambda: delivery.net_revenue_fixed(t.orders_fixed, t.deliveries_fixed),
        "delivery_runner_ratings": lambda: delivery.runner_ratings(t.deliveries_fixed, t.ratings),
        "add_pizza_product": lambda: pizzas.add_pizza(t.raw("pizza_menu"), t.raw("pizza_toppings")),
        "pizza_ingredient_names": lambda: pizzas.ingredient_names(t.raw("pizza_menu"), t.raw("pizza_toppings")),
        "order_line_labels": lambda: pizzas.line_labels(t.orders_fixed, t.raw("pizza_menu"), t.raw("pizza_toppings")),
        "order_ingredient_lists": lambda: pizzas.ingredient_lists(t.orders_fixed, t.raw("pizza_menu"), t.raw("pizza_toppings")),
        "ingredient_usage": lambda: pizzas.ingredient_usage(t.orders_fixed, t.deliveries_fixed, t.raw("pizza_menu"), t.raw("pizza_toppings")),
        "subs_customer_count": lambda: subscriptions.customer_count(t.raw("subscriptions")),
        "subs_trials_by_month": lambda: subscriptions.trials_by_month(t.raw("subscriptions")),
        "subs_trials_by_month_fixed": lambda: subscriptions.trials_by_month_fixed(t.raw("subscriptions")),
        "subs_events_after": lambda: subscriptions.events_after(t.raw("subscriptions")),
        "subs_churn_rate": lambda: subscriptions.churn_rate(t.raw("subscriptions")),
        "subs_churn_after_trial": lambda: subscriptions.churn_after_trial(t.raw("subscriptions")),
        "subs_churn_after_trial_fixed": lambda: subscriptions.churn_after_trial_fixed(t.raw("subscriptions")),
        "subs_plan_after_trial": lambda: subscriptions.plan_after_trial(t.raw("subscriptions")),
        "subs_plan_after_trial_fixed": lambda: subscriptions.plan_after_trial_fixed(t.raw("subscriptions")),
        "subs_plan_snapshot": lambda: subscriptions.plan_snapshot(t.raw("subscriptions")),
        "subs_annual_upgrades": lambda: subscriptions.annual_upgrades(t.raw("subscriptions")),
        "subs_time_to_annual": lambda: subscriptions.time_to_annual(t.raw("subscriptions")),
        "subs_time_to_annual_fixed": lambda: subscriptions.time_to_annual(t.raw("subscriptions"), calendar_days=True),
        "subs_time_to_annual_buckets": lambda: subscriptions.time_to_annual_buckets(t.raw("subscriptions")),
        "subs_time_to_annual_buckets_fixed": lambda: subscriptions.time_to_annual_buckets(t.raw("subscriptions"), calendar_days=True),
        "subs_downgrades": lambda: subscriptions.downgrades(t.raw("subscriptions")),
        "subs_downgrades_fixed": lambda: subscriptions.downgrades_fixed(t.raw("subscriptions")),
        "subs_monthly_plan_mix": lambda: subscriptions.monthly_plan_mix(t.raw("subscriptions")),
        "subs_monthly_churn": lambda: subscriptions.monthly_churn(t.raw("subscriptions")),
        "layoff_duplicates_audit": lambda: layoffs.duplicates_audit(t.raw("layoffs")),
        "layoffs_max": lambda: layoffs.largest(t.layoffs),
        "layoffs_shutdowns": lambda: layoffs.shutdowns(t.layoffs),
        "layoffs_by_company": lambda: layoffs.by_company(t.layoffs),
        "layoffs_date_range": lambda: layoffs.date_range(t.layoffs),
        "layoffs_by_industry": lambda: layoffs.by_industry(t.layoffs),
        "layoffs_by_country": lambda: layoffs.by_country(t.layoffs),
        "layoffs_by_year": lambda: layoffs.by_year(t.layoffs),
        "layoffs_by_stage": lambda: layoffs.by_stage(t.layoffs),
        "layoffs_by_month": lambda: layoffs.by_month(t.layoffs),
        "layoffs_rolling_total": lambda: layoffs.rolling_total(t.layoffs),
        "layoffs_company_year": lambda: layoffs.company_date_totals(t.layoffs),
        "layoffs_company_rank": lambda: layoffs.ranked(layoffs.company_date_totals(t.layoffs)),
        "layoffs_top_companies": lambda: layoffs.top_ranked(layoffs.company_date_totals(t.layoffs)),
        "layoffs_company_year_fixed": lambda: layoffs.company_year_totals(t.layoffs),
        "layoffs_company_rank_fixed": lambda: layoffs.ranked(layoffs.company_year_totals(t.layoffs)),
        "layoffs_top_companies_fixed": lambda: layoffs.top_ranked(layoffs.company_year_totals(t.layoffs)),
        "calls_csat_by_center": lambda: calls.csat_by_center(t.calls),
        "calls_by_sentiment": lambda: calls.by_sentiment(t.calls),
        "calls_daily_volume": lambda: calls.daily_volume(t.calls),
        "calls_by_response_time": lambda: calls.by_response_time(t.calls),
        "calls_duration_by_channel": lambda: calls.duration_by_channel(t.calls),
        "calls_by_region": lambda: calls.by_region(t.calls),
        "calls_csat_by_region": lambda: calls.csat_by_region(t.calls),
        "calls_by_channel": lambda: calls.by_channel(t.calls),
        "calls_by_reason": lambda: calls.by_reason(t.calls),
        "calls_center_performance": lambda: calls.center_performance(t.calls),
        "calls_daily_csat": lambda: calls.daily_csat(t.calls),
        "calls_csat_by_reason": lambda: calls.csat_by_reason(t.calls),
        "calls_sla_by_center": lambda: calls.sla_by_center(t.calls),
        "loyalty_customer_master": lambda: customers.customer_master(t.raw("diner_sales"), t.raw("menu"), t.raw("members")),
        "loyalty_bought_together": lambda: customers.bought_together(t.raw("diner_sales"), t.raw("menu")),
        "delivery_problem_orders": lambda: customers.problem_orders(t.raw("customer_orders"), t.raw("runner_orders"), t.raw("order_ratings"), t.raw("runners"), t.raw("pizza_menu")),
        "subs_plan_periods": lambda: customers.plan_periods(t.raw("subscriptions")),
        "subs_plan_revenue": lambda: customers.plan_revenue(t.raw("subscriptions"), t.raw("plans")),
        "subs_retention_cohorts": lambda: customers.retention_cohorts(t.raw("subscriptions")),
        "subs_churn_risk": lambda: customers.churn_risk(t.raw("subscriptions")),
        "loyalty_customer_classes": lambda: customers.customer_classes(t.raw("diner_sales"), t.raw("menu"), t.raw("members")),
        "loyalty_top_items": lambda: customers.top_items(t.raw("diner_sales"), t.raw("menu")),
        "loyalty_next_items": lambda: customers.next_items(t.raw("diner_sales"), t.raw("menu")),
        "subs_upgrade_funnel": lambda: customers.upgrade_funnel(t.raw("subscriptions")),
        "delivery_peak_load": lambda: dispatch.peak_load(t.deliveries_fixed),
        "delivery_reorder_by_rating": lambda: dispatch.reorder_by_rating(t.raw("customer_orders"), t.deliveries_fixed, t.ratings),
        "calls_repeat_contacts": lambda: calls.repeat_contacts(t.calls),
        "layoffs_spelling_variants": lambda: layoffs.spelling_variants(t.raw("layoffs")),
    }


# Names of all reports; listing them reads no table.
REPORT_NAMES = tuple(_reports(None))


def write_reports(spark: SparkSession, root: str, out: str, names: Iterable[str] | None = None) -> dict[str, str]:
    """Clean the raw tables under ``root`` once, then write each report to ``<out>/<name>``.

    ``names`` limits the run to some reports and the tables they need. Returns the folder of each report
    written. ``out`` must be a new folder: nothing in it is replaced.
    """
    wanted = list(names) if names is not None else list(REPORT_NAMES)
    unknown = sorted(set(wanted) - set(REPORT_NAMES))
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    builders = _reports(_Inputs(spark, root, out))
    written = {}
    for name in wanted:
        target = os.path.join(out, name)
        builders[name]().write.parquet(target)
        written[name] = target
    return written
