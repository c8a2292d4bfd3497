"""Named analyses: job function and, where SQL can state the result, its reference SQL.

Used by the command line (``python -m tablecraft``) and by the tests, which
run every job on Spark and its reference SQL on DuckDB and compare the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans import (
    calls,
    calls_sql,
    customers,
    customers_sql,
    delivery,
    delivery_sql,
    dispatch,
    dispatch_sql,
    layoffs,
    layoffs_sql,
    loyalty,
    loyalty_sql,
    pizzas,
    pizzas_sql,
    subscriptions,
    subscriptions_sql,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "loyalty_total_spend": loyalty.total_spend_job,
    "loyalty_visit_count": loyalty.visit_count_job,
    "loyalty_visit_days": loyalty.visit_days_job,
    "loyalty_first_item": loyalty.first_item_job,
    "loyalty_item_popularity": loyalty.item_popularity_job,
    "loyalty_favourite_item": loyalty.favourite_item_job,
    "loyalty_first_after_join": loyalty.first_after_join_job,
    "loyalty_last_before_join": loyalty.last_before_join_job,
    "loyalty_pre_member_spend": loyalty.pre_member_spend_job,
    "loyalty_points": loyalty.points_job,
    "loyalty_points_all_customers": loyalty.points_all_customers_job,
    "loyalty_promo_points": loyalty.promo_points_job,
    "loyalty_membership": loyalty.membership_job,
    "loyalty_membership_rank": loyalty.membership_rank_job,
    "loyalty_membership_rank_fixed": loyalty.membership_rank_fixed_job,
    "clean_customer_orders": delivery.clean_customer_orders_job,
    "clean_customer_orders_fixed": delivery.clean_customer_orders_fixed_job,
    "clean_runner_orders": delivery.clean_runner_orders_job,
    "clean_runner_orders_fixed": delivery.clean_runner_orders_fixed_job,
    "load_order_ratings": delivery.load_order_ratings_job,
    "delivery_pizza_count": delivery.pizza_count_job,
    "delivery_unique_orders": delivery.unique_orders_job,
    "delivery_unique_orders_fixed": delivery.unique_orders_fixed_job,
    "delivery_orders_by_runner": delivery.orders_by_runner_job,
    "delivery_by_pizza": delivery.by_pizza_job,
    "delivery_customer_mix": delivery.customer_mix_job,
    "delivery_order_sizes": delivery.order_sizes_job,
    "delivery_changes": delivery.changes_job,
    "delivery_both_changes": delivery.both_changes_job,
    "delivery_hourly_volume": delivery.hourly_volume_job,
    "delivery_weekday_volume": delivery.weekday_volume_job,
    "delivery_runner_signups": delivery.runner_signups_job,
    "delivery_runner_signups_fixed": delivery.runner_signups_fixed_job,
    "delivery_pickup_time": delivery.pickup_time_job,
    "delivery_pickup_time_fixed": delivery.pickup_time_fixed_job,
    "delivery_prep_time": delivery.prep_time_job,
    "delivery_customer_distance": delivery.customer_distance_job,
    "delivery_customer_distance_fixed": delivery.customer_distance_fixed_job,
    "delivery_duration_range": delivery.duration_range_job,
    "delivery_speed": delivery.speed_job,
    "delivery_success_rate": delivery.success_rate_job,
    "delivery_top_extras_all": delivery.top_extras_all_job,
    "delivery_top_exclusions_fixed": delivery.top_exclusions_fixed_job,
    "delivery_revenue": delivery.revenue_job,
    "delivery_revenue_extras": delivery.revenue_extras_job,
    "delivery_revenue_fixed": delivery.revenue_fixed_job,
    "delivery_revenue_extras_fixed": delivery.revenue_extras_fixed_job,
    "delivery_report": delivery.report_job,
    "delivery_report_fixed": delivery.report_fixed_job,
    "delivery_net_revenue": delivery.net_revenue_job,
    "delivery_net_revenue_fixed": delivery.net_revenue_fixed_job,
    "add_pizza_product": pizzas.add_pizza_product_job,
    "pizza_ingredient_names": pizzas.ingredient_names_job,
    "order_line_labels": pizzas.line_labels_job,
    "order_ingredient_lists": pizzas.ingredient_lists_job,
    "ingredient_usage": pizzas.ingredient_usage_job,
    "subs_customer_count": subscriptions.customer_count_job,
    "subs_trials_by_month": subscriptions.trials_by_month_job,
    "subs_trials_by_month_fixed": subscriptions.trials_by_month_fixed_job,
    "subs_events_after": subscriptions.events_after_job,
    "subs_churn_rate": subscriptions.churn_rate_job,
    "subs_churn_after_trial": subscriptions.churn_after_trial_job,
    "subs_churn_after_trial_fixed": subscriptions.churn_after_trial_fixed_job,
    "subs_plan_after_trial": subscriptions.plan_after_trial_job,
    "subs_plan_after_trial_fixed": subscriptions.plan_after_trial_fixed_job,
    "subs_plan_snapshot": subscriptions.plan_snapshot_job,
    "subs_annual_upgrades": subscriptions.annual_upgrades_job,
    "subs_time_to_annual": subscriptions.time_to_annual_job,
    "subs_time_to_annual_fixed": subscriptions.time_to_annual_fixed_job,
    "subs_time_to_annual_buckets": subscriptions.time_to_annual_buckets_job,
    "subs_time_to_annual_buckets_fixed": subscriptions.time_to_annual_buckets_fixed_job,
    "subs_downgrades": subscriptions.downgrades_job,
    "subs_downgrades_fixed": subscriptions.downgrades_fixed_job,
    "clean_layoffs": layoffs.clean_layoffs_job,
    "layoff_duplicates_audit": layoffs.duplicates_audit_job,
    "layoffs_max": layoffs.largest_job,
    "layoffs_shutdowns": layoffs.shutdowns_job,
    "layoffs_by_company": layoffs.by_company_job,
    "layoffs_date_range": layoffs.date_range_job,
    "layoffs_by_industry": layoffs.by_industry_job,
    "layoffs_by_country": layoffs.by_country_job,
    "layoffs_by_year": layoffs.by_year_job,
    "layoffs_by_stage": layoffs.by_stage_job,
    "layoffs_by_month": layoffs.by_month_job,
    "layoffs_rolling_total": layoffs.rolling_total_job,
    "layoffs_company_year": layoffs.company_year_job,
    "layoffs_company_rank": layoffs.company_rank_job,
    "layoffs_top_companies": layoffs.top_companies_job,
    "layoffs_company_year_fixed": layoffs.company_year_fixed_job,
    "layoffs_company_rank_fixed": layoffs.company_rank_fixed_job,
    "layoffs_top_companies_fixed": layoffs.top_companies_fixed_job,
    "clean_calls": calls.clean_calls_job,
    "calls_csat_by_center": calls.csat_by_center_job,
    "calls_by_sentiment": calls.by_sentiment_job,
    "calls_daily_volume": calls.daily_volume_job,
    "calls_by_response_time": calls.by_response_time_job,
    "calls_duration_by_channel": calls.duration_by_channel_job,
    "calls_by_region": calls.by_region_job,
    "calls_csat_by_region": calls.csat_by_region_job,
    "calls_by_channel": calls.by_channel_job,
    "calls_by_reason": calls.by_reason_job,
    "calls_center_performance": calls.center_performance_job,
    "calls_daily_csat": calls.daily_csat_job,
    "loyalty_monthly_sales": loyalty.monthly_sales_job,
    "delivery_runner_ratings": delivery.runner_ratings_job,
    "subs_monthly_plan_mix": subscriptions.monthly_plan_mix_job,
    "subs_monthly_churn": subscriptions.monthly_churn_job,
    "calls_csat_by_reason": calls.csat_by_reason_job,
    "calls_sla_by_center": calls.sla_by_center_job,
    "loyalty_customer_master": customers.customer_master_job,
    "loyalty_bought_together": customers.bought_together_job,
    "delivery_problem_orders": customers.problem_orders_job,
    "subs_plan_periods": customers.plan_periods_job,
    "subs_plan_revenue": customers.plan_revenue_job,
    "subs_retention_cohorts": customers.retention_cohorts_job,
    "subs_churn_risk": customers.churn_risk_job,
    "loyalty_customer_classes": customers.customer_classes_job,
    "loyalty_top_items": customers.top_items_job,
    "loyalty_next_items": customers.next_items_job,
    "subs_upgrade_funnel": customers.upgrade_funnel_job,
    "delivery_peak_load": dispatch.peak_load_job,
    "delivery_reorder_by_rating": dispatch.reorder_by_rating_job,
    "calls_repeat_contacts": calls.repeat_contacts_job,
    "layoffs_spelling_variants": layoffs.spelling_variants_job,
}

REFERENCE_SQL: dict[str, str] = {
    "loyalty_total_spend": loyalty_sql.TOTAL_SPEND_SQL,
    "loyalty_visit_count": loyalty_sql.VISIT_COUNT_SQL,
    "loyalty_visit_days": loyalty_sql.VISIT_DAYS_SQL,
    "loyalty_first_item": loyalty_sql.FIRST_ITEM_SQL,
    "loyalty_item_popularity": loyalty_sql.ITEM_POPULARITY_SQL,
    "loyalty_favourite_item": loyalty_sql.FAVOURITE_ITEM_SQL,
    "loyalty_first_after_join": loyalty_sql.FIRST_AFTER_JOIN_SQL,
    "loyalty_last_before_join": loyalty_sql.LAST_BEFORE_JOIN_SQL,
    "loyalty_points": loyalty_sql.POINTS_SQL,
    "loyalty_points_all_customers": loyalty_sql.POINTS_ALL_CUSTOMERS_SQL,
    "loyalty_promo_points": loyalty_sql.PROMO_POINTS_SQL,
    "clean_customer_orders": delivery_sql.CLEAN_CUSTOMER_ORDERS_SQL,
    "clean_customer_orders_fixed": delivery_sql.CLEAN_CUSTOMER_ORDERS_FIXED_SQL,
    "clean_runner_orders": delivery_sql.CLEAN_RUNNER_ORDERS_SQL,
    "clean_runner_orders_fixed": delivery_sql.CLEAN_RUNNER_ORDERS_FIXED_SQL,
    "load_order_ratings": delivery_sql.LOAD_ORDER_RATINGS_SQL,
    "delivery_pizza_count": delivery_sql.PIZZA_COUNT_SQL,
    "delivery_unique_orders": delivery_sql.UNIQUE_ORDERS_SQL,
    "delivery_unique_orders_fixed": delivery_sql.UNIQUE_ORDERS_FIXED_SQL,
    "delivery_orders_by_runner": delivery_sql.ORDERS_BY_RUNNER_SQL,
    "delivery_by_pizza": delivery_sql.BY_PIZZA_SQL,
    "delivery_customer_mix": delivery_sql.CUSTOMER_MIX_SQL,
    "delivery_hourly_volume": delivery_sql.HOURLY_VOLUME_SQL,
    "delivery_weekday_volume": delivery_sql.WEEKDAY_VOLUME_SQL,
    "delivery_runner_signups": delivery_sql.RUNNER_SIGNUPS_SQL,
    "delivery_runner_signups_fixed": delivery_sql.RUNNER_SIGNUPS_FIXED_SQL,
    "delivery_pickup_time": delivery_sql.PICKUP_TIME_SQL,
    "delivery_pickup_time_fixed": delivery_sql.PICKUP_TIME_FIXED_SQL,
    "delivery_customer_distance": delivery_sql.CUSTOMER_DISTANCE_SQL,
    "delivery_customer_distance_fixed": delivery_sql.CUSTOMER_DISTANCE_FIXED_SQL,
    "delivery_duration_range": delivery_sql.DURATION_RANGE_SQL,
    "delivery_success_rate": delivery_sql.SUCCESS_RATE_SQL,
    "delivery_top_extras_all": delivery_sql.TOP_EXTRAS_ALL_SQL,
    "delivery_top_exclusions_fixed": delivery_sql.TOP_EXCLUSIONS_FIXED_SQL,
    "delivery_revenue": delivery_sql.REVENUE_SQL,
    "delivery_revenue_fixed": delivery_sql.REVENUE_FIXED_SQL,
    "delivery_revenue_extras_fixed": delivery_sql.REVENUE_EXTRAS_FIXED_SQL,
    "delivery_report": delivery_sql.REPORT_SQL,
    "delivery_report_fixed": delivery_sql.REPORT_FIXED_SQL,
    "delivery_net_revenue": delivery_sql.NET_REVENUE_SQL,
    "delivery_net_revenue_fixed": delivery_sql.NET_REVENUE_FIXED_SQL,
    "add_pizza_product": pizzas_sql.ADD_PIZZA_PRODUCT_SQL,
    "pizza_ingredient_names": pizzas_sql.PIZZA_INGREDIENT_NAMES_SQL,
    "order_line_labels": pizzas_sql.ORDER_LINE_LABELS_SQL,
    "order_ingredient_lists": pizzas_sql.ORDER_INGREDIENT_LISTS_SQL,
    "ingredient_usage": pizzas_sql.INGREDIENT_USAGE_SQL,
    "subs_customer_count": subscriptions_sql.CUSTOMER_COUNT_SQL,
    "subs_trials_by_month": subscriptions_sql.TRIALS_BY_MONTH_SQL,
    "subs_trials_by_month_fixed": subscriptions_sql.TRIALS_BY_MONTH_FIXED_SQL,
    "subs_events_after": subscriptions_sql.EVENTS_AFTER_SQL,
    "subs_churn_rate": subscriptions_sql.CHURN_RATE_SQL,
    "subs_churn_after_trial": subscriptions_sql.CHURN_AFTER_TRIAL_SQL,
    "subs_churn_after_trial_fixed": subscriptions_sql.CHURN_AFTER_TRIAL_FIXED_SQL,
    "subs_plan_after_trial": subscriptions_sql.PLAN_AFTER_TRIAL_SQL,
    "subs_plan_after_trial_fixed": subscriptions_sql.PLAN_AFTER_TRIAL_FIXED_SQL,
    "subs_annual_upgrades": subscriptions_sql.ANNUAL_UPGRADES_SQL,
    "subs_time_to_annual": subscriptions_sql.TIME_TO_ANNUAL_SQL,
    "subs_time_to_annual_fixed": subscriptions_sql.TIME_TO_ANNUAL_FIXED_SQL,
    "subs_time_to_annual_buckets": subscriptions_sql.TIME_TO_ANNUAL_BUCKETS_SQL,
    "subs_time_to_annual_buckets_fixed": subscriptions_sql.TIME_TO_ANNUAL_BUCKETS_FIXED_SQL,
    "subs_downgrades": subscriptions_sql.DOWNGRADES_SQL,
    "subs_downgrades_fixed": subscriptions_sql.DOWNGRADES_FIXED_SQL,
    "clean_layoffs": layoffs_sql.CLEAN_LAYOFFS_SQL,
    "layoffs_max": layoffs_sql.LAYOFFS_MAX_SQL,
    "layoffs_shutdowns": layoffs_sql.LAYOFFS_SHUTDOWNS_SQL,
    "layoffs_by_company": layoffs_sql.LAYOFFS_BY_COMPANY_SQL,
    "layoffs_date_range": layoffs_sql.LAYOFFS_DATE_RANGE_SQL,
    "layoffs_by_industry": layoffs_sql.LAYOFFS_BY_INDUSTRY_SQL,
    "layoffs_by_country": layoffs_sql.LAYOFFS_BY_COUNTRY_SQL,
    "layoffs_by_year": layoffs_sql.LAYOFFS_BY_YEAR_SQL,
    "layoffs_by_stage": layoffs_sql.LAYOFFS_BY_STAGE_SQL,
    "layoffs_by_month": layoffs_sql.LAYOFFS_BY_MONTH_SQL,
    "layoffs_rolling_total": layoffs_sql.LAYOFFS_ROLLING_TOTAL_SQL,
    "layoffs_company_year": layoffs_sql.LAYOFFS_COMPANY_YEAR_SQL,
    "layoffs_company_rank": layoffs_sql.LAYOFFS_COMPANY_RANK_SQL,
    "layoffs_top_companies": layoffs_sql.LAYOFFS_TOP_COMPANIES_SQL,
    "layoffs_company_year_fixed": layoffs_sql.LAYOFFS_COMPANY_YEAR_FIXED_SQL,
    "layoffs_company_rank_fixed": layoffs_sql.LAYOFFS_COMPANY_RANK_FIXED_SQL,
    "layoffs_top_companies_fixed": layoffs_sql.LAYOFFS_TOP_COMPANIES_FIXED_SQL,
    "clean_calls": calls_sql.CLEAN_CALLS_SQL,
    "calls_csat_by_center": calls_sql.CALLS_CSAT_BY_CENTER_SQL,
    "calls_by_sentiment": calls_sql.CALLS_BY_SENTIMENT_SQL,
    "calls_daily_volume": calls_sql.CALLS_DAILY_VOLUME_SQL,
    "calls_by_response_time": calls_sql.CALLS_BY_RESPONSE_TIME_SQL,
    "calls_duration_by_channel": calls_sql.CALLS_DURATION_BY_CHANNEL_SQL,
    "calls_by_region": calls_sql.CALLS_BY_REGION_SQL,
    "calls_csat_by_region": calls_sql.CALLS_CSAT_BY_REGION_SQL,
    "calls_by_channel": calls_sql.CALLS_BY_CHANNEL_SQL,
    "calls_by_reason": calls_sql.CALLS_BY_REASON_SQL,
    "calls_center_performance": calls_sql.CALLS_CENTER_PERFORMANCE_SQL,
    "calls_daily_csat": calls_sql.CALLS_DAILY_CSAT_SQL,
    "loyalty_monthly_sales": loyalty_sql.MONTHLY_SALES_SQL,
    "delivery_runner_ratings": delivery_sql.RUNNER_RATINGS_SQL,
    "subs_monthly_plan_mix": subscriptions_sql.MONTHLY_PLAN_MIX_SQL,
    "subs_monthly_churn": subscriptions_sql.MONTHLY_CHURN_SQL,
    "calls_csat_by_reason": calls_sql.CALLS_CSAT_BY_REASON_SQL,
    "calls_sla_by_center": calls_sql.CALLS_SLA_BY_CENTER_SQL,
    "loyalty_customer_classes": customers_sql.CUSTOMER_CLASSES_SQL,
    "loyalty_top_items": customers_sql.TOP_ITEMS_SQL,
    "subs_upgrade_funnel": customers_sql.UPGRADE_FUNNEL_SQL,
    "delivery_peak_load": dispatch_sql.PEAK_LOAD_SQL,
    "delivery_reorder_by_rating": dispatch_sql.REORDER_BY_RATING_SQL,
    "calls_repeat_contacts": calls_sql.CALLS_REPEAT_CONTACTS_SQL,
    "layoffs_spelling_variants": layoffs_sql.LAYOFFS_SPELLING_VARIANTS_SQL,
}

# What each analysis tells its reader, one line each.
DESCRIPTIONS: dict[str, str] = {
    "loyalty_total_spend": "money each restaurant customer spent on menu items",
    "loyalty_visit_count": "purchase rows per customer (the original 'visits' count)",
    "loyalty_visit_days": "distinct days on which each customer bought something",
    "loyalty_first_item": "the item of each customer's first purchase day",
    "loyalty_item_popularity": "purchases per menu item, most bought first",
    "loyalty_favourite_item": "each customer's most bought item",
    "loyalty_first_after_join": "each member's first purchase on or after joining",
    "loyalty_last_before_join": "everything a member bought on the last day before joining",
    "loyalty_pre_member_spend": "items and spend of each member before joining",
    "loyalty_points": "member points, double for the bonus product",
    "loyalty_points_all_customers": "points for every customer at the same rates",
    "loyalty_promo_points": "member points to a cutoff, double in the first week of membership",
    "loyalty_membership": "stored purchase table flagged with membership on the purchase day",
    "loyalty_membership_rank": "stored membership table ranking member purchases among all purchases",
    "loyalty_membership_rank_fixed": "stored membership table ranking member purchases among member purchases",
    "clean_customer_orders": "stored pizza order lines with 'null' spellings removed",
    "clean_customer_orders_fixed": "stored pizza order lines with blank lists also read as none",
    "clean_runner_orders": "stored typed delivery records, durations read the original way",
    "clean_runner_orders_fixed": "stored typed delivery records, every duration spelling read",
    "load_order_ratings": "stored valid runner ratings; invalid ones quarantined with a reason",
    "delivery_pizza_count": "pizzas ordered",
    "delivery_unique_orders": "distinct pizza types ordered (the original 'unique orders')",
    "delivery_unique_orders_fixed": "distinct orders placed",
    "delivery_orders_by_runner": "delivered orders per runner",
    "delivery_by_pizza": "delivered pizzas per pizza name",
    "delivery_customer_mix": "pizzas of each type per customer",
    "delivery_order_sizes": "pizzas per delivered order, largest first",
    "delivery_changes": "delivered pizzas with and without changes per customer",
    "delivery_both_changes": "delivered pizzas with both exclusions and extras per order",
    "delivery_hourly_volume": "pizzas ordered per hour of day",
    "delivery_weekday_volume": "pizzas ordered per weekday",
    "delivery_runner_signups": "runner sign-ups per Monday week",
    "delivery_runner_signups_fixed": "runner sign-ups per week aligned to an anchor date",
    "delivery_pickup_time": "mean minutes to pickup per runner, weighted by pizzas",
    "delivery_pickup_time_fixed": "mean minutes to pickup per runner, one value per order",
    "delivery_prep_time": "pizzas per order beside its minutes to pickup",
    "delivery_customer_distance": "mean delivery distance per customer, weighted by pizzas",
    "delivery_customer_distance_fixed": "mean delivery distance per customer, one value per order",
    "delivery_duration_range": "longest and shortest delivery and their difference",
    "delivery_speed": "km per minute of each delivery",
    "delivery_success_rate": "assigned, delivered and delivered share per runner",
    "delivery_top_extras_all": "extra toppings by frequency, all list items",
    "delivery_top_exclusions_fixed": "excluded toppings by frequency, all items, blanks as none",
    "delivery_revenue": "fixed-price revenue over all ordered pizzas",
    "delivery_revenue_extras": "revenue with the original extras and cheese charges",
    "delivery_revenue_fixed": "fixed-price revenue over delivered pizzas",
    "delivery_revenue_extras_fixed": "delivered revenue with a charge per extra and for cheese",
    "delivery_report": "joined record per delivered pizza with rating, times and speed",
    "delivery_report_fixed": "joined record per delivered order with rating, times and speed",
    "delivery_net_revenue": "revenue minus runner pay, distance paid per pizza",
    "delivery_net_revenue_fixed": "revenue minus runner pay, distance paid per delivery",
    "add_pizza_product": "stored pizza menu with a new pizza of every topping",
    "pizza_ingredient_names": "standard ingredients of each pizza by name",
    "order_line_labels": "readable label of every ordered pizza",
    "order_ingredient_lists": "ingredient list of every ordered pizza with 2x marks",
    "ingredient_usage": "total use of each ingredient in delivered pizzas",
    "subs_customer_count": "subscription customers ever seen",
    "subs_trials_by_month": "trial starts per month number, years merged",
    "subs_trials_by_month_fixed": "trial starts per calendar month",
    "subs_events_after": "plan starts after a cutoff per plan",
    "subs_churn_rate": "customers who ever churned and their share",
    "subs_churn_after_trial": "trial customers who churn at any later date",
    "subs_churn_after_trial_fixed": "trial customers whose next plan is churn",
    "subs_plan_after_trial": "trial customers with any later non-trial row",
    "subs_plan_after_trial_fixed": "trial customers by the plan right after the trial",
    "subs_plan_snapshot": "customers by current plan at a cutoff",
    "subs_annual_upgrades": "customers with an annual plan by a cutoff",
    "subs_time_to_annual": "mean gap to the annual plan in YYYYMMDD arithmetic",
    "subs_time_to_annual_fixed": "mean days to the annual plan",
    "subs_time_to_annual_buckets": "annual rows per 30-unit gap bucket, YYYYMMDD arithmetic",
    "subs_time_to_annual_buckets_fixed": "annual rows per 30-day bucket",
    "subs_downgrades": "customers going from plan 3 to plan 1 within a year's rows",
    "subs_downgrades_fixed": "customers going from pro monthly to basic monthly in a year",
    "clean_layoffs": "stored cleaned layoffs table (staged copy first)",
    "layoff_duplicates_audit": "surplus copies of raw layoff rows for review",
    "layoffs_max": "largest layoff count and percentage",
    "layoffs_shutdowns": "rounds that let go of everyone, best funded first",
    "layoffs_by_company": "people laid off per company",
    "layoffs_date_range": "first and last layoff date",
    "layoffs_by_industry": "people laid off per industry",
    "layoffs_by_country": "people laid off per country",
    "layoffs_by_year": "people laid off per year",
    "layoffs_by_stage": "people laid off per funding stage",
    "layoffs_by_month": "people laid off per month",
    "layoffs_rolling_total": "monthly totals with a running total",
    "layoffs_company_year": "totals per company and date, labelled by year",
    "layoffs_company_rank": "dense rank of company-date totals within each year",
    "layoffs_top_companies": "top company-date totals of each year, ties kept",
    "layoffs_company_year_fixed": "totals per company and year",
    "layoffs_company_rank_fixed": "dense rank of company totals within each year",
    "layoffs_top_companies_fixed": "top companies of each year, ties kept",
    "clean_calls": "stored call records with parsed dates",
    "calls_csat_by_center": "mean satisfaction per call centre",
    "calls_by_sentiment": "calls per sentiment",
    "calls_daily_volume": "calls per day",
    "calls_by_response_time": "calls per response-time class",
    "calls_duration_by_channel": "mean call minutes per channel",
    "calls_by_region": "calls per city and state, fewest first",
    "calls_csat_by_region": "mean satisfaction per city and state",
    "calls_by_channel": "calls per channel",
    "calls_by_reason": "calls per reason, most common first",
    "calls_center_performance": "calls and satisfaction per centre, busiest first",
    "calls_daily_csat": "mean satisfaction per day",
    "loyalty_monthly_sales": "purchases, buying customers and menu revenue per month",
    "delivery_runner_ratings": "delivered, rated, mean rating and rated share per runner",
    "subs_monthly_plan_mix": "customers by plan at every month end, with shares",
    "subs_monthly_churn": "customers churning per month against those active at its start",
    "calls_csat_by_reason": "calls, scored calls and mean satisfaction per reason",
    "calls_sla_by_center": "calls per response-time class and late share per centre",
    "loyalty_customer_master": "one record per restaurant customer, with card codes merged that differ only in spelling",
    "loyalty_bought_together": "menu items bought on one visit more often than by chance",
    "delivery_problem_orders": "orders on which the delivery tables contradict each other",
    "subs_plan_periods": "first and last day of every plan a customer held",
    "subs_plan_revenue": "revenue per subscription plan and month",
    "subs_retention_cohorts": "share of each month's new customers still subscribed after each further month",
    "subs_churn_risk": "chance that each current subscriber churns in the next 90 days",
    "loyalty_customer_classes": "restaurant customers in classes A, B and C by their part in total spend",
    "loyalty_top_items": "the three menu items that each customer buys most",
    "loyalty_next_items": "menu items that each customer is likeliest to buy next among those not tried",
    "subs_upgrade_funnel": "customers going from trial to a monthly and then to an annual plan",
    "delivery_peak_load": "most deliveries and runners on the road at once in every hour",
    "delivery_reorder_by_rating": "how often customers order again after a well, badly or never rated delivery",
    "calls_repeat_contacts": "calls per centre and reason whose customers call again about it",
    "layoffs_spelling_variants": "company, industry and country names that are probably spellings of one name",
}
