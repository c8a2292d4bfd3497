"""Call-centre reporting tables over ``call_center``.

Cleaning parses the US call date and renames the duration column, in one
projection. Every summary is a single grouped aggregate, combined on the map
side, so a centre or channel holding most calls costs one partial row per
task. Means are computed from exact sums and counts; rounded means are
rounded half up on the exact ratio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.dates import parse_us_date
from tablecraft.functions.numbers import exact_mean, rounded_ratio
from tablecraft.functions.shape import conform
from tablecraft.functions.text import folded
from tablecraft.operators.constraints import write_enforced
from tablecraft.plans._io import load
from tablecraft.sources.sinks import write_table
from tablecraft.sources.tables import EXPORT_HEADERS, read_export

CLEAN_COLUMNS = (
    "id string, customer_name string, sentiment string, csat_score int, call_timestamp date, reason string, "
    "city string, state string, channel string, response_time string, call_duration bigint, call_center string"
)


def clean_calls(raw: DataFrame, blank_as_zero: bool = False) -> DataFrame:
    """Call date parsed from M/d/yyyy text; the duration column renamed ``call_duration``.

    A call without a score stays out of every mean, unless ``blank_as_zero`` makes it a score of 0.
    """
    df = raw.withColumn("call_timestamp", parse_us_date(F.col("call_timestamp"), "call date"))
    df = df.withColumnRenamed("call_duration_in_minutes", "call_duration")
    return conform(df.fillna(0, ["csat_score"]) if blank_as_zero else df, CLEAN_COLUMNS)


#: Header of the duration column in exported files.
DURATION_HEADER = EXPORT_HEADERS["call_duration_in_minutes"]


def import_records(spark: SparkSession, path: str, expected: int, out: str | None = None) -> DataFrame:
    """Import exported call records (CSV files with headers) as a stored table with declared types.

    ``expected`` is the number of records exported. If any other number arrives, or a record
    has no id, that is an error, and there is no table.
    """
    return write_enforced(read_export(spark, path, "call_center"), "imported_calls", {"id is missing": F.col("id").isNotNull()}, out, rows=expected)


def _count(t: DataFrame, keys: list[str], name: str) -> DataFrame:
    return t.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _score_mean(places: int | None):
    score = F.col("csat_score")
    if places is None:
        return exact_mean(F.sum(score), F.count(score))
    return rounded_ratio(F.sum(score), F.count(score), places)


def csat_by_center(t: DataFrame) -> DataFrame:
    """Mean satisfaction per centre over scored calls, unrounded."""
    out = t.groupBy("call_center").agg(_score_mean(None).alias("avg_score"))
    return conform(out, "call_center string, avg_score double")


def by_sentiment(t: DataFrame) -> DataFrame:
    return conform(_count(t, ["sentiment"], "count"), "sentiment string, count bigint")


def daily_volume(t: DataFrame) -> DataFrame:
    out = _count(t, ["call_timestamp"], "call_count").orderBy("call_timestamp")
    return conform(out, "call_timestamp date, call_count bigint")


def by_response_time(t: DataFrame) -> DataFrame:
    out = _count(t, ["response_time"], "count").orderBy("response_time")
    return conform(out, "response_time string, count bigint")


def duration_by_channel(t: DataFrame) -> DataFrame:
    """Mean call duration per channel, rounded half up to one decimal."""
    duration = F.col("call_duration")
    out = t.groupBy("channel").agg(rounded_ratio(F.sum(duration), F.count(duration), 1).alias("avg_time"))
    return conform(out, "channel string, avg_time double")


def by_region(t: DataFrame) -> DataFrame:
    out = _count(t, ["city", "state"], "count").orderBy("count")
    return conform(out, "city string, state string, count bigint")


def csat_by_region(t: DataFrame) -> DataFrame:
    out = t.groupBy("city", "state").agg(_score_mean(2).alias("avg_score"))
    return conform(out, "city string, state string, avg_score double")


def by_channel(t: DataFrame) -> DataFrame:
    return conform(_count(t, ["channel"], "call_count"), "channel string, call_count bigint")


def by_reason(t: DataFrame) -> DataFrame:
    out = _count(t, ["reason"], "reason_count").orderBy(F.col("reason_count").desc())
    return conform(out, "reason string, reason_count bigint")


def center_performance(t: DataFrame) -> DataFrame:
    """Calls and mean satisfaction (two decimals) per centre, busiest first."""
    out = t.groupBy("call_center").agg(F.count(F.lit(1)).alias("call_count"), _score_mean(2).alias("avg_score"))
    return conform(out.orderBy(F.col("call_count").desc()), "call_center string, call_count bigint, avg_score double")


def daily_csat(t: DataFrame) -> DataFrame:
    out = t.groupBy("call_timestamp").agg(_score_mean(2).alias("score")).orderBy("call_timestamp")
    return conform(out, "call_timestamp date, score double")


def csat_by_reason(t: DataFrame) -> DataFrame:
    """Per call reason: calls, scored calls and their mean score (two decimals), lowest mean first."""
    out = t.groupBy("reason").agg(
        F.count(F.lit(1)).alias("call_count"),
        F.count("csat_score").alias("scored_calls"),
        _score_mean(2).alias("avg_score"),
    )
    out = out.orderBy(F.col("avg_score").asc_nulls_last(), "reason")
    return conform(out, "reason string, call_count bigint, scored_calls bigint, avg_score double")


# Response-time classes against the service level agreement.
WITHIN_SLA, BELOW_SLA, ABOVE_SLA = "Within SLA", "Below SLA", "Above SLA"


def sla_by_center(t: DataFrame) -> DataFrame:
    """Per centre: calls in each response-time class and the share answered later than agreed.

    The share of 'Above SLA' calls is taken over all calls of the centre and
    rounded half up to one decimal; calls without a class count only in the total.
    """
    response = F.col("response_time")
    out = t.groupBy("call_center").agg(
        F.count(F.lit(1)).alias("call_count"),
        F.count_if(response == WITHIN_SLA).alias("within_sla"),
        F.count_if(response == BELOW_SLA).alias("below_sla"),
        F.count_if(response == ABOVE_SLA).alias("above_sla"),
    )
    out = out.withColumn("above_sla_pct", rounded_ratio(F.col("above_sla") * 100, F.col("call_count"), 1))
    return conform(
        out.orderBy(F.col("above_sla_pct").desc(), "call_center"),
        "call_center string, call_count bigint, within_sla bigint, below_sla bigint, above_sla bigint, "
        "above_sla_pct double",
    )


def repeat_contacts(t: DataFrame, days: int = 7) -> DataFrame:
    """Per call centre and reason: calls whose customer called again about it on a later date within ``days``.

    Customers are told apart by name, city and state, without regard to case, accents and
    outer spaces. Calls of the last ``days`` days are only looked at as later ones.
    """
    known = t.dropna(subset=["customer_name", "city", "state", "reason"])
    customer = [folded(F.col(c)).alias(f"_{c}") for c in ("customer_name", "city", "state")]
    # At most one row for a customer's calls of a day to one centre, so their history is bounded by the calendar.
    counted = known.groupBy(*customer, "reason", "call_center", F.unix_date("call_timestamp").alias("day")).agg(F.count("*").alias("n"))
    later = Window.partitionBy("_customer_name", "_city", "_state", "reason").orderBy("day").rangeBetween(1, days)
    last = t.agg(F.max(F.unix_date("call_timestamp"))).first()[0] or 0
    judged = counted.withColumn("again", F.count("*").over(later) > 0).where(F.col("day") <= last - days)
    out = judged.groupBy("call_center", "reason").agg(F.sum("n").alias("calls"), F.coalesce(F.sum(F.when(F.col("again"), F.col("n"))), F.lit(0)).alias("repeated"))
    return conform(out.withColumn("repeat_pct", F.col("repeated") * 100 / F.col("calls")), "call_center string, reason string, calls bigint, repeated bigint, repeat_pct double")


# Jobs: (spark, root folder of the raw tables) -> result DataFrame.


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_calls(*load(spark, root, "call_center"))


def clean_calls_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the cleaned call records."""
    return write_table(_clean(spark, root), "calls_clean", out)


def csat_by_center_job(spark: SparkSession, root: str) -> DataFrame:
    return csat_by_center(_clean(spark, root))


def by_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return by_sentiment(_clean(spark, root))


def daily_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_volume(_clean(spark, root))


def by_response_time_job(spark: SparkSession, root: str) -> DataFrame:
    return by_response_time(_clean(spark, root))


def duration_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_by_channel(_clean(spark, root))


def by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return by_region(_clean(spark, root))


def csat_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return csat_by_region(_clean(spark, root))


def by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return by_channel(_clean(spark, root))


def by_reason_job(spark: SparkSession, root: str) -> DataFrame:
    return by_reason(_clean(spark, root))


def center_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return center_performance(_clean(spark, root))


def daily_csat_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_csat(_clean(spark, root))


def csat_by_reason_job(spark: SparkSession, root: str) -> DataFrame:
    return csat_by_reason(_clean(spark, root))


def sla_by_center_job(spark: SparkSession, root: str) -> DataFrame:
    return sla_by_center(_clean(spark, root))


def repeat_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_contacts(_clean(spark, root))
