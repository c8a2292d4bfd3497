"""Layoffs: cleaning of the raw layoffs table and its exploratory summaries.

The raw table has no key. Cleaning keeps the original step order: exact
duplicates are removed before any text is changed (so rows equal only after
trimming both stay), and industries are filled from the same company before
rows without measures are dropped (so dropped rows still donate).

Deduplication and the company lookup are aggregates with a map-side partial
step; the lookup reads only company and industry of the raw rows, is one row
per company and is joined back with a shuffle join that adaptive execution
splits when one company dominates. Rankings run
on distinct (year, total) pairs, never on all rows of a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.dates import parse_us_date
from tablecraft.functions.shape import conform
from tablecraft.operators.cleaning import (
    blank_to_null,
    canonicalize,
    deduplicate,
    drop_all_null,
    fill_from_peers,
    find_duplicates,
    strip_trailing,
    trim_columns,
)
from tablecraft.operators.ranking import dense_rank_by_value, running_total, top_k_dense
from tablecraft.operators.spelling import alike_pairs
from tablecraft.plans._io import load
from tablecraft.session import stored
from tablecraft.sources.sinks import stage, write_table

RAW_COLUMNS = [
    "company", "location", "industry", "total_laid_off", "percentage_laid_off",
    "date", "stage", "country", "funds_raised_millions",
]
NAME_COLUMNS = ["company", "location", "industry", "stage", "country"]
CLEAN_COLUMNS = (
    "company string, location string, industry string, total_laid_off int, percentage_laid_off string, "
    "date date, stage string, country string, funds_raised_millions double"
)
RANK_COLUMNS = "company string, years int, total_laid_off bigint, ranking int"
# Spelling variants of an industry, by the prefix (case ignored) that marks them, and their label.
INDUSTRY_VARIANTS = {"Crypto": "Crypto"}
# Country names whose trailing dots are removed, by prefix.
DOTTED_COUNTRY_PREFIX = "United States"
DEFAULT_TOP_K = 5


def _company_industry(df: DataFrame) -> DataFrame:
    """Company and industry spelled as the cleaned table spells them."""
    df = trim_columns(df, ["company"])
    df = canonicalize(df, "industry", INDUSTRY_VARIANTS)
    return blank_to_null(df, ["industry"])


def clean_layoffs(raw: DataFrame, collation: str | None = None) -> DataFrame:
    """The cleaned layoffs table (see the module notes for the step order).

    Industry donors are the raw (company, industry) pairs with the same
    spelling rules: deduplication removes repeated rows but no (company,
    industry) value, so the lookup reads two columns of the raw table and
    skips the deduplication shuffle.

    Texts are equal when all their characters are. Under a ``collation`` such as
    UNICODE_CI_AI, duplicates and companies may also differ in case and accents.
    """
    rows = raw.select(*RAW_COLUMNS)
    if collation:
        rows = rows.withColumns({c: F.collate(c, collation) for c in NAME_COLUMNS})
    df = _company_industry(deduplicate(rows))
    df = strip_trailing(df, "country", ".", DOTTED_COUNTRY_PREFIX)
    df = df.withColumn("date", parse_us_date(F.col("date"), "layoff date"))
    df = fill_from_peers(df, "company", "industry", donors=_company_industry(rows.select("company", "industry")))
    df = drop_all_null(df, ["total_laid_off", "percentage_laid_off"])
    return conform(df, CLEAN_COLUMNS)


def duplicates_audit(raw: DataFrame) -> DataFrame:
    """Surplus copies of identical raw rows (NULL equal to NULL), numbered 2..k per group of k."""
    out = find_duplicates(raw.select(*RAW_COLUMNS), number_col="row_num")
    return conform(
        out,
        "company string, location string, industry string, total_laid_off int, percentage_laid_off string, "
        "date string, stage string, country string, funds_raised_millions double, row_num int",
    )


def largest(t: DataFrame) -> DataFrame:
    """Largest count and largest percentage, the percentage compared as text."""
    out = t.agg(F.max("total_laid_off").alias("max_laid_off"), F.max("percentage_laid_off").alias("max_percentage"))
    return conform(out, "max_laid_off int, max_percentage string")


def shutdowns(t: DataFrame) -> DataFrame:
    """Rounds whose percentage reads as the number 1, best funded first."""
    whole = t.filter(F.col("percentage_laid_off").try_cast("decimal(38,18)") == 1)
    return conform(whole.orderBy(F.col("funds_raised_millions").desc_nulls_last()), CLEAN_COLUMNS)


def _total_by(t: DataFrame, key: F.Column, name: str) -> DataFrame:
    """Sum of counts per group; NULL counts are skipped and an all-NULL group sums to NULL."""
    return t.groupBy(key.alias(name)).agg(F.sum("total_laid_off").alias("total_laid_off"))


def by_company(t: DataFrame) -> DataFrame:
    out = _total_by(t, F.col("company"), "company").orderBy(F.col("total_laid_off").desc())
    return conform(out, "company string, total_laid_off bigint")


def by_industry(t: DataFrame) -> DataFrame:
    out = _total_by(t, F.col("industry"), "industry").orderBy(F.col("total_laid_off").desc())
    return conform(out, "industry string, total_laid_off bigint")


def by_country(t: DataFrame) -> DataFrame:
    out = _total_by(t, F.col("country"), "country").orderBy(F.col("total_laid_off").desc())
    return conform(out, "country string, total_laid_off bigint")


def by_stage(t: DataFrame) -> DataFrame:
    out = _total_by(t, F.col("stage"), "stage").orderBy(F.col("total_laid_off").desc())
    return conform(out, "stage string, total_laid_off bigint")


def by_year(t: DataFrame) -> DataFrame:
    out = _total_by(t, F.year("date"), "year").orderBy(F.col("year").desc())
    return conform(out, "year int, total_laid_off bigint")


def date_range(t: DataFrame) -> DataFrame:
    out = t.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return conform(out, "first_date date, last_date date")


def by_month(t: DataFrame) -> DataFrame:
    """Total per 'yyyy-MM' month; rows without a date are left out."""
    dated = t.filter(F.col("date").isNotNull())
    out = dated.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(F.sum("total_laid_off").alias("total_off"))
    return conform(out.orderBy("month"), "month string, total_off bigint")


def rolling_total(t: DataFrame) -> DataFrame:
    """Monthly totals with the running total over all months so far (one window row per month)."""
    out = running_total(by_month(t), "month", "total_off", "rolling_total").orderBy("month")
    return conform(out, "month string, total_off bigint, rolling_total bigint")


def company_date_totals(t: DataFrame) -> DataFrame:
    """Totals per (company, date), labelled with the date's year."""
    out = t.groupBy("company", "date").agg(F.sum("total_laid_off").alias("total_laid_off"))
    return conform(out.withColumn("years", F.year("date")), "company string, years int, total_laid_off bigint")


def company_year_totals(t: DataFrame) -> DataFrame:
    """Totals per (company, calendar year)."""
    out = t.groupBy("company", F.year("date").alias("years")).agg(F.sum("total_laid_off").alias("total_laid_off"))
    return conform(out, "company string, years int, total_laid_off bigint")


def ranked(totals: DataFrame) -> DataFrame:
    """Dense rank of each total within its known year, largest first, NULL totals last."""
    known = totals.filter(F.col("years").isNotNull())
    return conform(dense_rank_by_value(known, ["years"], "total_laid_off", "ranking"), RANK_COLUMNS)


def top_ranked(totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rows ranked at most ``k`` within their year; ties kept."""
    known = totals.filter(F.col("years").isNotNull())
    return conform(top_k_dense(known, ["years"], "total_laid_off", k, "ranking"), RANK_COLUMNS)


def spelling_variants(raw: DataFrame) -> DataFrame:
    """Pairs of company, industry and country names that are probably spellings of one, with the rows of each."""
    names = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.trim(c).alias("spelling")) for c in ("company", "industry", "country")]))
    counted = stored(raw.select(names).where("spelling is not null").groupBy("column_name", "spelling").agg(F.count("*").alias("n")))
    rows = lambda side: counted.select("column_name", F.col("spelling").alias(side), F.col("n").alias(f"rows_{side}"))
    found = alike_pairs(counted, "column_name", "spelling").join(rows("a"), ["column_name", "a"]).join(rows("b"), ["column_name", "b"])
    return conform(found.withColumnsRenamed({"a": "spelling_a", "b": "spelling_b"}), "column_name string, spelling_a string, spelling_b string, likeness string, rows_a bigint, rows_b bigint")


# Jobs: (spark, root folder of the raw tables) -> result DataFrame.


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_layoffs(*load(spark, root, "layoffs"))


def clean_layoffs_job(spark: SparkSession, root: str, out: str | None = None, staging: str | None = None) -> DataFrame:
    """Stage a working copy of the raw table, clean the copy and store the cleaned table."""
    working = stage(*load(spark, root, "layoffs"), name="layoffs_staging", path=staging)
    return write_table(clean_layoffs(working), "layoffs_clean", out)


def duplicates_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicates_audit(*load(spark, root, "layoffs"))


def largest_job(spark: SparkSession, root: str) -> DataFrame:
    return largest(_clean(spark, root))


def shutdowns_job(spark: SparkSession, root: str) -> DataFrame:
    return shutdowns(_clean(spark, root))


def by_company_job(spark: SparkSession, root: str) -> DataFrame:
    return by_company(_clean(spark, root))


def by_industry_job(spark: SparkSession, root: str) -> DataFrame:
    return by_industry(_clean(spark, root))


def by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return by_country(_clean(spark, root))


def by_stage_job(spark: SparkSession, root: str) -> DataFrame:
    return by_stage(_clean(spark, root))


def by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return by_year(_clean(spark, root))


def date_range_job(spark: SparkSession, root: str) -> DataFrame:
    return date_range(_clean(spark, root))


def by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return by_month(_clean(spark, root))


def rolling_total_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_total(_clean(spark, root))


def company_year_job(spark: SparkSession, root: str) -> DataFrame:
    return company_date_totals(_clean(spark, root))


def company_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return ranked(company_date_totals(_clean(spark, root)))


def top_companies_job(spark: SparkSession, root: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    return top_ranked(company_date_totals(_clean(spark, root)), k)


def company_year_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return company_year_totals(_clean(spark, root))


def company_rank_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    return ranked(company_year_totals(_clean(spark, root)))


def top_companies_fixed_job(spark: SparkSession, root: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    return top_ranked(company_year_totals(_clean(spark, root)), k)


def spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return spelling_variants(*load(spark, root, "layoffs"))
