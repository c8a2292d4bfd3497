"""Reference SQL of the call-centre cleaning and reports, for DuckDB over the raw table."""

from tablecraft.plans.sql_text import round_half_up

CLEAN_CALLS_SQL = """
SELECT id, customer_name, sentiment, csat_score, CAST(strptime(call_timestamp, '%m/%d/%Y') AS DATE) AS call_timestamp,
       reason, city, state, channel, response_time, call_duration_in_minutes AS call_duration, call_center
FROM call_center
"""

_T = f"t AS ({CLEAN_CALLS_SQL})"


def _count(keys: str, name: str, order: str = "") -> str:
    return f"WITH {_T} SELECT {keys}, CAST(COUNT(*) AS BIGINT) AS {name} FROM t GROUP BY {keys} {order}"


def _rounded_mean(col: str, places: int) -> str:
    return f"CASE WHEN COUNT({col}) > 0 THEN {round_half_up(f'SUM({col})', f'COUNT({col})', places)} END"


CALLS_CSAT_BY_CENTER_SQL = f"""
WITH {_T}
SELECT call_center, CAST(SUM(csat_score) AS DOUBLE) / NULLIF(COUNT(csat_score), 0) AS avg_score
FROM t GROUP BY call_center
"""

CALLS_BY_SENTIMENT_SQL = _count("sentiment", "count")
CALLS_DAILY_VOLUME_SQL = _count("call_timestamp", "call_count", "ORDER BY call_timestamp")
CALLS_BY_RESPONSE_TIME_SQL = _count("response_time", "count", "ORDER BY response_time")
CALLS_BY_REGION_SQL = _count("city, state", "count", "ORDER BY count")
CALLS_BY_CHANNEL_SQL = _count("channel", "call_count")
CALLS_BY_REASON_SQL = _count("reason", "reason_count", "ORDER BY reason_count DESC")

CALLS_DURATION_BY_CHANNEL_SQL = f"""
WITH {_T}
SELECT channel, {_rounded_mean("call_duration", 1)} AS avg_time FROM t GROUP BY channel
"""

CALLS_CSAT_BY_REGION_SQL = f"""
WITH {_T}
SELECT city, state, {_rounded_mean("csat_score", 2)} AS avg_score FROM t GROUP BY city, state
"""

CALLS_CENTER_PERFORMANCE_SQL = f"""
WITH {_T}
SELECT call_center, CAST(COUNT(*) AS BIGINT) AS call_count, {_rounded_mean("csat_score", 2)} AS avg_score
FROM t GROUP BY call_center ORDER BY call_count DESC
"""

CALLS_DAILY_CSAT_SQL = f"""
WITH {_T}
SELECT call_timestamp, {_rounded_mean("csat_score", 2)} AS score FROM t GROUP BY call_timestamp ORDER BY call_timestamp
"""

CALLS_CSAT_BY_REASON_SQL = f"""
WITH {_T}
SELECT reason, CAST(COUNT(*) AS BIGINT) AS call_count, CAST(COUNT(csat_score) AS BIGINT) AS scored_calls,
       {_rounded_mean("csat_score", 2)} AS avg_score
FROM t GROUP BY reason
"""

CALLS_SLA_BY_CENTER_SQL = f"""
WITH {_T}
SELECT call_center, CAST(COUNT(*) AS BIGINT) AS call_count,
       CAST(COUNT(*) FILTER (WHERE response_time = 'Within SLA') AS BIGINT) AS within_sla,
       CAST(COUNT(*) FILTER (WHERE response_time = 'Below SLA') AS BIGINT) AS below_sla,
       CAST(COUNT(*) FILTER (WHERE response_time = 'Above SLA') AS BIGINT) AS above_sla,
       {round_half_up("COUNT(*) FILTER (WHERE response_time = 'Above SLA') * 100", "COUNT(*)", 1)} AS above_sla_pct
FROM t GROUP BY call_center
"""

CALLS_REPEAT_CONTACTS_SQL = f"""
WITH {_T}, known AS (
    SELECT id, call_center, reason, call_timestamp AS day, upper(strip_accents(trim(customer_name))) || '|' || upper(strip_accents(trim(city))) || '|' || upper(strip_accents(trim(state))) AS customer
    FROM t WHERE customer_name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND reason IS NOT NULL
), judged AS (
    SELECT *, EXISTS (SELECT 1 FROM known later WHERE later.customer = known.customer AND later.reason = known.reason AND later.day > known.day AND later.day <= known.day + 7) AS again
    FROM known WHERE day <= (SELECT MAX(call_timestamp) FROM t) - 7
)
SELECT call_center, reason, COUNT(*) AS calls, COUNT(*) FILTER (again) AS repeated, COUNT(*) FILTER (again) * 100 / COUNT(*) AS repeat_pct
FROM judged GROUP BY ALL
"""
