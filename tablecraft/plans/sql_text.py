"""Pieces of reference SQL shared by several domains."""


def round_half_up(num: str, den: str, places: int) -> str:
    """SQL for ``num / den`` rounded half up to ``places`` decimals, on whole non-negative numbers.

    Uses the same integer arithmetic as the Spark jobs
    (``floor((2 * n * 10^p + d) / (2 * d)) / 10^p``), so both give the same double.
    """
    scale = 10**places
    top = f"(({num}) * {2 * scale} + ({den}))"
    bottom = f"(2 * ({den}))"
    return f"(CAST(({top} - ({top} % {bottom})) AS DOUBLE) / {bottom} / CAST({scale} AS DOUBLE))"
