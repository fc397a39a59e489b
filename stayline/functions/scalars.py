"""Per-event expressions, as Spark SQL strings."""

# Sort order of an account's events: by event time with nulls last, then by arrival order.
RECENCY_FIELDS = {
    "untimed": "event_time IS NULL AS untimed",
    "event_time": "event_time",
    "seq": "seq",
}
RECENCY_SORT_KEY = f"struct({', '.join(RECENCY_FIELDS.values())})"

# Calendar days since registration; negative when a device's clock runs behind.
REGISTER_DAYS = "datediff(CAST(event_time AS DATE), CAST(register_time AS DATE))"

TIME_OF_DAY = "hour(event_time) + minute(event_time) / 60"

# Legacy feature tables used seconds in place of minutes. Kept for models trained on those tables.
LEGACY_TIME_OF_DAY = "hour(event_time) + second(event_time) / 60"

MISSING_CATEGORY = "nan"


def nan_to_null(expression: str) -> str:
    """Cast to double and replace NaN with null, so that aggregates ignore it."""
    return f"nanvl(CAST({expression} AS DOUBLE), NULL)"


def category(expression: str) -> str:
    """Cast a string, date or boolean to a category, mapping null to ``MISSING_CATEGORY``."""
    return f"coalesce(CAST({expression} AS STRING), '{MISSING_CATEGORY}')"


def percentile_bucket(seed: int, *columns: str) -> str:
    """Hash the seed and columns into a bucket from 0 to 99, reproducibly across engines."""
    digest = f"md5(concat_ws(':', '{seed:d}', {', '.join(columns)}))"
    return f"CAST(conv(substr({digest}, 1, 8), 16, 10) AS BIGINT) % 100"
