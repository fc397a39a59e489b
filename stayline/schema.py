"""Event log schemas and the key columns shared by all per-account tables."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = ("period", "account_id")

# KEY reordered for grouping and joining. Spark's sorts compare a prefix of the first column
# before anything else, so the high-cardinality column goes first.
SHUFFLE_KEY = ("account_id", "period")

LABEL_COLUMNS = ("label_period", "retained", "churned")

PROFILE_FIELDS = {
    "province": StringType(),
    "city": StringType(),
    "manufacturer": StringType(),
    "app_version": StringType(),
    "os": StringType(),
    "carrier": StringType(),
    "screen_width": IntegerType(),
    "screen_height": IntegerType(),
    "network_type": StringType(),
    "register_time": TimestampNTZType(),
    "channel": StringType(),
}

EVENT_FIELDS = {
    "account_id": StringType(),
    "event_name": StringType(),
    "event_time": TimestampNTZType(),
    **PROFILE_FIELDS,
    "duration": DoubleType(),
    "mic_duration": DoubleType(),
    "guide_from": StringType(),
    "stage": StringType(),
    "juben_title": StringType(),
    "is_win": BooleanType(),
    "click_page": StringType(),
    "click_tab": StringType(),
    "click_button": StringType(),
    "page_name": StringType(),
    "myself": BooleanType(),
    "target_uid": StringType(),
    "tab": StringType(),
    "rid": StringType(),
    "room_type": StringType(),
    "refer": StringType(),
    "game_type": StringType(),
    "msg_type": StringType(),
}

# `period` identifies the export an event arrived in, and `seq` breaks ties on event time.
EVENT_SCHEMA = StructType(
    [
        StructField(name, data_type)
        for name, data_type in {
            "seq": LongType(),
            "period": LongType(),
            **EVENT_FIELDS,
        }.items()
    ]
)

# For a given `seq`, a higher `delivery` indicates a newer version of the event.
LATE_EVENT_SCHEMA = StructType([*EVENT_SCHEMA, StructField("delivery", IntegerType())])
