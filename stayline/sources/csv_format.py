"""Parsing of raw export file names, headers and lines.

Spark's CSV reader maps columns by position across all files and reports neither blank lines nor why
a line was rejected. Export columns vary between files, so lines are read as text and parsed against
their own file's header. A single query plan then handles any number of different headers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract, regexp_replace
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, TimestampNTZType

from stayline.functions.sql import any_of, is_one_of, text
from stayline.schema import EVENT_FIELDS

PERIOD_FILE = r"\A([0-9]{1,18})\.csv"

BYTE_ORDER_MARK = "\ufeff"

# Field values parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Maps event columns to CSV header names. The analytics SDK prefixes its built-in fields with "#".
HEADER_NAMES = {name: name for name in EVENT_FIELDS} | {
    "account_id": "#account_id",
    "event_name": "#event_name",
    "event_time": "#event_time",
    "province": "#province",
    "city": "#city",
    "manufacturer": "#manufacturer",
    "app_version": "#app_version",
    "os": "#os",
    "carrier": "#carrier",
    "screen_width": "#screen_width",
    "screen_height": "#screen_height",
    "network_type": "#network_type",
    "channel": "qudao",
    "duration": "#duration",
    "mic_duration": "duration",
    "guide_from": "from",
}

# Line validation statuses, in evaluation order.
LINE_STATUSES = ("blank", "bad_width", "bad_value", "good")

# Accepted formats for each data type. Spark's built-in casts are much more permissive.
_TYPE_PATTERNS = {
    TimestampNTZType(): r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?",
    IntegerType(): r"[+-]?\d+(\.0)?",
    DoubleType(): r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
    BooleanType(): r"(?i:true|false)",
}

# Matches one field and its trailing comma. Quoting can only begin at the start of a field.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'

# Sentinel field that cannot occur in a line, appended to verify that the whole line was split.
_END_MARK = "chr(10)"


def _split_fields_sql(line: str) -> str:
    """Return SQL for a line's still-quoted fields, plus the sentinel if the quoting is valid."""
    terminated_sql = f"{line} || ',' || {_END_MARK}"
    regex_split_sql = (
        f"regexp_extract_all({terminated_sql} || ',', {text(_FIELD_PATTERN)})"
    )
    return f"""IF(contains({line}, '"'), {regex_split_sql}, split({terminated_sql}, ','))"""


def _unquote_sql(field: str) -> str:
    unquoted_sql = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted_sql}, {field})"""


def _cast_sql(value: str, column: str) -> str:
    """Return SQL that casts a value to its column's type, or to null if missing or invalid."""
    data_type = EVENT_FIELDS[column]
    if data_type not in _TYPE_PATTERNS:
        return value
    input_sql = f"try_cast({value} AS DOUBLE)" if data_type == IntegerType() else value
    pattern = text(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    return f"IF({value} RLIKE {pattern}, try_cast({input_sql} AS {data_type.simpleString()}), NULL)"


def filter_period_files(listing: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` matches ``<number>.csv`` and add the number as ``period``."""
    pattern = PERIOD_FILE + r"\z"
    period = regexp_extract("file_name", pattern, 1).try_cast("long")
    return listing.withColumn("period", period).where("period IS NOT NULL")


def parse_headers(files: DataFrame) -> DataFrame:
    """Parse ``header_line`` into ``width``, column positions and missing/unknown column counts."""
    expected_sql = f"array({', '.join(map(text, HEADER_NAMES.values()))})"
    names_sql = "slice(fields, 1, greatest(size(fields) - 1, 0))"
    return (
        files.withColumn(
            "header_line", regexp_replace("header_line", f"^{BYTE_ORDER_MARK}", "")
        )
        .selectExpr("*", f"{_split_fields_sql('header_line')} AS fields")
        .selectExpr(
            "*",
            f"coalesce(transform({names_sql}, f -> {_unquote_sql('f')}), array()) AS names",
        )
        .selectExpr(
            *files.columns,
            "size(names) AS width",
            f"transform({expected_sql}, name -> int(array_position(names, name)) - 1) AS positions",
            f"size(array_except({expected_sql}, names)) AS n_missing_columns",
            f"size(filter(names, n -> NOT array_contains({expected_sql}, n))) AS n_unknown_columns",
        )
    )


def _prevent_filter_pushdown(expression: str) -> str:
    """Wrap an expression to block predicate pushdown, which would re-evaluate it in each filter."""
    return f"explode(array({expression}))"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the typed event columns to lines joined with their header metadata."""
    null_tokens = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    is_short = f"octet_length(f) <= {max(map(len, null_tokens))}"
    value_sql = f"IF(f = '' OR {is_short} AND {is_one_of('f', null_tokens)}, NULL, {_unquote_sql('f')})"
    values_sql = (
        f"transform(transform(positions, at -> get(fields, at)), f -> {value_sql})"
    )
    has_valid_width = f"get(fields, width) = {_END_MARK}"

    raw_values = {
        name: f"get(texts, {index})" for index, name in enumerate(HEADER_NAMES)
    }
    has_cast_failure = any_of(
        f"{name} IS NULL AND {raw_values[name]} IS NOT NULL"
        for name, data_type in EVENT_FIELDS.items()
        if data_type in _TYPE_PATTERNS
    )
    status_sql = f"""CASE WHEN line_text = '' THEN 'blank' WHEN texts IS NULL THEN 'bad_width'
                      WHEN {has_cast_failure} THEN 'bad_value' ELSE 'good' END"""
    return (
        lines.selectExpr("*", f"{_split_fields_sql('line_text')} AS fields")
        .selectExpr(
            "*",
            f"{_prevent_filter_pushdown(f'IF({has_valid_width}, {values_sql}, NULL)')} AS texts",
        )
        .selectExpr(
            "*",
            *(
                f"{_cast_sql(value, name)} AS {name}"
                for name, value in raw_values.items()
            ),
        )
        .selectExpr(
            *lines.columns,
            f"{_prevent_filter_pushdown(status_sql)} AS status",
            *HEADER_NAMES,
        )
    )
