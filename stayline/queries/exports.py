"""Data quality checks to run on an archived export before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from stayline.queries.tables import table
from stayline.sources.csv_export import Export, pair_files

_PERIOD_FILES_CTE = r"""
files AS (
    SELECT file_name, file_name[:-5]::BIGINT AS period, header_line,
           coalesce([trim(name, '"') FOR name IN split(ltrim(header_line, chr(65279)), ',')], [])
               AS names
    FROM export_files WHERE regexp_full_match(file_name, '[0-9]{1,18}\.csv')
)"""

# CTEs for the period files, each line's validation status, and the valid rows (`export_events`).
EXPORT_CTES = rf"""{_PERIOD_FILES_CTE}, cut AS (
    SELECT *, [IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
              AS fields
    FROM export_lines JOIN files USING (file_name) WHERE header_line IS NOT NULL
), named AS (
    SELECT *, map(names, [IF(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, field)
                          FOR field IN list_resize(fields, len(names))]) AS v
    FROM cut
), judged AS (
    SELECT *, CASE
        WHEN line_text = '' THEN 'blank'
        WHEN len(fields) != len(names) THEN 'bad_width'
        WHEN list_contains(
            [regexp_full_match(x, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
                AND (x IS NULL OR try_cast(x AS TIMESTAMP) IS NOT NULL)
                FOR x IN [v['#event_time'], v['register_time']]]
            || [regexp_full_match(x, '-?\d{{1,9}}(\.0)?')
                FOR x IN [v['#screen_width'], v['#screen_height']]]
            || [regexp_full_match(x, '-?\d+(\.\d+)?') FOR x IN [v['#duration'], v['duration']]]
            || [lower(x) IN ('true', 'false') FOR x IN [v['is_win'], v['myself']]],
            false) THEN 'bad_value'
        ELSE 'good' END AS status
    FROM named
), export_events AS (
    SELECT line_id AS seq, period, v['#account_id'] AS account_id, v['#event_name'] AS event_name,
           try_cast(v['#event_time'] AS TIMESTAMP) AS event_time, v['#province'] AS province,
           v['#city'] AS city, v['#manufacturer'] AS manufacturer, v['#app_version'] AS app_version,
           v['#os'] AS os, v['#carrier'] AS carrier,
           try_cast(v['#screen_width'] AS INT) AS screen_width,
           try_cast(v['#screen_height'] AS INT) AS screen_height,
           v['#network_type'] AS network_type,
           try_cast(v['register_time'] AS TIMESTAMP) AS register_time, v['qudao'] AS channel,
           try_cast(v['#duration'] AS DOUBLE) AS duration,
           try_cast(v['duration'] AS DOUBLE) AS mic_duration, v['from'] AS guide_from,
           v['stage'] AS stage, v['juben_title'] AS juben_title,
           try_cast(v['is_win'] AS BOOLEAN) AS is_win, v['click_page'] AS click_page,
           v['click_tab'] AS click_tab, v['click_button'] AS click_button,
           v['page_name'] AS page_name, try_cast(v['myself'] AS BOOLEAN) AS myself,
           v['target_uid'] AS target_uid, v['tab'] AS tab, v['rid'] AS rid,
           v['room_type'] AS room_type, v['refer'] AS refer, v['game_type'] AS game_type,
           v['msg_type'] AS msg_type
    FROM judged WHERE status = 'good'
)"""


def _load_export(spark: SparkSession, sf_dir: str) -> Export:
    files_df, lines_df = (
        table(spark, sf_dir, name) for name in ("export_files", "export_lines")
    )
    return Export.from_tables(files_df, lines_df)


def csv_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse periods from the export's file names and pair each with its label period."""
    return pair_files(table(spark, sf_dir, "export_files"))


CSV_PERIODS_SQL = f"""WITH {_PERIOD_FILES_CTE}
SELECT file_name, period, (SELECT min(period) FROM files WHERE period > f.period) AS next_period
FROM files f"""


def csv_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing and unknown columns, and valid and malformed lines, for each period file."""
    return _load_export(spark, sf_dir).audit()


CSV_FILE_AUDIT_SQL = f"""WITH {EXPORT_CTES}, known AS (
    SELECT *, [name FOR name IN names IF name IN (
        '#account_id', '#event_name', '#event_time', '#province', '#city', '#manufacturer',
        '#app_version', '#os', '#carrier', '#screen_width', '#screen_height', '#network_type',
        'register_time', 'qudao', '#duration', 'duration', 'from', 'stage', 'juben_title', 'is_win',
        'click_page', 'click_tab', 'click_button', 'page_name', 'myself', 'target_uid', 'tab',
        'rid', 'room_type', 'refer', 'game_type', 'msg_type')] AS found
    FROM files
)
SELECT file_name, k.period, (32 - list_unique(found))::INT AS n_missing_columns,
       (len(k.names) - len(found))::INT AS n_unknown_columns, count(status) AS n_lines,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'bad_width') AS n_bad_width,
       count(*) FILTER (status = 'bad_value') AS n_bad_value,
       count(*) FILTER (status = 'good') AS n_good,
       count(*) FILTER (status = 'good' AND v['#account_id'] IS NULL) AS n_no_account,
       count(*) FILTER (status = 'good' AND v['#event_time'] IS NULL) AS n_no_time
FROM known k LEFT JOIN judged USING (file_name) GROUP BY ALL"""


def csv_malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw line that ingestion would reject, with the reason, for fixing upstream."""
    return _load_export(spark, sf_dir).malformed().withColumnRenamed("seq", "line_id")


CSV_MALFORMED_LINES_SQL = f"""WITH {EXPORT_CTES}
SELECT period, file_name, line_id, status AS problem, line_text
FROM judged WHERE status IN ('bad_width', 'bad_value')"""
