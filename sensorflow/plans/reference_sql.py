"""Shared pieces of the reference SQL that restates what the jobs return.

The reference SQL runs on DuckDB over the raw tables registered as views
under their own names, independently of Spark.  It spells the reading-line
rules out once more (split, trim, integer and number patterns) so a
mistake in the Spark expressions shows up as a difference.  The pieces here
are common table expressions; each jobs module composes its statements
from them.
"""

# Trim characters up to U+0020 at both ends of a field.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_TS_PATTERN = r"[+-]?[0-9]+"
_TEMP_PATTERN = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def _parse_ctes(prefix: str, source: str, keys: str, line: str) -> str:
    """CTEs ``<prefix>_classified`` (every line with its reason) and
    ``<prefix>_readings`` (valid lines, typed) over ``source``."""
    return f"""
{prefix}_fields AS (
  SELECT {keys}, {line} AS line,
         string_split(regexp_replace({line}, ',+$', ''), ',') AS parts
  FROM {source}),
{prefix}_trimmed AS (
  SELECT {keys}, line, len(parts) AS n_fields,
         {_TRIM.format(x='parts[1]')} AS f1,
         {_TRIM.format(x='parts[2]')} AS f2,
         {_TRIM.format(x='parts[3]')} AS f3
  FROM {prefix}_fields),
{prefix}_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f2, '{_TS_PATTERN}') THEN TRY_CAST(f2 AS BIGINT) END AS ts,
    CASE WHEN regexp_full_match(f3, '{_TEMP_PATTERN}') THEN TRY_CAST(f3 AS DOUBLE) END AS temp
  FROM {prefix}_trimmed),
{prefix}_classified AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null_value'
                 WHEN n_fields < 3 THEN 'too_few_fields'
                 WHEN ts IS NULL THEN 'bad_timestamp'
                 WHEN temp IS NULL THEN 'bad_temperature' END AS reason
  FROM {prefix}_typed),
{prefix}_readings AS (
  SELECT {keys}, f1 AS id, ts AS "timestamp", temp AS temperature
  FROM {prefix}_classified WHERE reason IS NULL)"""


# Distinct topic records, then ``topic_classified`` / ``topic_readings``
# with columns partition, offset, arrived, id, timestamp, temperature.
TOPIC_READINGS_CTE = """WITH topic_records AS (
  SELECT partition, "offset", min("timestamp") AS arrived, min(value) AS value
  FROM sensor_topic GROUP BY partition, "offset"),""" + _parse_ctes(
    "topic", "topic_records", 'partition, "offset", arrived', "decode(value)")

# Distinct file lines, then ``file_classified`` / ``file_readings`` with
# columns path, line_no, id, timestamp, temperature.
FILE_READINGS_CTE = """WITH file_records AS (
  SELECT path, line_no, min(value) AS value FROM sensor_files GROUP BY path, line_no),""" + _parse_ctes(
    "file", "file_records", "path, line_no", "value")

# Events read as readings (skip nulls, rows equal in every column once).
EVENT_READINGS_CTE = """WITH event_rows AS (
  SELECT DISTINCT * FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL),
event_readings AS (
  SELECT event_id AS seq, 'sensor_' || CAST(user_id AS VARCHAR) AS id,
         CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS "timestamp", value AS temperature,
         ts, event_type, props, user_id
  FROM event_rows)"""

# Tokens of prose lines: path, line_no, position, token.
TOKENS_CTE = """WITH pieces AS (
  SELECT path, line_no, value,
         CASE WHEN value = '' THEN [''::VARCHAR]
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM prose_lines),
tokens AS (
  SELECT path, line_no, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position, unnest(parts) AS token
  FROM pieces)"""


def nan_min(x: str, over: str = "") -> str:
    """Minimum that is NaN when any value is NaN (DuckDB skips NaN in min)."""
    return (f"CASE WHEN bool_or(isnan({x})){over} THEN CAST('NaN' AS DOUBLE) "
            f"ELSE min({x}){over} END")
