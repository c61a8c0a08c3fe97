"""Conversion between the text forms of the ratings: block logs, postings and
triples, and the ratings CSV the similarity jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.functions.text import strip_ws
from cfspark.sources.block_log import quarantine_block_log_lines as block_quarantine
from cfspark.sources.block_log import read_block_log as parse_block_log
from cfspark.sources.files import write_csv, write_lines, write_ratings_csv
from cfspark.sources import piped_log
from cfspark.sources.piped_log import read_piped_log as parse_piped_log
from cfspark.sources.postings import item_postings, parse_item_postings as decode_postings
from cfspark.sources.postings import quarantine_posting_lines as posting_quarantine
from cfspark.sources.tables import read_table
from cfspark.sources.text_lines import read_text_lines
from cfspark.sources.triples import quarantine_rating_triples, read_rating_triples as decode_triples
from cfspark.sources.triples import triples_to_postings

# Origin of the block log's day numbers, as a UTC instant.
DEFAULT_LOG_ORIGIN = "1999-01-01 00:00:00"
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def read_block_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows of the whitespace block log with day, clock time and slot."""
    return parse_block_log(read_table(spark, tables_dir, "rating_log"))


def read_piped_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows of the pipe-separated block log."""
    return parse_piped_log(read_table(spark, tables_dir, "piped_log"))


def quarantine_block_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace-log lines that give no rating (other than headers), with the reason."""
    return block_quarantine(read_table(spark, tables_dir, "rating_log"))


def quarantine_piped_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipe-log lines that give no rating (other than headers), with the reason."""
    return piped_log.quarantine_piped_log_lines(read_table(spark, tables_dir, "piped_log"))


def load_exact_piped_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows of the pipe log's blocks whose stated count and lines are all right."""
    return piped_log.load_exact_piped_blocks(read_table(spark, tables_dir, "piped_log"))


def convert_block_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings file rows (user_id, item_id, rating) of the whitespace log."""
    return read_block_log(spark, tables_dir).select("user_id", "item_id", "rating")


def convert_piped_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings file rows of the pipe-separated log."""
    return read_piped_log(spark, tables_dir).select("user_id", "item_id", "rating")


def log_times(rows: DataFrame, origin: str = DEFAULT_LOG_ORIGIN) -> DataFrame:
    """UTC time of each parsed log row: origin + day days + clock time.

    NULL when the day is missing or the clock time is not a valid 24-hour
    'HH:mm:ss'.  Pure arithmetic on epoch seconds, so no time zone is involved.
    """
    origin_seconds = F.unix_seconds(F.to_timestamp(F.lit(origin + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    clock = strip_ws("time_of_day")
    valid = F.col("day").isNotNull() & F.coalesce(clock.rlike(CLOCK_PATTERN), F.lit(False))
    seconds = (
        origin_seconds
        + F.col("day").cast("long") * 86400
        + F.substring(clock, 1, 2).cast("long") * 3600
        + F.substring(clock, 4, 2).cast("long") * 60
        + F.substring(clock, 7, 2).cast("long")
    )
    epoch = F.when(valid, seconds)
    return rows.select("file_name", "line_no", F.timestamp_seconds(epoch).alias("rated_at"), epoch.alias("epoch_seconds"))


def log_time_to_epoch(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_LOG_ORIGIN) -> DataFrame:
    """Block-log day numbers and clock times as UTC timestamps and epoch seconds."""
    return log_times(read_block_log(spark, tables_dir), origin)


def parse_item_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings lines decoded back into rating rows."""
    return decode_postings(read_table(spark, tables_dir, "posting_lines"))


def quarantine_posting_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings lines that do not decode, with the reason."""
    return posting_quarantine(read_table(spark, tables_dir, "posting_lines"))


def export_item_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings re-keyed by item as postings lines."""
    return item_postings(read_table(spark, tables_dir, "ratings"))


def read_rating_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating rows of the headerless user,item,score lines."""
    return decode_triples(read_table(spark, tables_dir, "rating_triples"))


def map_triples_to_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user,item,score lines re-keyed by item as postings text."""
    return triples_to_postings(read_table(spark, tables_dir, "rating_triples"))


def run_convert_block_log_job(
    spark: SparkSession, log_path: str, output_path: str, quarantine_path: str = None, piped: bool = False
) -> None:
    """Read all log files under ``log_path`` in parallel and write the ratings
    CSV (header user_id,item_id,rating), replacing earlier output.  The rejected
    lines can be written next to it."""
    lines = read_text_lines(spark, log_path)
    rows = parse_piped_log(lines) if piped else parse_block_log(lines)
    write_ratings_csv(rows, output_path)
    if quarantine_path:
        rejected = piped_log.quarantine_piped_log_lines(lines) if piped else block_quarantine(lines)
        write_csv(rejected, quarantine_path)


def run_load_exact_blocks_job(
    spark: SparkSession, log_path: str, output_path: str, report_path: str, strict: bool = False
) -> None:
    """Write the ratings of a pipe log's exact blocks as CSV, and a report of the
    broken ones: file, header line, user, stated count and lines found.  With
    ``strict``, any broken block fails the job after the report is written."""
    lines = read_text_lines(spark, log_path)
    write_csv(piped_log.piped_log_blocks(lines).filter("not exact").drop("exact"), report_path)
    write_ratings_csv(piped_log.load_exact_piped_blocks(lines, strict), output_path)


def run_triples_job(spark: SparkSession, triples_path: str, ratings_out: str, quarantine_out: str) -> None:
    """Decode headerless triples files into a ratings CSV; undecodable lines go
    to a quarantine CSV with their id and text instead of failing the job."""
    lines = read_text_lines(spark, triples_path)
    write_ratings_csv(decode_triples(lines), ratings_out)
    write_csv(quarantine_rating_triples(lines), quarantine_out)


def run_map_triples_job(spark: SparkSession, triples_path: str, output_path: str) -> None:
    """The item-keyed mapper over text files: write postings lines."""
    write_lines(triples_to_postings(read_text_lines(spark, triples_path)), output_path)


def run_export_postings_job(spark: SparkSession, ratings: DataFrame, output_path: str) -> None:
    """Write ratings as headerless postings text, replacing earlier output."""
    write_lines(item_postings(ratings), output_path)


_DEC = "'^-?[0-9]+(\\.[0-9]+)?$'"

_PIPED_FIELDS_SQL = """
WITH split AS (
  SELECT *, list_transform(string_split(line, '|'), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS f FROM piped_log
),
marked AS (SELECT *, len(f) = 2 AND regexp_matches(f[1], '^[0-9]+$') AS header FROM split),
lines AS (
  SELECT *, max(CASE WHEN header THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no) AS header_line FROM marked
)"""

QUARANTINE_PIPED_LOG_LINES_SQL = _PIPED_FIELDS_SQL + f"""
SELECT * FROM (
  SELECT line_id, file_name, line_no, line, CASE
    WHEN f = [''] THEN 'blank' WHEN len(f) = 2 THEN 'bad_header' WHEN len(f) <> 4 THEN 'field_count'
    WHEN NOT (regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(f[2], {_DEC})) THEN 'bad_value'
    WHEN header_line IS NULL THEN 'no_user' END AS reason
  FROM lines WHERE NOT header
) WHERE reason IS NOT NULL
"""

LOAD_EXACT_PIPED_BLOCKS_SQL = _PIPED_FIELDS_SQL + """,
exact AS (
  SELECT file_name, header_line, max(CASE WHEN header THEN f[1] END) AS user_id FROM lines WHERE header_line IS NOT NULL
  GROUP BY 1, 2
  HAVING TRY_CAST(max(CASE WHEN header AND regexp_matches(f[2], '^[0-9]+$') THEN f[2] END) AS BIGINT) = count(*) - 1
    AND bool_and(header OR (len(f) = 4 AND regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(f[2], '^-?[0-9]+$')))
)
SELECT file_name, line_no, CAST(user_id AS BIGINT) AS user_id, CAST(f[1] AS BIGINT) AS item_id, CAST(f[2] AS DOUBLE) AS rating
FROM lines JOIN exact USING (file_name, header_line) WHERE NOT header
"""

PARSE_ITEM_POSTINGS_SQL = f"""
WITH t AS (SELECT line_id, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM posting_lines),
f AS (SELECT line_id, string_split(t, chr(9)) AS f FROM t),
p AS (SELECT line_id, f, CASE WHEN len(f) = 2 THEN string_split(f[2], ':') END AS p FROM f)
SELECT line_id, CAST(f[1] AS BIGINT) AS item_id, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS DOUBLE) AS rating
FROM p WHERE len(f) = 2 AND regexp_matches(f[1], '^[0-9]+$') AND len(p) = 2
  AND regexp_matches(p[1], '^[0-9]+$') AND regexp_matches(p[2], {_DEC})
"""

READ_RATING_TRIPLES_SQL = f"""
WITH f AS (
  SELECT line_id, list_transform(string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ','),
                                 lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS f
  FROM rating_triples
)
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS DOUBLE) AS rating
FROM f WHERE len(f) = 3 AND regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(f[2], '^[0-9]+$')
  AND regexp_matches(f[3], {_DEC})
"""

MAP_TRIPLES_TO_POSTINGS_SQL = """
WITH f AS (
  SELECT line_id, list_transform(string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ','),
                                 lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS f
  FROM rating_triples
)
SELECT line_id, f[2] || chr(9) || f[1] || ':' || f[3] AS line
FROM f WHERE len(f) = 3 AND regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(f[2], '^[0-9]+$')
"""

EXPORT_ITEM_POSTINGS_SQL = """
SELECT item_id, user_id,
  CAST(item_id AS VARCHAR) || chr(9) || CAST(user_id AS VARCHAR) || ':' ||
  CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) ELSE CAST(rating AS VARCHAR) END AS line
FROM ratings WHERE rating IS NOT NULL
"""

_BLOCK_LINES_SQL = """
WITH t AS (
  SELECT line_id, file_name, line_no, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM rating_log
),
c AS (
  SELECT *, string_split(t, '|') AS parts, regexp_split_to_array(t, '\\s+') AS f FROM t
),
h AS (
  SELECT *, (len(parts) = 2 AND regexp_matches(parts[1], '^[0-9]+$') AND regexp_matches(parts[2], '^[0-9]+$'))
            AS is_header
  FROM c
),
filled AS (
  SELECT *, max(CASE WHEN is_header THEN line_no END) OVER (
              PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hdr_line
  FROM h
),
blk AS (
  SELECT f1.*, CAST(hd.parts[1] AS BIGINT) AS user_id, TRY_CAST(hd.parts[2] AS BIGINT) AS n,
         f1.line_no - f1.hdr_line AS seq
  FROM filled f1 LEFT JOIN h hd ON hd.file_name = f1.file_name AND hd.line_no = f1.hdr_line
),
kinds AS (
  SELECT *, CASE
      WHEN is_header THEN 'header'
      WHEN hdr_line IS NULL OR seq < 1 OR (n IS NOT NULL AND seq > n) THEN 'outside_block'
      WHEN len(f) < 2 THEN 'short'
      WHEN NOT (regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(f[2], '^-?[0-9]+(\\.[0-9]+)?$')) THEN 'bad_value'
      ELSE 'rating' END AS kind
  FROM blk
)"""

READ_BLOCK_LOG_SQL = _BLOCK_LINES_SQL + """
SELECT file_name, line_no, user_id, CAST(f[1] AS BIGINT) AS item_id, CAST(f[2] AS DOUBLE) AS rating,
       CASE WHEN len(f) >= 3 AND regexp_matches(f[3], '^[0-9]{1,9}$') THEN CAST(f[3] AS INTEGER) END AS day,
       CASE WHEN len(f) >= 4 THEN f[4] END AS time_of_day, seq
FROM kinds WHERE kind = 'rating'
"""

CONVERT_BLOCK_LOG_SQL = _BLOCK_LINES_SQL + """
SELECT user_id, CAST(f[1] AS BIGINT) AS item_id, CAST(f[2] AS DOUBLE) AS rating FROM kinds WHERE kind = 'rating'
"""

QUARANTINE_BLOCK_LOG_LINES_SQL = _BLOCK_LINES_SQL + """
SELECT line_id, file_name, line_no, line, kind AS reason FROM kinds WHERE kind NOT IN ('header', 'rating')
"""

LOG_TIME_TO_EPOCH_SQL = _BLOCK_LINES_SQL + """,
r AS (
  SELECT file_name, line_no,
         CASE WHEN len(f) >= 3 AND regexp_matches(f[3], '^[0-9]{1,9}$') THEN CAST(f[3] AS BIGINT) END AS day,
         CASE WHEN len(f) >= 4 THEN regexp_replace(f[4], '^\\s+|\\s+$', '', 'g') END AS clock
  FROM kinds WHERE kind = 'rating'
),
e AS (
  SELECT file_name, line_no,
    CASE WHEN day IS NOT NULL AND regexp_matches(clock, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
         THEN 915148800 + day * 86400 + CAST(substr(clock, 1, 2) AS BIGINT) * 3600
              + CAST(substr(clock, 4, 2) AS BIGINT) * 60 + CAST(substr(clock, 7, 2) AS BIGINT) END AS epoch_seconds
  FROM r
)
SELECT file_name, line_no, to_timestamp(epoch_seconds) AS rated_at, epoch_seconds FROM e
"""

_PIPED_LINES_SQL = """
WITH c AS (
  SELECT file_name, line_no, list_transform(string_split(line, '|'), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS f
  FROM piped_log
),
h AS (SELECT *, (len(f) = 2 AND regexp_matches(f[1], '^[0-9]+$')) AS is_header FROM c),
filled AS (
  SELECT *, max(CASE WHEN is_header THEN line_no END) OVER (
              PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hdr_line
  FROM h
),
rows AS (
  SELECT x.*, CAST(hd.f[1] AS BIGINT) AS user_id
  FROM filled x JOIN h hd ON hd.file_name = x.file_name AND hd.line_no = x.hdr_line
  WHERE NOT x.is_header AND len(x.f) = 4 AND regexp_matches(x.f[1], '^[0-9]+$')
    AND regexp_matches(x.f[2], '^-?[0-9]+(\\.[0-9]+)?$')
)"""

READ_PIPED_LOG_SQL = _PIPED_LINES_SQL + """
SELECT file_name, line_no, user_id, CAST(f[1] AS BIGINT) AS item_id, CAST(f[2] AS DOUBLE) AS rating,
       CASE WHEN regexp_matches(f[3], '^[0-9]{1,9}$') THEN CAST(f[3] AS INTEGER) END AS day,
       f[4] AS time_of_day, line_no - hdr_line AS seq
FROM rows
"""

CONVERT_PIPED_LOG_SQL = _PIPED_LINES_SQL + """
SELECT user_id, CAST(f[1] AS BIGINT) AS item_id, CAST(f[2] AS DOUBLE) AS rating FROM rows
"""

QUARANTINE_POSTING_LINES_SQL = """
WITH t AS (SELECT line_id, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM posting_lines),
f AS (SELECT *, string_split(t, chr(9)) AS f FROM t),
p AS (SELECT *, CASE WHEN len(f) = 2 THEN string_split(f[2], ':') END AS p FROM f),
k AS (
  SELECT line_id, line, CASE
    WHEN t = '' THEN 'blank'
    WHEN len(f) <> 2 THEN 'no_tab'
    WHEN len(p) <> 2 THEN 'no_score'
    WHEN NOT (regexp_matches(f[1], '^[0-9]+$') AND regexp_matches(p[1], '^[0-9]+$')
              AND regexp_matches(p[2], '^-?[0-9]+(\\.[0-9]+)?$')) THEN 'bad_value' END AS reason
  FROM p
)
SELECT line_id, line, reason FROM k WHERE reason IS NOT NULL
"""
