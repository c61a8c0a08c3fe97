"""The whitespace block log: a header ``USER|N`` followed by N rating lines
``ITEM SCORE DAY HH:mm:ss`` separated by tabs or runs of spaces.

Rules (applied to each file on its own, lines in line order, each line
stripped of surrounding white space):

* a valid header splits on ``|`` into exactly two all-digit fields;
* every valid header starts a block whose slots are the next N lines of any
  kind, cut short by the next valid header or the end of the file;
* a slot line gives a rating when, split on white space, it has at least two
  fields, the first all digits (item) and the second a decimal number;
* everything else gives no rating and can be listed with its reason by
  :func:`quarantine_block_log_lines`.

The input is a table of numbered lines (``file_name``, ``line_no``, ``line``,
``line_id``), for example from :func:`cfspark.sources.read_text_lines` or a
parquet copy of the log.  Parsing runs in parallel over chunks of lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfspark.functions.text import all_digits, is_decimal, split_ws, strip_ws
from cfspark.sources.forward_fill import DEFAULT_CHUNK_LINES, attach_latest_marker

_MAX_LONG = 9223372036854775807


def classify_block_log(
    lines: DataFrame,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    keep_text: bool = False,
    candidates_only: bool = False,
) -> DataFrame:
    """Classify every line: ``kind`` is 'header', 'rating', 'outside_block',
    'short' or 'bad_value', with the parsed fields of rating lines.

    Slots are found from line numbers alone, so with ``candidates_only`` the
    lines that can never give a rating are dropped before the shuffle.
    """
    # The generator keeps the split fields as columns, so that no later filter
    # or expression strips and splits the line again.
    lines = lines.withColumn("_text", strip_ws("line"))
    split = F.struct(F.split("_text", r"\|").alias("piped"), split_ws("_text").alias("spaced"))
    lines = lines.withColumn("_split", F.explode(F.array(split)))
    parts, fields = F.col("_split.piped"), F.col("_split.spaced")
    header = (F.size(parts) == 2) & all_digits(F.get(parts, 0)) & all_digits(F.get(parts, 1))
    f1, f2, f3, f4 = (F.get(fields, i) for i in range(4))
    cols = [
        "file_name",
        "line_no",
        "line_id",
        F.when(
            header,
            F.struct(
                F.col("line_no").alias("at"),
                (F.get(parts, 0)).try_cast("long").alias("user_id"),
                F.coalesce((F.get(parts, 1)).try_cast("long"), F.lit(_MAX_LONG)).alias("n"),
            ),
        ).alias("_header"),
        header.alias("_is_header"),
        (F.size(fields) >= 2).alias("_long_enough"),
        (all_digits(f1) & is_decimal(f2)).alias("_good"),
        F.when(all_digits(f1), f1.try_cast("long")).alias("item_id"),
        F.when(is_decimal(f2), f2.try_cast("double")).alias("rating"),
        F.when(all_digits(f3) & (F.length(f3) <= 9), f3.cast("int")).alias("day"),
        f4.alias("time_of_day"),
    ]
    if keep_text:
        cols.append("line")
    parsed = lines.select(*cols)
    if candidates_only:
        parsed = parsed.filter(F.col("_is_header") | (F.col("_long_enough") & F.col("_good")))
    filled = attach_latest_marker(parsed, "_header", chunk_lines=chunk_lines, out="_block")
    seq = F.col("line_no") - F.col("_block.at")
    in_slot = F.coalesce((seq >= 1) & (seq <= F.col("_block.n")), F.lit(False))
    kind = (
        F.when(F.col("_is_header"), "header")
        .when(~in_slot, "outside_block")
        .when(~F.col("_long_enough"), "short")
        .when(~F.col("_good") | F.col("item_id").isNull() | F.col("rating").isNull(), "bad_value")
        .otherwise("rating")
    )
    return (
        filled.withColumn("kind", kind)
        .withColumn("user_id", F.col("_block.user_id"))
        .withColumn("seq", F.when(in_slot, seq))
        .drop("_header", "_block", "_is_header", "_long_enough", "_good")
    )


def read_block_log(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Rating rows of the block log with their day, clock time, slot number and
    source line.  Repeated ratings are kept."""
    return classify_block_log(lines, chunk_lines, candidates_only=True).filter(F.col("kind") == "rating").select(
        "file_name",
        "line_no",
        "user_id",
        "item_id",
        "rating",
        "day",
        "time_of_day",
        "seq",
    )


def quarantine_block_log_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every line that is neither a valid header nor a rating, with the reason:
    'outside_block', 'short' or 'bad_value'."""
    return (
        classify_block_log(lines, chunk_lines, keep_text=True)
        .filter(~F.col("kind").isin("header", "rating"))
        .select("line_id", "file_name", "line_no", "line", F.col("kind").alias("reason"))
    )
