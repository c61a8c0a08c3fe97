"""The pipe-separated block log: headers ``USER|N`` and rating lines
``ITEM | SCORE | DAY | HH:mm:ss`` with uneven padding.

Each file is read on its own in line order.  A line is split on ``|`` and each
field stripped.  Two fields with an all-digit first field make a header that
sets the current user (its count is ignored).  Four fields make a rating line
of the current user, giving a row when the item is all digits and the score a
decimal number.  Lines before a file's first header give nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfspark.functions.text import all_digits, is_decimal, strip_ws
from cfspark.sources.forward_fill import DEFAULT_CHUNK_LINES, attach_latest_marker


def _parse(lines: DataFrame, *keep: str) -> DataFrame:
    """Split every line once: ``fields``, ``header`` (its line, user and count
    text, NULL on other lines) and, for rating lines, the typed values."""
    # The generator keeps the fields as a column, so that later steps do not
    # split the line again.
    split = F.split(strip_ws("line"), r"\s*\|\s*", -1)
    lines = lines.withColumn("fields", F.explode(F.array(split)))
    f1, f2, f3, f4 = (F.get("fields", i) for i in range(4))
    header = F.struct(F.col("line_no").alias("at"), f1.try_cast("long").alias("user_id"), f2.alias("stated"))
    return lines.select(
        "file_name",
        "line_no",
        *keep,
        "fields",
        F.when((F.size("fields") == 2) & all_digits(f1), header).alias("header"),
        ((F.size("fields") == 4) & all_digits(f1) & is_decimal(f2) & f1.try_cast("long").isNotNull()).alias("good"),
        f1.try_cast("long").alias("item_id"),
        f2.try_cast("double").alias("rating"),
        F.when(all_digits(f3) & (F.length(f3) <= 9), f3.try_cast("int")).alias("day"),
        f4.alias("time_of_day"),
    )


def read_piped_log(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Rating rows with day, clock time, distance from the header (``seq``) and source line."""
    parsed = _parse(lines).drop("fields").filter(F.col("header").isNotNull() | F.col("good"))
    filled = attach_latest_marker(parsed, "header", chunk_lines=chunk_lines)
    return filled.filter(F.col("header").isNull() & F.col("current").isNotNull()).select(
        "file_name",
        "line_no",
        F.col("current.user_id").alias("user_id"),
        "item_id",
        "rating",
        "day",
        "time_of_day",
        (F.col("line_no") - F.col("current.at")).alias("seq"),
    )


def quarantine_piped_log_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Lines that are neither headers nor give a rating, with the first reason
    that applies: blank, bad_header, field_count, bad_value or no_user."""
    parsed = _parse(lines, "line_id", "line").drop("item_id", "rating", "day", "time_of_day")
    n_fields = F.size("fields")
    reason = (
        F.when(F.col("header").isNotNull(), None)
        .when((n_fields == 1) & (F.get("fields", 0) == ""), "blank")
        .when(n_fields == 2, "bad_header")
        .when(n_fields != 4, "field_count")
        .when(~F.col("good"), "bad_value")
        .when(F.col("current").isNull(), "no_user")
    )
    filled = attach_latest_marker(parsed, "header", chunk_lines=chunk_lines)
    return filled.select("line_id", "file_name", "line_no", "line", reason.alias("reason")).filter("reason is not null")


def _in_blocks(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """All lines from each file's first header on, with their header and whether they suit an exact block."""
    whole = F.coalesce(F.get("fields", 1).rlike(r"^-?[0-9]+\z"), F.lit(False))
    parsed = _parse(lines).withColumn("whole", F.col("good") & whole).drop("fields", "day", "time_of_day")
    filled = attach_latest_marker(parsed, "header", chunk_lines=chunk_lines).filter(F.col("current").isNotNull())
    return filled.withColumn("header_line", F.col("current.at"))


def piped_log_blocks(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per header: file_name, header_line, user_id, ``stated`` (its count
    as written), ``n_lines`` (lines up to the next header) and ``exact``.

    A block is exact when the stated count is right and every line of it has
    four fields, with an item id and a whole score.
    """
    body = F.col("header").isNull()
    blocks = _in_blocks(lines, chunk_lines).groupBy("file_name", "header_line").agg(
        F.max("header").alias("of"), F.count_if(body).alias("n_lines"), F.count_if(body & F.col("whole")).alias("n_whole")
    )
    stated = F.when(all_digits("of.stated"), F.col("of.stated").try_cast("long"))
    exact = (stated == F.col("n_lines")) & (F.col("n_whole") == F.col("n_lines")) & F.col("of.user_id").isNotNull()
    return blocks.select(
        "file_name", "header_line", "of.user_id", "of.stated", "n_lines", F.coalesce(exact, F.lit(False)).alias("exact")
    )


def load_exact_piped_blocks(lines: DataFrame, strict: bool = False, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Rating rows of exact blocks only: (file_name, line_no, user_id, item_id, rating).

    With ``strict``, a broken block anywhere fails the load with a ValueError
    that names one of them.
    """
    blocks = piped_log_blocks(lines, chunk_lines)
    if strict:
        broken = blocks.filter(~F.col("exact")).first()
        if broken is not None:
            raise ValueError(
                f"{broken.file_name}, line {broken.header_line}: user {broken.user_id} states "
                f"{broken.stated!r} ratings, and the block has {broken.n_lines} lines or a bad one"
            )
    exact = blocks.filter("exact").select("file_name", "header_line", "user_id")
    rows = _in_blocks(lines, chunk_lines).filter(F.col("header").isNull())
    return rows.join(exact, ["file_name", "header_line"]).select("file_name", "line_no", "user_id", "item_id", "rating")
