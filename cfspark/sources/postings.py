"""Item postings: one rating per line written as ``ITEM<TAB>USER:SCORE``.

This is the item-keyed text form that the pair reducer consumes.  Decoding is
strict: a line, stripped of surrounding white space, must split on TAB into
exactly two fields, the item all digits and the second field splitting on
``:`` into an all-digit user and a decimal score.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfspark.functions.numeric import score_text
from cfspark.functions.text import all_digits, is_decimal, strip_ws


def classify_posting_lines(lines: DataFrame) -> DataFrame:
    """Decode every line; ``reason`` is NULL for good lines, else 'blank',
    'no_tab', 'no_score' or 'bad_value'."""
    t = strip_ws("line")
    fields = F.split(t, "\t")
    pair = F.split(F.get(fields, 1), ":")
    good = all_digits(F.get(fields, 0)) & all_digits(F.get(pair, 0)) & is_decimal(F.get(pair, 1))
    reason = (
        F.when(t == "", "blank")
        .when(F.size(fields) != 2, "no_tab")
        .when(F.size(pair) != 2, "no_score")
        .when(~good, "bad_value")
    )
    return lines.select(
        "line_id",
        "line",
        reason.alias("reason"),
        (F.get(fields, 0)).try_cast("long").alias("item_id"),
        (F.get(pair, 0)).try_cast("long").alias("user_id"),
        (F.get(pair, 1)).try_cast("double").alias("rating"),
    )


def parse_item_postings(lines: DataFrame) -> DataFrame:
    """Rating rows (line_id, item_id, user_id, rating) of the lines that decode."""
    return (
        classify_posting_lines(lines)
        .filter(F.col("reason").isNull() & F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
        .select("line_id", "item_id", "user_id", "rating")
    )


def quarantine_posting_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not decode, exactly as stored, with the reason."""
    decoded = classify_posting_lines(lines)
    bad = F.col("reason").isNotNull() | F.col("item_id").isNull() | F.col("user_id").isNull()
    return decoded.filter(bad).select("line_id", "line", F.coalesce("reason", F.lit("bad_value")).alias("reason"))


def item_postings(ratings: DataFrame) -> DataFrame:
    """Re-key ratings by item as postings lines; rows with a NULL score give none.

    Whole scores print without a decimal point, so decoding the lines gives
    back the same (item, user, score) multiset.
    """
    line = F.concat(
        F.col("item_id").cast("string"),
        F.lit("\t"),
        F.col("user_id").cast("string"),
        F.lit(":"),
        score_text("rating"),
    )
    return ratings.filter(F.col("rating").isNotNull()).select("item_id", "user_id", line.alias("line"))
