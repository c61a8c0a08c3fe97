"""Headerless ``USER,ITEM,SCORE`` lines of the converted ratings file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cfspark.functions.text import all_digits, is_decimal, strip_ws


def _fields(line_col="line"):
    return F.transform(F.split(strip_ws(line_col), ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))


def classify_rating_triples(lines: DataFrame) -> DataFrame:
    """Decode every line; ``decoded`` tells whether it gives a rating row."""
    f = _fields()
    u, i, s = F.get(f, 0), F.get(f, 1), F.get(f, 2)
    ok = (F.size(f) == 3) & all_digits(u) & all_digits(i) & is_decimal(s)
    return lines.select(
        "line_id",
        "line",
        u.try_cast("long").alias("user_id"),
        i.try_cast("long").alias("item_id"),
        F.when(ok, s.try_cast("double")).alias("rating"),
        ok.alias("_ok"),
    ).withColumn("decoded", F.col("_ok") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).drop("_ok")


def read_rating_triples(lines: DataFrame) -> DataFrame:
    """Typed rating rows (line_id, user_id, item_id, rating) of the decoding lines.

    Header lines, blank lines, lines with another field count and bad values
    give no row; :func:`quarantine_rating_triples` lists them instead of
    failing the job.
    """
    return classify_rating_triples(lines).filter("decoded").select("line_id", "user_id", "item_id", "rating")


def quarantine_rating_triples(lines: DataFrame) -> DataFrame:
    """The lines that do not decode, with their id and text."""
    return classify_rating_triples(lines).filter(~F.col("decoded")).select("line_id", "line")


def triples_to_postings(lines: DataFrame) -> DataFrame:
    """The item-keyed mapper: ``u,i,s`` becomes ``i<TAB>u:s``.

    Lines with exactly three fields whose user and item are all digits are
    re-keyed; the score text is copied as it is (stripped), not validated.
    """
    f = _fields()
    u, i, s = F.get(f, 0), F.get(f, 1), F.get(f, 2)
    ok = (F.size(f) == 3) & all_digits(u) & all_digits(i)
    return lines.filter(ok).select("line_id", F.concat(i, F.lit("\t"), u, F.lit(":"), s).alias("line"))
