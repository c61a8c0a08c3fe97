"""Declared schemas of every table the library reads or writes.

Readers always pass one of these instead of inferring types, which costs an
extra scan and can guess differently from file to file.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per rating: the sparse user x item matrix.
RATINGS = _schema(("user_id", LongType()), ("item_id", LongType()), ("rating", DoubleType()))

# Held-out ratings used only for evaluation.
HELDOUT_RATINGS = RATINGS

# The timestamped rating feed as it arrives.
RATING_EVENTS = _schema(
    ("event_id", LongType()),
    ("UserID", LongType()),
    ("ItemID", LongType()),
    ("Rating", DoubleType()),
    ("Timestamp", StringType()),
    ("arrived_at", TimestampType()),
)

# Raw lines of a text file, numbered within their file.
LOG_LINES = _schema(
    ("line_id", LongType()),
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# Numbered lines without a file name (postings and rating triples).
NUMBERED_LINES = _schema(("line_id", LongType()), ("line", StringType()))

# A neighbour graph: user1 receives recommendations from user2.
NEIGHBORS = _schema(("user1", LongType()), ("user2", LongType()), ("similarity", DoubleType()))

# The latest valid rating of each user and item, with the event that gave it.
CURRENT_RATINGS = _schema(
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("rating", DoubleType()),
    ("rated_at", TimestampType()),
    ("event_id", LongType()),
)

# Events and a sketch of the distinct users per day.
DAILY_RATERS = _schema(("day", DateType()), ("n_events", LongType()), ("users", BinaryType()))

# Recommendations as written to CSV.
RECOMMENDATIONS = _schema(
    ("user_id", LongType()), ("item_id", LongType()), ("predicted_score", DoubleType())
)

# Parsed block-log rows.
RATING_LOG_ROWS = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("rating", DoubleType()),
    ("day", IntegerType()),
    ("time_of_day", StringType()),
    ("seq", LongType()),
)

# The timestamped ratings CSV of the factorisation job.
TIMED_RATINGS_CSV = _schema(
    ("UserID", LongType()),
    ("ItemID", LongType()),
    ("Rating", DoubleType()),
    ("Timestamp", StringType()),
)

TABLE_SCHEMAS = {
    "ratings": RATINGS,
    "heldout_ratings": HELDOUT_RATINGS,
    "rating_events": RATING_EVENTS,
    "rating_log": LOG_LINES,
    "piped_log": LOG_LINES,
    "posting_lines": NUMBERED_LINES,
    "saved_neighbors": NEIGHBORS,
    "rating_triples": NUMBERED_LINES,
}

__all__ = [
    "RATINGS",
    "HELDOUT_RATINGS",
    "RATING_EVENTS",
    "LOG_LINES",
    "NUMBERED_LINES",
    "NEIGHBORS",
    "CURRENT_RATINGS",
    "DAILY_RATERS",
    "RECOMMENDATIONS",
    "RATING_LOG_ROWS",
    "TIMED_RATINGS_CSV",
    "TABLE_SCHEMAS",
]
