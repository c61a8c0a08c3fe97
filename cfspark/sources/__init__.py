"""Readers and writers: parquet tables, raw text logs, postings, triples and CSV files."""

from cfspark.sources.block_log import (
    classify_block_log,
    quarantine_block_log_lines,
    read_block_log,
)
from cfspark.sources.files import (
    read_neighbors_csv,
    read_ratings_csv,
    read_recommendations_csv,
    read_timed_ratings_csv,
    write_csv,
    write_lines,
    write_neighbors_csv,
    write_ratings_csv,
    write_recommendations_csv,
)
from cfspark.sources.piped_log import read_piped_log
from cfspark.sources.postings import (
    classify_posting_lines,
    item_postings,
    parse_item_postings,
    quarantine_posting_lines,
)
from cfspark.sources.tables import read_table, table_path
from cfspark.sources.text_lines import read_text_lines
from cfspark.sources.triples import (
    classify_rating_triples,
    quarantine_rating_triples,
    read_rating_triples,
    triples_to_postings,
)

__all__ = [
    "classify_block_log",
    "classify_posting_lines",
    "classify_rating_triples",
    "item_postings",
    "parse_item_postings",
    "quarantine_block_log_lines",
    "quarantine_posting_lines",
    "quarantine_rating_triples",
    "read_block_log",
    "read_neighbors_csv",
    "read_piped_log",
    "read_rating_triples",
    "read_ratings_csv",
    "read_recommendations_csv",
    "read_table",
    "read_text_lines",
    "read_timed_ratings_csv",
    "table_path",
    "triples_to_postings",
    "write_csv",
    "write_lines",
    "write_neighbors_csv",
    "write_ratings_csv",
    "write_recommendations_csv",
]
