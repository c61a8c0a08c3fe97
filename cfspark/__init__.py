"""cfspark: user-based collaborative filtering on Spark DataFrames.

The package turns raw rating logs into typed rating tables, profiles and
cleans them, finds similar users with three cosine variants, recommends
unseen items from each user's nearest neighbours, trains matrix-factorisation
models and measures recommendation quality.  Every operator is a lazy
DataFrame-to-DataFrame function; jobs in :mod:`cfspark.plans` wire them to
input and output paths.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "schemas"]
