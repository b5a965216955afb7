"""Built-in queries. Each takes a SparkSession and a snapshot directory and returns a DataFrame.

Queries that write use a new scratch directory and read their result back from it; the snapshot
is never modified. Each module has a companion `_sql` module with equivalent DuckDB SQL, which
the tests use as the reference implementation.
"""

from datetime import UTC, date, datetime

from accesslens.operators.entries import LoadRules

# Fixed run date and time used by the queries.
TODAY = date(2025, 3, 1)
NOW = datetime(2025, 3, 1, 6, 30, tzinfo=UTC)
# Year range that a snapshot's store is configured for.
RULES = LoadRules(years=(2024, 2027))
