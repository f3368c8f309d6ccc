"""Entry points for every job and report, taking a SparkSession and a folder of Parquet exports.

They need no existing warehouse and share no state. Reports are lazy plans over the exports. Jobs
run on an empty warehouse in the shared checkpoint directory and return the table they wrote.

The ``sql`` folder holds DuckDB reference implementations of most queries, which the tests compare
against.
"""

from datetime import date

from martspark.settings import Settings

# Dates of the last delivery in the exports and of the previous load. Queries can override them.
DEFAULTS = Settings(as_of=date(2026, 8, 15))
PREVIOUS_LOAD = date(2026, 8, 11)
