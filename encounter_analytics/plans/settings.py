"""Standing parameters of the scheduled report jobs, and where their tables live.

The scheduled jobs report on a fixed quarter, read ages as of a fixed date and
stamp streamed visits with a fixed ingest date, so that every run of a job over
the same tables gives the same answer. Callers of the report functions pass
their own values.
"""

from __future__ import annotations

import datetime as dt

# Inclusive ingest-date window of the quarterly reports.
REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2024, 3, 31)
# Date on which ages are taken.
AGE_AS_OF = dt.date(2024, 6, 15)
# Ingest date stamped on visits by the scheduled streaming ingest.
STREAM_INGEST_DATE = dt.date(2024, 6, 15)
# Boundary between the first and second runs of the restartable ingest.
RESTART_SPLIT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# The five largest doctors per faculty and three most used services per room.
TOP_DOCTORS = 5
TOP_SERVICES = 3


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet`` (one file or a folder of files)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_table_path(tables_dir: str, name: str) -> str:
    """A path a file stream can watch for the table, whether it is one file or a folder.

    A file stream needs a folder or a glob; the one-character class turns the
    table path into a glob that matches the file itself, or the folder and so
    every file in it.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
