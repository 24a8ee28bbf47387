"""Which file versions the log ingest loads, decided from a folder listing.

Ingest rules: a collector folder contributes the files directly inside it
whose names start with neither ``.`` nor ``_`` (hidden and temporary files)
and end with neither ``data.log`` nor ``log.log`` (live files still being
written).  A name is loaded once: the first version that arrives wins, and
later rewrites of the same name are ignored.  The day of a rotated file comes
from the ``YYYY-MM-DD`` in its name.

:func:`ingested_lines` gives, as a table, exactly the lines that the
incremental file ingest (:mod:`fleetlens.sources.ingest`) writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The date part of a rotated file name, e.g. data.log.2025-09-01.gz.
DAY_IN_NAME = r"(\d{4}-\d{2}-\d{2})"


def is_loadable_name(name: Column) -> Column:
    """Names the ingest loads: not hidden, not temporary, not a live file."""
    return ~(
        name.startswith(".") | name.startswith("_") | name.endswith("data.log") | name.endswith("log.log")
    )


def day_in_name(name: Column) -> Column:
    """The ``YYYY-MM-DD`` in a file name as a date, else null."""
    text = F.regexp_extract(name, DAY_IN_NAME, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def ingested_files(files: DataFrame) -> DataFrame:
    """The loaded version of every loadable name: the earliest arrival.

    Returns ``file_id, collector, file_name, log_date, arrival``.
    """
    direct = files.where(~F.col("is_dir") & ~F.col("name").contains("/") & is_loadable_name(F.col("name")))
    first = Window.partitionBy("collector", "name").orderBy("arrival", "file_id")
    return (
        direct.withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .select(
            "file_id",
            "collector",
            F.col("name").alias("file_name"),
            day_in_name(F.col("name")).alias("log_date"),
            "arrival",
        )
    )


def ingested_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the loaded file versions with their collector, name, day and arrival.

    The listing is joined to the lines on ``file_id``; the planner broadcasts
    the listing only when its measured size is under the broadcast threshold.
    """
    return lines.join(ingested_files(files), "file_id")
