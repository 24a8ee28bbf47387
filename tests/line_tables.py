"""Small tables of log lines for tests."""


def lines_df(spark, values, file_id=1):
    """A line table from texts, one file, offsets by position."""
    rows = [(file_id, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_id bigint, line_offset bigint, value string")
