"""Print results to the console."""

import json

from pyspark.sql import DataFrame

ALL_ROWS = 0


def show(df: DataFrame, num_rows: int = ALL_ROWS) -> None:
    """Print all rows as JSON Lines, fetching one partition at a time, or only the first ``num_rows`` as a table."""
    if num_rows:
        df.show(num_rows, truncate=False)
        return
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), ensure_ascii=False, default=str))


def show_batch(batch_df: DataFrame, batch_id: int, num_rows: int = ALL_ROWS) -> None:
    """Print a micro-batch's ID, row count and rows.

    Spark's console sink collects the whole batch to the driver and then prints only its first rows. This holds at
    most one partition at a time. All rows are computed regardless of how many are printed, so that state is committed.
    """
    batch_df.persist()
    try:
        print(f"Batch {batch_id}: {batch_df.count()} rows")
        show(batch_df, num_rows)
    finally:
        batch_df.unpersist()
