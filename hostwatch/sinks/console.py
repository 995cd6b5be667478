"""Mirror rows to the driver's console, a bounded number per micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def show_batch(df: DataFrame, batch_id: int | None = None, rows: int = 20) -> None:
    """Print at most ``rows`` rows; only that many reach the driver."""
    if batch_id is not None:
        print(f"-- batch {batch_id}")
    df.show(rows, truncate=False)


def stream_console(df: DataFrame, output_mode: str = "append", rows: int = 20, trigger: dict | None = None):
    """Start a query that prints the first ``rows`` rows of each micro-batch.

    Spark's own console sink sends every row of a batch to the driver before
    it prints the first ones.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        # The order keeps the first rows first, and reads all partitions, without which stateful queries can't commit.
        show_batch(batch.orderBy(F.monotonically_increasing_id()), batch_id, rows)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(show)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
