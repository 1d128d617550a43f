"""Split a backlog of updates into loads to be merged sequentially."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, ntile

from platewatch.storage.workspace import materialize


def split_by_sequence(updates: DataFrame, num_loads: int = 2) -> list[DataFrame]:
    """Split updates into equal-width, ascending `update_seq` ranges. Each filter is pushed down to the scan."""
    min_seq, max_seq = updates.agg(F.min("update_seq"), F.max("update_seq")).first()
    if min_seq is None:
        return []
    step = (max_seq - min_seq) // num_loads + 1
    starts = range(min_seq, max_seq + 1, step)
    return [
        updates.filter(col("update_seq").between(start, min(start + step - 1, max_seq)))
        for start in starts
    ]


def split_by_arrival(updates: DataFrame, num_loads: int = 2) -> list[DataFrame]:
    """Split updates into loads of complete daily batches, ordered by each batch's latest `received_at`.

    The batch list has one row per day, so it is small enough for an unpartitioned window and a broadcast join.
    """
    batches = updates.groupBy("batch_date").agg(F.max("received_at").alias("arrived"))
    numbered = materialize(
        batches.withColumn(
            "load", ntile(num_loads).over(Window.orderBy("arrived", "batch_date"))
        )
    )
    return [
        updates.join(
            broadcast(numbered.filter(col("load") == load_number)), "batch_date", "semi"
        )
        for load_number in range(1, num_loads + 1)
    ]
