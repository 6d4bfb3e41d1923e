"""Helpers for writing streams to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from raincheck.primitives.pruning import prune_by_day
from raincheck.sources.scratch import releasing_scratch
from raincheck.sources.tables import BATCH_TAG, PROGRESS_FOLDER, Table


def foreach_batch(
    stream: DataFrame,
    target: Table,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Call ``write_batch(batch_df, tag)`` for each micro-batch. Its last write must go to ``target`` with that tag.

    The streaming checkpoint is stored in the target's directory so the two stay together. Scratch data is deleted
    after each batch.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"{BATCH_TAG}{batch_id}"
        if tag in target.tags():
            # The batch was committed before a restart, but must still be evaluated for Spark to update its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with releasing_scratch(batch_df.sparkSession):
                write_batch(batch_df, tag)

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target.path}/{PROGRESS_FOLDER}")
        .foreachBatch(write_if_uncommitted)
    )


def read_batch_days(
    batch_df: DataFrame, table: Table, day_col: str = "day"
) -> DataFrame:
    """Read the table's rows for the days present in the batch."""
    return prune_by_day(table.read(), batch_df, day_col)


def read_batch_seq_range(batch_df: DataFrame, table: Table) -> DataFrame:
    """Read the table's rows within the batch's ``seq`` range. Older files are skipped using min/max statistics."""
    min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
    return table.read().filter(F.col("seq").between(F.lit(min_seq), F.lit(max_seq)))


def catch_up(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
