"""Run a streaming query that merges each micro-batch into persisted tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wikiops.sinks.output import Output


def run_micro_batches(
    stream: DataFrame,
    merge_batch: Callable[[DataFrame], None],
    job_output: Output,
    every: str | None = None,
) -> None:
    """Call `merge_batch` on each micro-batch of `stream`, checkpointing to `job_output`.

    Blocks until all available input is processed or, if `every` is set, until the query is stopped.
    """

    def merge_cached_batch(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        try:
            merge_batch(batch)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(merge_cached_batch)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    triggered_writer.start(
        checkpointLocation=job_output.folder("progress")
    ).awaitTermination()
