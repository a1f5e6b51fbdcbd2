"""Runs a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from linefill.storage.outputs import Outputs
from linefill.storage.scratch import scratch_scope


def catch_up(
    stream: DataFrame,
    outputs: Outputs,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Resume from the checkpoint in ``outputs``, call ``batch_handler`` on each available micro-batch, then stop."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch, batch_id)

    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{outputs.folder}/checkpoint"
    ).start().awaitTermination()
