"""Run a streaming query in versioned micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# State has a row per person and is never evicted, so use RocksDB to keep it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream_df: DataFrame, apply_batch: Callable[[DataFrame, int], object], folder: str
) -> None:
    """Call ``apply_batch`` with each available micro-batch and its version, blocking until all are processed.

    Versions start at 1; version 0 is reserved for the initial state. If ``stream_df`` is an aggregation,
    each batch contains the current values of the keys it updated.
    """
    with _use_state_store_defaults(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id + 1))
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options. A streaming query copies its config at startup."""
    missing_defaults = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_defaults:
            spark.conf.unset(key)
