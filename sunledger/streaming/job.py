"""Base class and helpers for streaming jobs: checkpointing, triggers and batch caching."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sunledger.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job that maintains the output table `name` and resumes from its checkpoint."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.table_path = warehouse.table_path(self.name)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the query's stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, every: str) -> StreamingQuery:
        """Start the query with a processing-time trigger. `every` is an interval such as `1 minute`."""
        return self._start(processingTime=every)

    def drain(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def _start(self, **trigger) -> StreamingQuery:
        checkpoint_path = self.warehouse.state_path(self.name, "checkpoint")
        return (
            self.writer()
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a `foreachBatch` writer that caches each batch so `handler` can read it several times."""

    def process_cached_batch(batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            handler(batch_df, batch_no)

    return stream_df.writeStream.foreachBatch(process_cached_batch)
