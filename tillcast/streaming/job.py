"""Base class for streaming jobs, handling checkpointing and query startup."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.functions.literals import create_empty_df
from tillcast.runtime import SHUFFLE_PARTITIONS_KEY, clone_session, compute_task_count
from tillcast.sources.keyed_table import KeyedTable
from tillcast.streaming.sources import replay

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_STORE_DEFAULTS = {
    STATE_STORE_PROVIDER_KEY: ROCKSDB_STATE_STORE,
    # Tracking the state row count would cost an extra RocksDB lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
MIN_ROWS_PER_STATE_PARTITION = 50_000


def _with_isolated_session(stream: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Rebind the stream to a cloned session with ``conf`` applied, so that other queries are unaffected."""
    spark = stream.sparkSession
    isolated_session = clone_session(stream.sparkSession, conf)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class StreamJob(ABC):
    """A streaming query whose checkpoint and output table are stored under one folder.

    A job restarted on the same folder resumes from its checkpoint. Spark then replays the last micro-batch,
    so every job's writes are idempotent. There are no watermarks: late data is never dropped, and the state
    grows with the number of keys. State is stored in RocksDB unless the session configures another provider.

    Attributes:
        inputs: The columns required in the input stream.
    """

    inputs: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and return a writer that is ready to start."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        Args:
            stream: The input stream of order lines or deliveries.
            interval: The trigger interval, such as ``"5 minutes"``. If omitted, process available data and stop.
            partitions: The number of state partitions, defaulting to the session's shuffle partition count.
                Spark fixes this value when the query first starts.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        conf = {
            name: self.spark.conf.get(name, default)
            for name, default in STATE_STORE_DEFAULTS.items()
        }
        if partitions is not None:
            conf[SHUFFLE_PARTITIONS_KEY] = str(partitions)
        writer = self.writer(_with_isolated_session(stream, conf))
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream, partitions=partitions).awaitTermination()
        return self.read()

    def backfill(self, df: DataFrame, path: str) -> DataFrame:
        """Replay the static table ``df``, stored at ``path``, scaling the state partitions to its row count."""
        row_count = df.count()
        stream = replay(
            df.select(*self.inputs), path, row_count, f"{self.folder}/replay"
        )
        return self.catch_up(
            stream,
            compute_task_count(self.spark, row_count, MIN_ROWS_PER_STATE_PARTITION),
        )

    def keyed_table(
        self, name: str, key_cols: Sequence[str], schema: str, **layout: int
    ) -> KeyedTable:
        """Return an initially empty table under the job's folder. ``layout`` may set ``span`` or ``part_count``."""
        return KeyedTable(
            f"{self.folder}/{name}",
            key_cols,
            create_empty_df(self.spark, schema),
            **layout,
        )
