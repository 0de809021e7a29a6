"""Shared streaming configuration: file source, checkpoint, trigger and state store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from polycaption.settings import configured, get_unset_defaults
from polycaption.sources.scratch import scratch_scope
from polycaption.sources.sinks import write_stage
from polycaption.sources.storage import join_path

Schema = StructType | str

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default, Spark ignores files over a week older than the newest, such as restored backups.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming query.

    ``checkpoint`` is a directory on shared storage; restarting with the same one resumes the query.
    Without a trigger ``interval`` such as ``"5 minutes"``, the query processes all available files
    and stops. ``state_partitions`` cannot be changed after a stateful query's first run.
    """

    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def arrivals(
        self, spark: SparkSession, input_dir: str, schema: Schema
    ) -> DataFrame:
        """Stream Parquet files from a directory, reading each once and ignoring checksum files."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        return (
            spark.readStream.schema(schema).options(**options).parquet(str(input_dir))
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with the configured checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", str(self.checkpoint))
            .trigger(**trigger)
            .start()
        )

    def append(self, df: DataFrame, output_dir: str) -> StreamingQuery:
        """Append a stream to a Parquet sink. Spark's commit log ensures exactly-once output."""
        return self.start(
            df.writeStream.format("parquet").option("path", str(output_dir))
        )

    def append_batches(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        output_dir: str,
    ) -> StreamingQuery:
        """Transform each micro-batch and write it to a ``batch=N`` subdirectory.

        ``transform`` receives a static DataFrame and may join, aggregate or materialize it. Writes
        are idempotent: a replayed batch is skipped if its output is already complete.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            folder = join_path(output_dir, f"batch={batch_id}")
            job_config = {"checkpoint": self.checkpoint}
            with scratch_scope():
                write_stage(
                    batch_df.sparkSession,
                    folder,
                    job_config,
                    lambda: transform(batch_df),
                )

        return self.start(df.writeStream.foreachBatch(write_batch))

    def append_stateful(self, df: DataFrame, output_dir: str) -> StreamingQuery:
        """Like ``append``, for a query with unbounded state.

        Unless the session configures a state store provider, state is kept on disk in RocksDB
        rather than on the executor heap.
        """
        spark = df.sparkSession
        conf = get_unset_defaults(spark, {STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER})
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config on start, so the config can be restored right after.
        with configured(spark, conf):
            return self.append(df, output_dir)
