"""Shared pieces of the streaming jobs: landing sources, batch-idempotent writes, seen keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.sources.storage import path_kind

BATCH = "batch"
# A batch looks up its keys among those of all earlier ones, so a stream that has much to catch up on takes few, large batches.
BATCH_BYTES = 1_000_000_000


def landing_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of ``table`` landing in ``folder``.

    ``<folder>/<table>.parquet`` may be a folder of part files or a single
    file; new files are picked up in arrival order. A batch takes up to ``BATCH_BYTES`` of them, or the given number.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    kind = path_kind(spark, path)
    if kind is None:
        raise FileNotFoundError(path)
    if kind == "folder":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Writes one batch's rows under ``path/batch=<id>``, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All batches written under ``path`` (with a ``batch`` column), or None before the first one."""
    if path_kind(spark, path) is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def unseen(batch_df: DataFrame, seen_path: str, batch_id: int, key: str = "id") -> DataFrame:
    """Rows whose key no earlier batch has written to ``seen_path``.

    The batch's own earlier attempt is ignored, so a replayed batch finds the
    same rows again.
    """
    key_type = T.StructType([batch_df.schema[key], T.StructField(BATCH, T.LongType())])
    seen = read_batches(batch_df.sparkSession, seen_path, key_type)
    if seen is None:
        return batch_df
    earlier = seen.where(F.col(BATCH) != batch_id).select(key)
    return batch_df.join(earlier, key, "left_anti")


def run_until_done(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Processes everything available now, batch by batch, then stops; resumes from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
