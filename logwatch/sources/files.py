"""File readers.

Tables live as ``<data_dir>/<name>.parquet``.  Every reader takes the folder as an
argument; nothing here knows where data sits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A stream reads what has piled up in micro-batches of about this size, so none grows with the backlog.
BATCH_BYTES = 2**37


def batch_limit(max_files: int | None, max_bytes: int) -> dict[str, int]:
    """The reader option that bounds a micro-batch, by files if their number is given."""
    return {"maxFilesPerTrigger": max_files} if max_files else {"maxBytesPerTrigger": max_bytes}


def table_path(data_dir: str, name: str) -> str:
    """A table with its later increments, each a file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"


def _ltz_timestamps(df: DataFrame) -> DataFrame:
    """Timestamps without zone become session-zone timestamps, which watermarks accept."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A parquet table as a batch DataFrame (filters and projections reach the scan)."""
    return _ltz_timestamps(spark.read.parquet(table_path(data_dir, name)))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The same table replayed as a file stream.

    The schema is taken from the file footer, never inferred from rows.  Later
    increments land beside it as ``<name>-<anything>.parquet`` and are read as new
    input; the stream's checkpoint remembers which files were read.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return _ltz_timestamps(reader.options(**batch_limit(max_files_per_trigger, batch_bytes)).parquet(path))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder: ``value STRING``."""
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str,
             header: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """CSV bound by position to a fixed schema; the header line is skipped, not matched."""
    return (spark.read.schema(schema)
            .option("header", header).option("enforceSchema", True)
            .option("mode", mode).csv(path))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of newline-separated text lines from a TCP peer: ``value STRING``.

    The socket source is not replayable and runs in one task; for parallel,
    restartable input land the lines as files and use ``read_lines_stream``.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Text files in a folder read as a stream of lines: ``value STRING``."""
    return spark.readStream.format("text").options(**batch_limit(max_files_per_trigger, batch_bytes)).load(path)
