"""Topics as folders of files that collectors append to, read as streams.

A file-stream source takes files by the time they were written, so a topic that is landed piece by piece is read in its
order (``seq``), whatever number of files a trigger takes.  The same reader follows the tables that other streams write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_FILE = 250_000  # one task sorts and writes a file


def ensure_folder(spark: SparkSession, path: str) -> str:
    """``path``, created empty if it does not exist, so that it can be read before its first file lands."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def seq_bounds(df: DataFrame, chunks: int, order_col: str = "seq") -> list[int]:
    """``chunks - 1`` approximate quantiles of ``order_col``: the chunk boundaries.

    One aggregate row reaches the driver, whatever the size of ``df``.
    """
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    row = df.agg(F.percentile_approx(order_col, probs, 10_000).alias("q")).first()
    return sorted(set(int(x) for x in (row["q"] or [])))


def _landed(spark: SparkSession, path: str) -> dict[str, int]:
    """The data files of a topic folder by name, with the time (ms) that each was written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(ensure_folder(spark, path))
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return {f.getPath().getName(): f.getModificationTime() for f in found if f.getPath().getName().startswith("part-")}


def replay_as_topic(df: DataFrame, path: str, files: int | None = None, order_col: str = "seq") -> int:
    """Append the rows of a landed table to the topic folder ``path`` as collectors would, and return the number of files.

    There are at least ``files``, and more where a file would hold over ``ROWS_PER_FILE`` rows.  Each holds a range of
    ``order_col``.  They are written side by side and then dated in their order, a millisecond apart, as a stream takes
    files by date; so the file system has to let files be dated (local, network and HDFS folders do).
    """
    spark = df.sparkSession
    before = _landed(spark, path)
    parts = max(files or 1, -(-df.count() // ROWS_PER_FILE))
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.mode("append").parquet(path)
    after = _landed(spark, path)
    new, last = sorted(after.keys() - before.keys()), max(after.values(), default=0)
    fs = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for i, name in enumerate(new, 1):
        fs.setTimes(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}"), last + i, -1)
    return len(new)


def files_per_trigger(spark: SparkSession) -> int:
    """How many files of a topic one micro-batch takes at most, so that its size follows the cluster's."""
    return spark.sparkContext.defaultParallelism


def read_topic(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files below ``path``, in topic order.

    A trigger takes ``files_per_batch`` files, by default one for each core.  A
    folder that does not exist yet is created empty, so a stream can be started
    before its first file lands.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch or files_per_trigger(spark))
            .option("recursiveFileLookup", "true")
            .parquet(ensure_folder(spark, path)))


def follow(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table below ``path`` as a stream: each trigger takes all that was written since the last."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(ensure_folder(spark, path))


def once_per_seq(topic: DataFrame, keys: tuple[str, ...] = ("seq",), within: str = "1 hour") -> DataFrame:
    """Drop repeats of a message, also in later micro-batches.

    ``recv_time`` is given by the topic when a message is appended and stays with its copies, so it never falls back, no
    message is late, and the state goes back no further than ``within``.
    """
    return topic.withWatermark("recv_time", within).dropDuplicatesWithinWatermark(list(keys))


def to_topic_values(df: DataFrame) -> DataFrame:
    """Rows as topic messages: one JSON ``value`` per row, fields by column name."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))
