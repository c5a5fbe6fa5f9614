"""Read corpus tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.sources.inputs import InputTables

_SMALL_TABLE_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without repartitioning it."""
    return spark.read.parquet(InputTables(spark, data_dir).location(name).uri)


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a few small files over all cores."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    size_bytes = InputTables(spark, data_dir).location(name).size_in_bytes()
    return (
        df.repartition(num_cores)
        if size_bytes < num_cores * _SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def held_out() -> Column:
    """Flag the 20% of documents held out from training. Null ids are always held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return F.coalesce(fold == 0, F.lit(True)).alias("held_out")
