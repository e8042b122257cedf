"""Writers for result tables.

Each result is written as Parquet with ``mode("overwrite")``, optionally
partitioned by a key so later jobs prune whole folders. Writing a result also
cuts the lineage of long plans: later jobs read the written table instead of
recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` as Parquet and return ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, read back."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)
