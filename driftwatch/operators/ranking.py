"""Running sums, ranks and copy numbering that stay balanced under skew.

A window ``partitionBy(g).orderBy(v)`` sends every row of group ``g`` to one
task. When one batch or one feature holds a third of all rows, that task is
the whole job. :func:`running_sum` instead range-partitions the rows by
``(g, v)``: a large group is cut into contiguous slices that different tasks
sort, each slice computes a local running sum, and a small table of slice
totals supplies the offset each slice adds. Every task gets a bounded share
of the rows however the groups are sized.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.session import run_path
from driftwatch.sources.sinks import write_and_read

_PART = "_slice"


def _num_partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_sum(df: DataFrame, group_cols: list[str], order_cols: list[str],
                weight_col: str | None = None, cum_col: str = "cum",
                total_col: str | None = "total", num_partitions: int | None = None,
                more: dict[str, str] | None = None) -> DataFrame:
    """Add the inclusive running sum of ``weight_col`` (1 per row when None) ordered by
    ``order_cols`` within each ``group_cols`` group, and the group's ``total_col``.

    Rows whose order keys tie are summed in an arbitrary but consistent order; give
    unique order keys (or pre-aggregate ties into one weighted row) for exact ranks.
    ``more`` names further columns to sum in the same pass, by the name of their running sum.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    more = more or {}
    parts = _num_partitions(df, num_partitions)
    keys = [*group_cols, *order_cols]
    sliced = (df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in keys])
              .withColumn(_PART, F.spark_partition_id())
              .withColumn("_w", weight))
    # The slice ids come from the physical partitioning, which may differ between two
    # executions of the same plan; writing the sliced rows once makes both consumers
    # below (local sums and slice totals) see the same slices.
    spark = df.sparkSession
    sliced = write_and_read(spark, sliced, run_path(spark, "scratch", f"slices-{uuid.uuid4().hex[:12]}"))
    local_window = (Window.partitionBy(*group_cols, _PART).orderBy(*order_cols)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.withColumns({"_local": F.sum("_w").over(local_window)} | {
        f"_local_{name}": F.sum(column).over(local_window) for name, column in more.items()})
    slice_totals = sliced.groupBy(*group_cols, _PART).agg(
        F.sum("_w").alias("_slice_total"), *[F.sum(column).alias(f"_slice_{name}") for name, column in more.items()])
    before = (Window.partitionBy(*group_cols).orderBy(_PART)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = slice_totals.withColumns({"_offset": F.coalesce(F.sum("_slice_total").over(before), F.lit(0))} | {
        f"_offset_{name}": F.coalesce(F.sum(f"_slice_{name}").over(before), F.lit(0)) for name in more})
    if total_col:
        offsets = offsets.withColumn(
            total_col, F.sum("_slice_total").over(Window.partitionBy(*group_cols)))
    offsets = offsets.drop("_slice_total", *[f"_slice_{name}" for name in more])
    # The offsets table has one row per (group, slice): at most groups + slices rows.
    out = local.join(offsets, [*group_cols, _PART]).withColumns({cum_col: F.col("_offset") + F.col("_local")} | {
        name: F.col(f"_offset_{name}") + F.col(f"_local_{name}") for name in more})
    return out.drop(_PART, "_w", "_local", "_offset", *[f"_{part}_{name}" for part in ("local", "offset") for name in more])


def number_copies(df: DataFrame, copy_col: str = "_copy", chunk: int = 100_000) -> DataFrame:
    """Give rows that are equal in every column the indexes 0, 1, 2, ... in ``copy_col``.

    Equal rows are counted with a map-side combined aggregate, so repeats never
    travel through a shuffle; each distinct row is then expanded back. A row
    repeated more than ``chunk`` times is first split into chunks that are spread
    over all tasks, so even a row holding a third of the table expands in parallel.
    The numbering depends only on the data, not on partitioning.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    small = (counted.where(F.col("_m") <= chunk)
             .withColumn(copy_col, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_m") - 1))))
    big = (counted.where(F.col("_m") > chunk)
           .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                      F.ceil(F.col("_m") / F.lit(chunk)) - 1)))
           .repartition(*[F.col(c) for c in cols], F.col("_chunk"))
           .withColumn(copy_col, F.explode(F.sequence(
               F.col("_chunk") * F.lit(chunk),
               F.least(F.col("_m"), (F.col("_chunk") + 1) * F.lit(chunk)) - 1)))
           .drop("_chunk"))
    return small.unionByName(big).drop("_m")


def stored_rows(df: DataFrame, id_col: str = "_row") -> DataFrame:
    """``df`` written once, with a number of its own for each row.

    So the columns that order the rows can be ranked alone, and the others needn't be moved or computed again.
    """
    path = run_path(df.sparkSession, "scratch", f"rows-{uuid.uuid4().hex[:12]}")
    return write_and_read(df.sparkSession, df.withColumn(id_col, F.monotonically_increasing_id()), path)


def row_hash(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """A 64-bit hash of a row's columns, used to break ties between distinct rows."""
    return F.xxhash64(*[F.col(c) for c in df.columns if c not in exclude])


def totals_in_windows(rows: DataFrame, windows: DataFrame, amounts: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """``(by..., id, amounts...)``: for each window the sums over the rows with ``start < at <= end``.

    ``rows`` has a number ``at`` and the amounts; ``windows`` has ``id``, ``start`` and ``end``. Both have the
    columns ``by``, without nulls, and only rows that are equal in them count. A window's sum is
    the running total at its end less that at its start, so windows may overlap as they like: no
    row meets a window, and a row counts once however many windows hold it. Empty windows give 0.
    """
    zeros = [F.lit(0).cast("long").alias(a) for a in amounts]
    edges = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(-1).alias("sign")),
                              F.struct(F.col("end").alias("at"), F.lit(1).alias("sign"))))
    marks = (windows.select(*by, "id", edges.alias("e"))
             .select(*by, "e.at", F.lit(1).alias("mark"), "id", "e.sign", *zeros))
    # A window's edge comes after the rows of the same moment, which it includes.
    summed = rows.groupBy(*by, "at").agg(*[F.sum(a).cast("long").alias(a) for a in amounts]).select(
        *by, "at", F.lit(0).alias("mark"), F.lit(None).cast(windows.schema["id"].dataType).alias("id"), F.lit(0).alias("sign"), *amounts)
    first, *others = amounts
    totals = running_sum(summed.unionByName(marks), list(by), ["at", "mark"], first, f"{first}_upto", None,
                         more={f"{a}_upto": a for a in others})
    return (totals.where("mark = 1").groupBy(*by, "id")
            .agg(*[F.sum(F.col("sign") * F.col(f"{a}_upto")).alias(a) for a in amounts]))
