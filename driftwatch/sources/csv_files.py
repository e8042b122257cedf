"""Reading tables from CSV exports.

A large file is read by many tasks, although a line break inside quotes doesn't end a record. A
task can't tell from its own part of a file whether that part begins inside quotes; the number of
quotes in all earlier parts can. So each part's quotes are counted first. Then every task cuts its
lines into records, and the few records that cross from one part into the next are put together.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.session import checkpointed, fresh_path
from driftwatch.sources.sinks import write_and_read
from driftwatch.sources.tables import SCHEMAS

# Texts that stand for a missing value when they are the whole field.
MISSING_VALUES = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# A quote inside a quoted field is doubled; backslashes, padding and line breaks are plain text.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

WHOLE, HEAD, TAIL = 0, 1, 2


def _cut_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(file, layout, part, piece, text)``: the records of each part of a file, from its lines in order.

    ``quoted`` tells whether the part begins inside quotes. ``piece`` is ``WHOLE`` for records that
    begin and end in the part, ``HEAD`` for what belongs to a record of an earlier part, and ``TAIL``
    for a last record that goes on in the next part. A file's first line is its header and left out.
    """
    columns = ["file", "layout", "part", "piece", "text"]
    place, lines, inside, piece = None, [], False, WHOLE
    for batch in batches:
        out = []
        for *now, quoted, text in zip(*(batch[c] for c in ["file", "layout", "part", "quoted", "text"])):
            if now != place:
                if lines:
                    out.append((*place, HEAD if piece == HEAD else TAIL, "\n".join(lines)))
                place, lines, inside, piece = now, [], quoted, HEAD if quoted else WHOLE
                if now[-1] == 0:
                    continue
            lines.append(text)
            inside ^= text.count('"') % 2 == 1
            if not inside:
                out.append((*place, piece, "\n".join(lines)))
                lines, piece = [], WHOLE
        if out:
            yield pd.DataFrame(out, columns=columns)
    if lines:
        yield pd.DataFrame([(*place, HEAD if piece == HEAD else TAIL, "\n".join(lines))], columns=columns)


def _joined(pieces: DataFrame) -> DataFrame:
    """``(layout, text)`` of the records that lie in several parts; there is at most one for each part."""
    order = Window.partitionBy("file").orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, 0)
    begun = F.max(F.when(F.col("piece") == TAIL, F.col("part"))).over(order)
    parts = F.array_sort(F.collect_list(F.struct("part", "piece", "text")))
    return (pieces.withColumn("begun", begun).groupBy("file", "layout", "begun")
            .agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text")).select("layout", "text"))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The CSV file or folder at ``path`` as table ``name``, in its declared types.

    Fields that hold one of ``MISSING_VALUES`` are null; all other text is kept as it is, line breaks
    included. Each file starts with a header of one line and may order its columns in its own way; extra
    columns are left out. A file that lacks a column is an error, as is text in a column of numbers.
    Lines end in LF or, throughout a file, in CR LF. The files' text is read once and kept in the checkpoint folder.
    """
    schema = SCHEMAS[name]
    lines = checkpointed(spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.col("value").alias("text")))
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    # One row for each part of a file; the first line of part 0 is the header.
    parts = write_and_read(spark, lines.groupBy("file", "part").agg(F.sum(quotes).alias("quotes"), F.first("text").alias("first")),
                           fresh_path(spark, "csv", "parts"))
    headers = [row["first"] for row in parts.where("part = 0").select("first").distinct().orderBy("first").collect()]
    layouts = [next(csv.reader([header.rstrip("\r")])) for header in headers]
    for layout in layouts:
        if missing := [c for c in schema.names if c not in layout]:
            raise ValueError(f"a CSV file at {path} lacks required column(s): {', '.join(missing)}")
    if not layouts:
        return spark.createDataFrame([], schema)

    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbers = spark.createDataFrame(list(enumerate(headers)), "layout int, first string")
    files = parts.where("part = 0").join(F.broadcast(numbers), "first").select("file", "layout")
    before = F.coalesce(F.sum("quotes").over(earlier), F.lit(0))
    begins = (parts.select("file", "part", (before % 2 == 1).alias("quoted"), ((before + F.col("quotes")) % 2 == 1).alias("open"))
              .join(files, "file"))

    def cut(begins: DataFrame) -> DataFrame:
        # A broadcast join keeps the lines in order. Its table has one small row for each part of a file.
        return (lines.join(F.broadcast(begins), ["file", "part"]).select("file", "layout", "part", "quoted", "text")
                .mapInPandas(_cut_records, "file long, layout int, part long, piece int, text string"))

    whole = cut(begins).where(F.col("piece") == WHOLE).select("layout", "text")
    # Only parts that begin or end inside quotes have pieces of records.
    records = whole.unionByName(_joined(cut(begins.where("quoted or open")).where(F.col("piece") != WHOLE)))

    def of_layout(values: list) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("layout") + 1)

    text = F.when(of_layout([h.endswith("\r") for h in headers]), F.regexp_replace("text", r"\r\z", "")).otherwise(F.col("text"))
    fields = ", ".join(f"c{i} string" for i in range(max(map(len, layouts))))
    options = {k: str(v) for k, v in CSV_FORMAT.items() if k != "header"} | {"lineSep": "\n", "multiLine": "true"}
    read = records.select("layout", text.alias("text")).where("text <> ''").select("layout", F.from_csv("text", fields, options).alias("c"))

    def column(field: T.StructField) -> Column:
        value = F.lit(None).cast("string")
        for i, layout in enumerate(layouts):
            value = F.when(F.col("layout") == i, F.col("c")[f"c{layout.index(field.name)}"]).otherwise(value)
        return value.alias(field.name)

    return read.select(*map(column, schema)).select(*[
        F.when(~F.col(f.name).isin(MISSING_VALUES), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema])
