"""The records of large CSV files, read by many tasks.

A quoted field may hold line breaks, so whether a line begins a record depends on the quotes
before it in the whole file. Spark's own reader then gives each file to one task. Here every
task reads one split of a file and numbers its records for both cases: that the split begins
outside of quotes, and inside. One row for each split then tells which case holds. Only lines of
records with line breaks are shuffled, also where such a record crosses splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_folder

_LINES = "file long, split long, line long, inside int, odd int, outside_record long, inside_record long, text string"


def _numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their number in the split and that of their record, for both cases.

    inside tells whether the line begins in quotes if the split doesn't, and odd whether the line
    changes that.
    """
    place = None
    for batch in batches:
        file, split, text = batch.columns
        # A task may read several splits, one after another.
        files, starts = file.to_numpy(), split.to_numpy()
        changed = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1
        for begin, end in zip([0, *changed], [*changed, len(batch)]):
            if begin == end:
                continue
            here = (int(files[begin]), int(starts[begin]))
            if here != place:
                place, lines, quotes, records = here, 0, 0, [0, 0]
            odd = pc.count_substring(text.slice(begin, end - begin), '"').to_numpy() % 2
            inside = (quotes + np.cumsum(odd) - odd) % 2
            numbers = [records[0] + np.cumsum(inside == 0), records[1] + np.cumsum(inside == 1)]
            yield pa.RecordBatch.from_arrays(
                [file.slice(begin, end - begin), split.slice(begin, end - begin), pa.array(lines + np.arange(end - begin)),
                 pa.array(inside.astype(np.int32)), pa.array(odd.astype(np.int32)), *map(pa.array, numbers),
                 text.slice(begin, end - begin)],
                names=["file", "split", "line", "inside", "odd", "outside_record", "inside_record", "text"])
            lines, quotes, records = lines + end - begin, quotes + int(odd.sum()), [int(n[-1]) for n in numbers]


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(text): every record of the CSV file or folder ``path`` but the header of each file.

    Quotes must be escaped by doubling them. Line breaks within quotes are kept as they are, and
    blank lines between records are skipped. The lines are kept in the shared work folder, so the
    files themselves are read once.
    """
    # Files are told apart by a hash, as every line would carry the whole path otherwise.
    lines = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("text"))
    folder = new_run_folder(spark, "csv_lines")
    lines.mapInArrow(_numbered_lines, _LINES).write.parquet(folder)
    lines = spark.read.schema(_LINES).parquet(folder)

    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(
        F.sum("odd").alias("odd"), F.max("outside_record").alias("outside"), F.max("inside_record").alias("inside"))
    splits = splits.withColumn("quoted", (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2).cast("int"))
    own = F.when(F.col("quoted") == 0, F.col("outside")).otherwise(F.col("inside"))
    splits = splits.select("file", "split", "quoted", F.coalesce(F.sum(own).over(before), F.lit(0)).alias("earlier"))

    # There is one row for each split, of which the driver plans as many anyway.
    placed = lines.join(F.broadcast(splits), ["file", "split"]).select(
        "file", "split", "line", "text", ((F.col("inside") == F.col("quoted")) & (F.col("odd") == 0)).alias("whole"),
        (F.col("earlier") + F.when(F.col("quoted") == 0, F.col("outside_record")).otherwise(F.col("inside_record"))).alias("record"))
    placed = placed.where("record > 1")
    parts = F.array_sort(F.collect_list(F.struct("split", "line", "text")))
    joined = placed.where("not whole").groupBy("file", "record").agg(
        F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))
    records = placed.where("whole").select("text").union(joined.select("text"))
    text = F.col("text")
    return records.select(
        F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text).alias("text")).where("text != ''")
