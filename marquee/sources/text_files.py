"""Raw delivery files read as numbered text lines.

``read_text_lines`` turns text files into (file, line_no, line) rows without
pulling any file through one task: each input split is numbered locally, a
small per-split line count gives every split its starting line number, and
the two are joined back. Lines keep their exact text (a trailing carriage
return included when the file uses CR LF line ends only partly).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write (file, line_no, line) as text, one file in the folder ``file=<name>`` for each name, lines in order."""
    (lines.repartition("file").sortWithinPartitions("file", "line_no")
     .select(F.col("line").alias("value"), "file").write.partitionBy("file").text(path))


def read_text_lines(spark: SparkSession, path: str, named_by_folder: bool = False, **options) -> DataFrame:
    """Text files under ``path`` as (file, line_no, line), line_no 1-based per file.

    ``named_by_folder`` takes the names that :func:`write_text_lines` gave the
    folders, rather than the names of the files on disk.
    """
    reader = spark.read.options(**options)
    if named_by_folder:
        reader = reader.schema("value string, file string")
    raw = (reader.text(path)
           .select(F.col("_metadata.file_path").alias("_path"),
                   F.col("file" if named_by_folder else "_metadata.file_name").alias("file"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_row"),
                   F.col("value").alias("line")))
    splits = (raw.groupBy("_path", "_split")
              .agg(F.min("_row").alias("_first_row"), F.count("*").alias("_n")))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (raw.join(splits.select("_path", "_split", "_first_row", "_base"), ["_path", "_split"])
            .select("file", (F.col("_base") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
                    "line"))
