"""Raw landed text files as ``source_file, line_no, value`` rows.

A line ends at a line feed, with or without one carriage return before it, and
nowhere else; a byte-order mark that opens a file is no text.

Spark's text source does not number lines.  Within one input split the rows
keep file order, and ``monotonically_increasing_id`` counts rows within a
task, so a line's number is its offset inside its split plus the lines of the
earlier splits of the same file.  The per-split table has one row per input
split, a size the driver already tracks for the file listing, and is joined
back by broadcast; the lines themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.sinks import shared_work_dir

# A split table beyond this many rows is joined without a broadcast.
MAX_BROADCAST_SPLITS = 500_000


def read_text_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Lines of every text file under ``path``, numbered from 1 within each file.

    ``source_file`` is the file's path relative to ``root`` when given (so
    landed files keep the names their manifest uses), else the full path.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        without_carriage_return(F.col("value")).alias("value"),
    )
    return number_lines(raw, root)


def without_carriage_return(value: Column) -> Column:
    """A line without the one carriage return that may end it."""
    return F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(value)


def number_lines(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Number rows of ``_file, _block, _row, value`` (``_row`` increasing within a split)."""
    splits = raw.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    by_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file",
        "_block",
        "_first",
        F.coalesce(F.sum("_rows").over(by_file), F.lit(0)).alias("_before"),
    )
    # Counted once: without the checkpoint every later step would read the texts again for it.
    shared_work_dir(raw.sparkSession)
    splits = splits.checkpoint(eager=True)
    if splits.count() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    numbered = raw.join(splits, ["_file", "_block"]).select(
        F.col("_file"),
        (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_no"),
        F.col("value"),
    )
    return numbered.select(relative_path(F.col("_file"), root).alias("source_file"), "line_no", "value")


def uri_to_path(file_uri):
    """A file URI as a plain path: percent escapes decoded, ``+`` kept literal."""
    return F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))


def relative_path(file_path, root: str | None):
    """``file_path`` (a URI) decoded, with the ``file:`` scheme and ``root`` prefix removed."""
    decoded = uri_to_path(file_path)
    if root is None:
        return decoded
    plain = F.regexp_replace(decoded, "^file:(//)?", "")
    prefix = root.rstrip("/") + "/"
    prefix = prefix.removeprefix("file://").removeprefix("file:")
    return F.when(plain.startswith(prefix), F.substring(plain, len(prefix) + 1, 1 << 30)).otherwise(plain)
