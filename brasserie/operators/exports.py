"""CSV export and import of extracts, and file-layout maintenance of stored tables.

CSV is written headed, comma-separated, with double-quote quoting and escaping, so commas,
quotes, line breaks and JSON text inside cells survive a round trip. A null is written as an
empty field and an empty string as a quoted empty field, so the two stay distinct.
Timestamps carry microseconds and an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampFormat": CSV_TIME_FORMAT,
    "encoding": "UTF-8",
}


# Marker the reader substitutes for an unquoted empty field, so that only those become null
# while a quoted empty field stays an empty string.
UNQUOTED_EMPTY = "\u0000"
ROWS_PER_FILE = 100_000


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = (), rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write headed CSV; with `order_by`, files and the rows inside them follow that order
    (ascending, nulls first), through a range-partitioned sort.

    Cells may span lines, so a reader has to take each file whole; `rows_per_file` keeps that small."""
    out = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]) if order_by else df
    out.write.mode("overwrite").options(
        **CSV_OPTIONS,
        maxRecordsPerFile=rows_per_file,
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a fixed schema, no inference; a cell that does not fit its type is
    null rather than failing the job, and quoted cells may span lines."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine="true", mode="PERMISSIVE", emptyValue="", nullValue=UNQUOTED_EMPTY)
        .csv(path)
    )


def compact(df: DataFrame, path: str, cluster_by: Sequence[str], files: int) -> None:
    """Rewrite `df` at `path` as `files` files, range-partitioned and sorted by `cluster_by`,
    so that each file covers a narrow slice of the filter columns and readers skip the rest."""
    cols = [F.col(c) for c in cluster_by]
    df.repartitionByRange(files, *cols).sortWithinPartitions(*cols).write.mode("overwrite").parquet(path)


def file_count_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of data files and their total size under a stored table's folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    files = [f for f in spark.read.parquet(path).inputFiles()]
    total = fs.getContentSummary(p).getLength()
    return len(files), int(total)
