"""CSV feeds as they land: listing a landing folder, reading and writing feed files.

Feed files are UTF-8, comma-separated, with a header row; fields holding a
comma, quote or line break are quoted and quotes inside are doubled; a bare
``NULL`` marks a missing value; instants are ISO-8601 text with an offset.
Feeds are read with their declared schema, matched to the header by column
name, so a feed that adds a column passes it through as text and a reordered
feed still reads correctly. Zip codes stay text and keep leading zeros.
"""

from __future__ import annotations

import os
import shutil
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.sources.feeds import FEED_SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "NULL",
    # The names in every file must be those expected, in the same order.
    "enforceSchema": "false",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "mode": "FAILFAST",
}


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly in ``folder`` whose name ends in ``.csv`` (case-sensitive), and their table.

    Lists through Spark's binary-file source restricted to path and length,
    so file contents are never read. Subfolders are not searched.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path", "length")
    inside = folder.split("://", 1)[-1].rstrip("/")
    files = files.where(F.regexp_replace("path", r"/[^/]+$", "").endswith(inside))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return files.select(
        name.alias("file_name"),
        F.regexp_replace(name, r"\.csv$", "").alias("table_name"),
        F.col("length").cast("long").alias("size_bytes"),
    )


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header line of a CSV feed (one line is read)."""
    first = spark.read.option("lineSep", "\n").text(path).limit(1).collect()
    if not first:
        return []
    line = first[0][0].rstrip("\r")
    row = spark.createDataFrame([(line,)], "line string").select(
        F.from_csv("line", ", ".join(f"c{i} string" for i in range(line.count(",") + 1)),
                   {"quote": '"', "escape": '"'}).alias("r")
    ).first()
    return [v for v in row["r"]]


def _breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field runs over a line's end: the first line where one does has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_feed_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, table: str | None = None
) -> DataFrame:
    """Read a CSV feed with its declared schema, matching columns by header name.

    Declared columns come first in declared order; extra columns follow as
    text. Declared columns missing from the file read as NULL. The files of a
    folder must share one header; reading fails if one differs.
    """
    declared = schema or FEED_SCHEMAS[table]
    types = {f.name: f.dataType for f in declared.fields}
    header = csv_header(spark, path)
    file_schema = T.StructType([T.StructField(h, types.get(h, T.StringType()), True) for h in header])
    # Only text can hold line breaks; a file without any in its fields is read in splits.
    text = any(isinstance(f.dataType, T.StringType) for f in file_schema.fields)
    df = spark.read.options(**CSV_OPTIONS, multiLine=text and _breaks_in_fields(spark, path)).schema(file_schema).csv(path)
    cols = [
        (F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in declared.fields
    ]
    extras = [F.col(h) for h in header if h not in types]
    return df.select(*cols, *extras)


def write_feed_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV feed files into ``folder`` in the feed format (CRLF line ends)."""
    (
        df.write.options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("enforceSchema", "mode")})
        .option("lineSep", "\r\n")
        .option("quoteAll", "false")
        .mode("errorifexists")
        .csv(folder)
    )


def write_feed_file(df: DataFrame, path: str) -> None:
    """Write ``df`` as the one CSV feed file ``path``.

    In a folder that all executors mount, every task puts its rows into their place in the file, so
    no task handles the whole table. Other file systems can't write a file in parts: one task does.
    """
    spark, hadoop = df.sparkSession, df.sparkSession._jvm.org.apache.hadoop.fs
    staging, target = hadoop.Path(f"{path}-parts-{uuid.uuid4().hex[:12]}"), hadoop.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    mounted, whole = fs.getUri().getScheme() == "file", target.toUri().getPath()

    def put(place):
        """Copy a part without its header to where it belongs; a repeated task writes the same again."""
        part, start, skip = place
        with open(part, "rb") as source, open(os.open(whole, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as out:
            source.seek(skip)
            out.seek(start + skip)
            shutil.copyfileobj(source, out, 1 << 20)

    write_feed_csv(df if mounted else df.coalesce(1), staging.toString())
    parts = sorted((s.getPath().toString(), s.getLen()) for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-"))
    if mounted:
        # Each part starts with the header, which only the first one keeps.
        header = len(spark.read.option("lineSep", "\r\n").text(parts[0][0]).first()[0].encode()) + 2
        starts = accumulate((size - header for _, size in parts), initial=0)
        places = [(hadoop.Path(part).toUri().getPath(), start, header if i else 0) for i, ((part, _), start) in enumerate(zip(parts, starts))]
        spark.sparkContext.parallelize(places, len(places)).foreach(put)
    else:
        fs.rename(hadoop.Path(parts[0][0]), target)
    fs.delete(staging, True)
