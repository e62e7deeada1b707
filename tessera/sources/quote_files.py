"""Import of the quote feed's delimited text files into one typed table of bars.

Every file starts with a header line; its columns can stand in any order and letter
case. A missing value is empty or ``NaN``, and dates can carry a time of day.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.sources.schemas import BARS
from tessera.sources.tables import read_if_written

KEY = ["ticker", "date", "received_at"]
BROKEN = "file string, line string"


def header_layouts(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The files of ``folder`` by the column names of their header line, in lower case."""
    names = F.transform(F.split("value", ","), lambda c: F.lower(F.trim(F.translate(c, '"\ufeff', ""))))
    lines = spark.read.text(folder).select(names.alias("names"), F.col("_metadata.file_path").alias("file"))
    headers = lines.where(F.array_size(F.array_except(F.array(*map(F.lit, BARS.names)), "names")) == 0).distinct()
    found: dict[tuple[str, ...], list[str]] = {}
    for row in headers.collect():  # one line a file
        found.setdefault(tuple(row["names"]), []).append(unquote(row["file"]))
    return found


def read_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files with the columns of ``BARS``, their ``file`` and, where a line
    doesn't fit the types or lacks a part of its key, its text as ``line``."""
    parts = []
    for names, files in header_layouts(spark, folder).items():
        fields = [BARS[c] if c in BARS.names else StructField(c, StringType()) for c in names]
        lines = (spark.read.schema(StructType([*fields, StructField("_line", StringType())])).option("header", True)
                 .option("columnNameOfCorruptRecord", "_line").option("nullValue", "NaN").option("timeZone", "UTC")
                 .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True).csv(files))
        keyless = F.greatest(*(F.col(c).isNull() for c in KEY))
        line = F.coalesce("_line", F.when(keyless, F.to_csv(F.struct(*names))))
        parts.append(lines.select(*BARS.names, F.col("_metadata.file_name").alias("file"), line.alias("line")))
    if not parts:
        return spark.createDataFrame([], StructType([*BARS.fields, StructField("file", StringType()), StructField("line", StringType())]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def import_quote_files(spark: SparkSession, folder: str, bars: str, quarantine: str) -> DataFrame:
    """Add the bars in the files of ``folder`` to the table at ``bars``, and lines that can't
    be read to the one at ``quarantine`` (file, line). What a table already holds is not
    added again, so a repeated or resumed import changes nothing. Returns all bars."""
    lines = read_quote_files(spark, folder)

    def add(new: DataFrame, path: str, schema, key: list[str]) -> None:
        stored = read_if_written(spark, path, schema)
        if stored is not None:
            new = new.join(stored.select(*key), key, "left_anti")
        new.write.mode("append").parquet(path)

    add(lines.where("line is null").select(*BARS.names).dropDuplicates(KEY), bars, BARS, KEY)
    add(lines.where("line is not null").select("file", "line").distinct(), quarantine, BROKEN, ["file", "line"])
    return spark.read.schema(BARS).parquet(bars)
