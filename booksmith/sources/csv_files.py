"""Headed CSV files: the workbook-facing form of the ledger and its inputs.

Writing: text is written byte for byte (no trimming), doubled quotes escape
quotes, an empty text is written as ``""`` and a null as ``\\N``, so reading
the files back gives the same rows; line breaks inside a value are quoted.

Reading user files binds columns by header name.  Files in one folder may
order their columns differently (bank exports do), so the first line of each
file is read first, files are grouped by header, and each group is read with
its own column order.  A file whose header lacks a required column fails the
read.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booksmith.schemas import (
    ACCOUNTS_HEADERS,
    BALANCES_HEADERS,
    ERROR_REPORT_HEADERS,
    FEED_HEADERS,
    LEDGER_FIELDS,
    LEDGER_HEADERS,
    REFRESHED_FIELDS,
)
from booksmith.sources.tables import MissingColumnsError

NULL_TOKEN = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

_FIELD_TYPES = dict(REFRESHED_FIELDS)


def _escaped(text: F.Column) -> F.Column:
    """A text that looks like the null token gets one more backslash, which reading takes away."""
    return F.regexp_replace(text, r"\A(\\+N)\z", r"\\$1")


def _read_back(header: str, data_type: T.DataType) -> F.Column:
    text = F.col(header)
    return F.regexp_replace(text, r"\A\\(\\+N)\z", "$1") if isinstance(data_type, T.StringType) else text


def write_csv(df: DataFrame, path: str, headers: dict[str, str], columns: list[str],
              partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` as a whole with headed CSV files, columns renamed to ``headers``."""
    texts = {name for name, kind in df.dtypes if kind == "string"}
    out = df.select(*[(_escaped(F.col(c)) if c in texts else F.col(c)).alias(headers.get(c, c)) for c in columns],
                    *(partition_by or []))
    writer = out.write.mode("overwrite").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_written_csv(spark: SparkSession, path: str, headers: dict[str, str],
                     fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Read CSV files written by ``write_csv``: declared types, headers checked."""
    schema = T.StructType([T.StructField(headers.get(n, n), t) for n, t in fields])
    df = (spark.read.options(**READ_OPTIONS).option("enforceSchema", "false")
          .schema(schema).csv(path))
    return df.select(*[_read_back(headers.get(n, n), t).alias(n) for n, t in fields])


def write_ledger_csv(ledger: DataFrame, path: str, columns: list[str]) -> None:
    write_csv(ledger, path, LEDGER_HEADERS, columns)


def read_ledger_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return read_written_csv(spark, path, LEDGER_HEADERS, [(c, _FIELD_TYPES[c]) for c in columns])


def write_balances_csv(snapshot: DataFrame, path: str) -> None:
    """Account, Balance and Last Updated; before them the page and place of a row, if the snapshot has them."""
    columns = [c for c in ("page_id", "position") if c in snapshot.columns] + list(BALANCES_HEADERS)
    write_csv(snapshot, path, BALANCES_HEADERS, columns)


def read_balances_csv(spark: SparkSession, path: str, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    return read_written_csv(spark, path, BALANCES_HEADERS, fields)


def write_error_reports(errors: DataFrame, path: str, columns: list[str]) -> None:
    """One CSV folder per model (``model=<name>``) under ``path``."""
    write_csv(errors, path, ERROR_REPORT_HEADERS, columns, partition_by=["model"])


def read_error_reports(spark: SparkSession, path: str, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    schema = T.StructType([T.StructField(ERROR_REPORT_HEADERS.get(n, n), t) for n, t in fields]
                          + [T.StructField("model", T.StringType())])
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return df.select("model", *[_read_back(ERROR_REPORT_HEADERS.get(n, n), t).alias(n) for n, t in fields])


# ---------------------------------------------------------------- user files, bound by header

# Up to so many files, their headers are read one after the other: a Spark job would take longer.
FEW_FILES = 32


def _literal(path: str) -> str:
    """The path with its pattern characters escaped: ``export[1].csv`` is a file of that name."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def header_names(line: str) -> list[str]:
    """The column names in a header line; a quoted name may hold commas."""
    return [name.strip() for name in next(csv.reader([line.lstrip("\ufeff").rstrip("\r\n")]), [])]


def _few_headers(spark: SparkSession, paths: list[str]) -> dict[str, str] | None:
    """The first line of each of a few files, read without a Spark job; nothing if one of the paths is a folder."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    lines = {}
    for path in paths:
        found = jvm.org.apache.hadoop.fs.Path(path)
        files = found.getFileSystem(conf)
        if not files.getFileStatus(found).isFile():
            return None
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(files.open(found), "UTF-8"))
        try:
            lines[path] = reader.readLine()
        finally:
            reader.close()
    return {path: line for path, line in lines.items() if line is not None}


def _file_headers(spark: SparkSession, paths: list[str], glob: str) -> dict[str, str]:
    """The header line of every CSV file under ``paths``, by the file's path.

    Files are read line by line in splits, so their size doesn't matter. Only one line per file comes
    back, with the file's name (which Spark's file index holds on the driver anyway).
    """
    lines = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text([_literal(p) for p in paths])
             .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("from"),
                     F.monotonically_increasing_id().alias("place")))
    first = lines.where(F.col("from") == 0).groupBy("path").agg(F.min_by("value", "place").alias("header"))
    return {unquote(row["path"]): row["header"] for row in first.collect()}


def _decoded(name: F.Column) -> F.Column:
    """A file name as it is on disk; Spark's metadata writes some characters as in web addresses."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_csv_by_header(spark: SparkSession, path: str | list[str], headers: dict[str, str],
                       glob: str = "*.csv", with_file: bool = False, multi_line: bool = True) -> DataFrame:
    """All CSV files under ``path`` (or in a list of paths) as one table of text columns named by ``headers``.

    Columns are found by header name in each file, so exports with reordered
    columns are read correctly; a file lacking a column raises an error.
    Paths are taken literally, whatever characters they hold.  Without
    ``multi_line`` no value may hold a line break, and large files are split
    over many tasks.
    """
    parts = []
    given = [path] if isinstance(path, str) else path
    headers_found = _few_headers(spark, given) if len(given) <= FEW_FILES else None
    if headers_found is None:
        headers_found = _file_headers(spark, given, glob)
    by_header: dict[str, list[str]] = {}
    for file in sorted(headers_found):
        by_header.setdefault(headers_found[file], []).append(file)
    for header_line, paths in by_header.items():
        names = header_names(header_line)
        missing = [h for h in headers.values() if h not in names]
        if missing:
            raise MissingColumnsError(f"{paths[0]} lacks column(s): {', '.join(missing)}")
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
        df = (spark.read.options(**READ_OPTIONS).option("nullValue", "").option("multiLine", multi_line)
              .schema(schema).csv([_literal(p) for p in paths]))
        cols = [F.col(f"_c{names.index(h)}").alias(n) for n, h in headers.items()]
        if with_file:
            cols += [_decoded(F.col("_metadata.file_name")).alias("_file_name"),
                     F.col("_metadata.file_modification_time").alias("_file_time")]
        parts.append(df.select(*cols))
    if not parts:
        schema = T.StructType([T.StructField(n, T.StringType()) for n in headers])
        if with_file:
            schema = schema.add("_file_name", T.StringType()).add("_file_time", T.TimestampType())
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


def scan_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Account metadata CSV, columns by header, typed as the accounts table."""
    from booksmith.sources.tables import clean_accounts, reject_repeated

    df = clean_accounts(read_csv_by_header(spark, path, ACCOUNTS_HEADERS))
    return reject_repeated(df, "account", "accounts")


def scan_balances(spark: SparkSession, path: str) -> DataFrame:
    """Balance snapshot CSV (Account, Balance, Last Updated)."""
    from booksmith.sources.tables import clean_balances, reject_repeated

    df = clean_balances(read_csv_by_header(spark, path, BALANCES_HEADERS))
    return reject_repeated(df, "account", "balances")


def scan_feed(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every bank export CSV under ``path`` (or in a list of paths) as one typed table, overlaps included.

    ``export_file`` is the file name and ``exported_at`` its modification time.
    Exports hold no line breaks inside values, so large files are read in splits.
    A blank description is "", since a CSV file doesn't tell it from a null.
    """
    from booksmith.sources.tables import clean_feed

    raw = read_csv_by_header(spark, path, FEED_HEADERS, with_file=True, multi_line=False)
    raw = raw.withColumnRenamed("_file_name", "export_file").withColumnRenamed("_file_time", "exported_at")
    return clean_feed(raw.withColumn("description", F.coalesce("description", F.lit(""))))


def scan_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """A ledger CSV with workbook headers, cleaned as the refresh expects."""
    from booksmith.sources.tables import clean_ledger

    headers = {n: LEDGER_HEADERS[n] for n, _ in LEDGER_FIELDS}
    raw = read_csv_by_header(spark, path, headers)
    raw = raw.withColumn("credit_limit", F.lit(None).cast("double"))
    return clean_ledger(raw)
