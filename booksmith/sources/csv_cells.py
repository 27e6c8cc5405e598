"""CSV files that a table holds, one per row, with the whole content in a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booksmith.sources.csv_files import header_names
from booksmith.sources.tables import MissingColumnsError

# A field is quoted, with inner quotes doubled, or holds neither comma nor line break.
_FIELD = r'(?:"(?:[^"]++|"")*+"?+[^,\r\n]*+|[^",\r\n][^,\r\n]*+)?+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_cells(files: DataFrame, headers: dict[str, str], name: str = "file_name", content: str = "content",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The records of all files as one table of text columns named by ``headers``, with the columns ``keep`` of their file.

    Each file has its own column order, given by its first record; a file that lacks a column raises an
    error. Quoted values may hold commas, line breaks and doubled quotes; spaces are kept; an empty value
    is null. Blank lines are skipped. Only the distinct header lines come to the driver.
    """
    text = F.regexp_replace(F.coalesce(F.col(content), F.lit("")), "^\ufeff", "")
    split = files.select(name, *[c for c in keep if c != name], text.alias("_text"), F.regexp_extract(text, _RECORD, 0).alias("_header"))
    orders = {r["_header"]: header_names(r["_header"]) for r in split.groupBy("_header").agg(F.min(name).alias("file")).collect()
              if _complete(header_names(r["_header"]), headers, r["file"])}
    width = max(map(len, orders.values()), default=1)
    # Where each column stands in this file, from 0.
    places = [F.coalesce(*[F.when(F.col("_header") == line, names.index(h)) for line, names in orders.items()], F.lit(None).cast("int")).alias(f"_at_{n}")
              for n, h in headers.items()]
    # The table can be one small Parquet file with many long texts, so they are dealt out before they are taken apart.
    dealt = split.repartition(name).select(*keep, *places, F.regexp_extract_all("_text", F.lit(_RECORD), F.lit(0)).alias("_records"))
    parsed = F.transform(F.slice("_records", F.lit(2), F.greatest(F.size("_records"), F.lit(1))),
                         lambda record: F.from_csv(record, F.lit(", ".join(f"_c{i} string" for i in range(width))), _OPTIONS))
    # An outer explode: for a plain one Spark adds a filter, which would take every text apart several times more.
    # Records are parsed below it, so filters on their values don't parse them again.
    fields = dealt.select(*keep, *[f"_at_{n}" for n in headers], F.explode_outer(parsed).alias("_parsed")).where(F.col("_parsed").isNotNull())
    fields = fields.withColumn("_fields", F.array(*[F.col(f"_parsed._c{i}") for i in range(width)]))
    return fields.select(*[F.get("_fields", F.col(f"_at_{n}")).alias(n) for n in headers], *keep)


def _complete(names: list[str], headers: dict[str, str], file: str) -> bool:
    if missing := [h for h in headers.values() if h not in names]:
        raise MissingColumnsError(f"{file} lacks column(s): {', '.join(missing)}")
    return True
