"""Loading the extract from CSV into the bronze table.

The extract is read with the fixed 36-column text schema, bound by
position; nothing is inferred. Fields split at commas outside double
quotes, a doubled quote inside a quoted field stands for one, empty fields
(quoted or not) are NULL, and all other text - padding, backslashes,
accents, line feeds inside quotes - is kept. A record whose field count is
not 36 is not loaded; it goes to a quarantine table with its file name and
line number.

Two entry points share these rules: ``parse_csv_lines`` for files already
split into (file_name, line_no, line) rows, and ``read_csv_files`` for CSV
files read directly by Spark's CSV source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peoplelake.schema import BRONZE_SCHEMA, RAW_COLUMNS
from peoplelake.session import ensure_checkpointing

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# A quoted field: a quote, then runs of non-quote characters or doubled quotes, then a quote.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def field_count(line: F.Column) -> F.Column:
    """Number of fields in a CSV record: commas outside quoted fields, plus one."""
    bare = F.regexp_replace(line, _QUOTED_FIELD, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def parse_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split (file_name, line_no, line) rows into loaded records and quarantined lines.

    Line 1 of each file is its header and is skipped. Returns the records as
    the 36 bronze text columns, and the rejected lines with their field count.
    """
    body = lines.filter(F.col("line_no") > 1).withColumn("fields", field_count(F.col("line")))
    good = body.filter(F.col("fields") == len(RAW_COLUMNS))
    ddl = ", ".join(f"`{c}` STRING" for c in RAW_COLUMNS)
    parsed = good.select(F.from_csv(F.col("line"), ddl, CSV_OPTIONS).alias("r"))
    records = parsed.select(*[F.col("r").getField(c).alias(c) for c in RAW_COLUMNS])
    rejected = body.filter(F.col("fields") != len(RAW_COLUMNS)).select("file_name", "line_no", "line", "fields")
    return records, rejected


def read_csv_files(spark: SparkSession, path: str, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with a header line; return (records, rejected rows).

    ``multi_line`` lets quoted fields span physical lines; it stops Spark
    from splitting a file between tasks, so it stays off unless needed.
    Rejected rows carry the file name and the raw record text.
    """
    schema = T.StructType(list(BRONZE_SCHEMA.fields) + [T.StructField("_corrupt_record", T.StringType(), True)])
    options = dict(CSV_OPTIONS, header="true", enforceSchema="true", multiLine=str(multi_line).lower(),
                   columnNameOfCorruptRecord="_corrupt_record", encoding="UTF-8")
    parsed = spark.read.schema(schema).options(**options).csv(path).withColumn("file_name", F.input_file_name())
    # The files are parsed once and kept in the shared checkpoint folder: both outputs read
    # that copy, and Spark only lets a query select on the corrupt-record column of parsed rows.
    ensure_checkpointing(spark)
    df = parsed.checkpoint(eager=True)
    records = df.filter(F.col("_corrupt_record").isNull()).select(*RAW_COLUMNS)
    rejected = df.filter(F.col("_corrupt_record").isNotNull()).select(
        "file_name", F.col("_corrupt_record").alias("line"))
    return records, rejected


# --- Reference SQL (DuckDB) ----------------------------------------------------

def _ingest_sql() -> str:
    fields = []
    for i, c in enumerate(RAW_COLUMNS, start=1):
        f = f"f[{i}]"
        fields.append(f"CASE WHEN {f} = '' OR {f} = '\"\"' THEN NULL WHEN starts_with({f}, '\"') "
                      f"THEN replace(substring({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END AS \"{c}\"")
    return ("WITH b AS (SELECT regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"|[^,\"]*),', 1) AS f "
            "FROM csv_lines WHERE line_no > 1) "
            f"SELECT {', '.join(fields)} FROM b WHERE len(f) = {len(RAW_COLUMNS)}")


INGEST_CSV_SQL = _ingest_sql()
