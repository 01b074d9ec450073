"""Lossless UTF-8 CSV I/O that preserves surrounding whitespace, commas, quotes and line breaks."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from dockcast.sources import files

# Session config key. Set it to false to declare that no quoted input field spans multiple lines.
QUOTED_LINE_BREAKS_KEY = "spark.dockcast.csv.quotedLineBreaks"

# Part files have five-digit numbers, so names sort in partition order only up to this many files.
MAX_ORDERED_FILES = 100_000

# Compressed and multiline files are not splittable (one task reads each), so cap their row count.
ROWS_PER_FILE = 1_000_000

# Spark's own parsers would accept `2014` and `2014-03-05 junk` as dates, and `72F` as a number.
_STRICT_TYPE_PATTERNS = {
    DateType(): r"\d{4}-\d\d-\d\d",
    DoubleType(): r"(?i)nan|[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)",
}

_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_options(
    schema: StructType, *, header: bool = True, keep_empty_text: bool = False
) -> dict:
    """Return reader options that fail the job if a header or value does not match the schema.

    Empty fields are read as null. With `keep_empty_text`, a quoted empty field is read as an empty
    string, which is how `write_csv` distinguishes the two.
    """
    options = {
        **_DIALECT,
        "header": header,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Only string columns can contain line breaks; files without them remain splittable.
        "multiLine": any(isinstance(field.dataType, StringType) for field in schema),
    }
    if keep_empty_text:
        # Spark reads any value equal to `nullValue` as null, so use a sentinel not found in the data.
        options["nullValue"] = uuid.uuid4().hex
    return options


def input_options(
    spark: SparkSession, schema: StructType, *, header: bool = True
) -> dict:
    """Return `read_options` for raw input files.

    A file that may contain quoted line breaks is read by a single task. This is never inferred:
    files are split across tasks only if the session config declares that there are none.
    """
    options = read_options(schema, header=header)
    options["multiLine"] &= (
        spark.conf.get(QUOTED_LINE_BREAKS_KEY, "true").lower() != "false"
    )
    return options


def raw_schema(schema: StructType) -> StructType:
    """Return the schema with dates and doubles as strings, for `cast_strictly` to validate."""
    return StructType(
        [
            (
                StructField(f.name, StringType())
                if f.dataType in _STRICT_TYPE_PATTERNS
                else f
            )
            for f in schema
        ]
    )


def cast_strictly(raw: DataFrame, schema: StructType) -> DataFrame:
    """Cast date and double columns from strings, failing the job on any malformed value."""

    def cast_field(field: StructField) -> Column:
        raw_col = F.col(field.name)
        is_valid = raw_col.isNull() | raw_col.rlike(
            rf"\A(?:{_STRICT_TYPE_PATTERNS[field.dataType]})\z"
        )
        error = F.raise_error(F.concat(F.lit(f"Malformed {field.name}: "), raw_col))
        return F.when(is_valid, raw_col.cast(field.dataType)).otherwise(error)

    return raw.withColumns(
        {f.name: cast_field(f) for f in schema if f.dataType in _STRICT_TYPE_PATTERNS}
    )


def write_options(*, header: bool = True) -> dict:
    """Return writer options for files that round-trip through `read_options`."""
    return {**_DIALECT, "header": header}


def storage_options(n_rows: int) -> dict:
    """Return writer options that cap rows per file and enable gzip if `n_rows` exceeds the cap."""
    compression = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    return {
        "maxRecordsPerFile": ROWS_PER_FILE,
        **(compression if n_rows > ROWS_PER_FILE else {}),
    }


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, header: bool = True
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same line endings, using an explicit schema."""
    options = input_options(spark, schema, header=header)
    if options["multiLine"] and header:
        # When Spark auto-detects CRLF line endings, it also rewrites CRLF inside quoted fields.
        first_line = spark.read.text(path, lineSep="\n").first()
        if first_line and first_line.value.endswith("\r"):
            options["lineSep"] = "\r\n"
    raw_df = spark.read.schema(raw_schema(schema)).options(**options).csv(path)
    return cast_strictly(raw_df, schema)


def write_csv(
    df: DataFrame, folder: str, *, header: bool = True, **options: object
) -> None:
    """Write one file per partition, named in partition order, overwriting any previous export.

    Extra `options`, such as the `storage_options` for a large table, are passed to the writer.
    """
    files.require_replaceable(df.sparkSession, folder)
    error_message = (
        f"over {MAX_ORDERED_FILES} files would not sort by name; use fewer partitions"
    )
    within_file_limit = F.assert_true(
        F.spark_partition_id() < MAX_ORDERED_FILES, error_message
    ).isNull()
    writer = df.filter(within_file_limit).write.mode("overwrite")
    writer.options(**write_options(header=header), **options).csv(folder)
