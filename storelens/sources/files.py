"""CSV and Parquet files in and out.

Reading keeps Spark's CSV defaults (backslash escape, one record per line) so
files exported by earlier runs read back the same way; any reader option can
be passed through. Writers refuse to touch an existing target folder unless
the caller asks for it to be replaced (``replace=True``); they write in
parallel by default, and ``single_file=True`` funnels the result through one
task to get a single part file, which serialises the last stage and is meant
for small exports only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SECTION_SIGN = "§"


def write_mode(replace: bool) -> str:
    """Spark save mode: replace the target only when the caller asked for it."""
    return "overwrite" if replace else "errorifexists"


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Headered CSV bound to ``schema`` by position (header names are ignored).

    Short records are padded with NULL, long records cut, empty fields NULL.
    """
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=True, **options)


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Headered CSV with column types inferred from the values (one extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True, **options)


def write_delimited(
    df: DataFrame, path: str, sep: str = SECTION_SIGN, single_file: bool = False, replace: bool = False
) -> None:
    """Write headered delimited text to ``path``; blanks around values are kept."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(write_mode(replace))
        .option("header", True)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# A null marker that never occurs in text: the writer emits NULL as an empty
# unquoted field and an empty string as "", and with the default marker ("")
# the reader would turn both into NULL.
_NO_NULL_MARKER = "\u0000"


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = SECTION_SIGN
) -> DataFrame:
    """Read back a folder written by :func:`write_delimited`, exactly.

    Quoted values may span lines, blanks are kept, an empty string stays an
    empty string and an empty unquoted field is NULL.
    """
    return spark.read.csv(
        path,
        header=True,
        schema=schema,
        sep=sep,
        encoding="UTF-8",
        multiLine=True,
        nullValue=_NO_NULL_MARKER,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_parquet_gzip(
    df: DataFrame, path: str, single_file: bool = False, replace: bool = False
) -> None:
    """Write gzip-compressed Parquet to ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(write_mode(replace)).option("compression", "gzip").parquet(path)
