"""Round-trip CSV I/O that preserves leading zeros, surrounding whitespace, quotes, line breaks and empty strings."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": True, "escape": '"'}

# With the default nullValue, Spark reads a quoted empty string as null. With a sentinel that never occurs
# in the data, only unquoted empty fields are null.
UNUSED_NULL_MARKER = "\0null\0"


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for CSV with a header that fails on malformed rows instead of filling them with nulls."""
    return spark.read.options(
        **CSV_OPTIONS, multiLine=True, nullValue=UNUSED_NULL_MARKER, mode="FAILFAST"
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or a directory of CSV files."""
    return csv_reader(spark).csv(path).columns


def write_report(report: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory, one per partition and in partition order.

    Arrays are serialized as JSON so that codes containing commas stay intact.
    """
    json_columns = {
        name: F.to_json(name)
        for name, data_type in report.dtypes
        if data_type.startswith("array")
    }
    writer = report.withColumns(json_columns).write.options(**CSV_OPTIONS)
    writer.csv(
        path,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by ``write_report``, failing if its header does not match ``schema``."""
    return csv_reader(spark).csv(path, schema=schema, lineSep="\n", enforceSchema=False)
