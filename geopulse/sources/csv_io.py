"""CSV export and import with a header line and a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header line; NULLs become empty fields, empty strings ``""``.

    ``single_file`` funnels the rows through one task and should only be used
    for small, aggregated outputs such as the gold index.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", True).option("nullValue", "").option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True, multi_line: bool = True) -> DataFrame:
    """Read CSV with an explicit schema (never inferred); empty fields read as NULL, ``""`` as an empty string.

    ``multi_line=False`` lets Spark split large files among tasks; use it where no string holds a line break.
    """
    # The reader gives unquoted empty fields the null marker; one that no text holds keeps them apart from "".
    return (spark.read.schema(schema).option("header", header).option("nullValue", "\u0000")
                 .option("mode", "PERMISSIVE").option("multiLine", multi_line).csv(path))
