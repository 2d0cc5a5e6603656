"""CSV folders: the sink for marts and the scan for delivered text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with one header line, replacing the folder and creating parents.

    Fields holding the delimiter, quotes or line breaks are quoted, with quotes doubled.
    Decimals keep their full scale; NULL becomes an empty field,
    and blanks around a text stay.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    (text.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", False)
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None,
                  multi_line: bool = True) -> DataFrame:
    """Read a CSV folder with a header as text columns, binding by header name; empty fields read as ''.

    Without ``multi_line``, fields can't hold line breaks, but several tasks can share a large file.
    """
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
          .option("inferSchema", False).csv(path))
    cols = columns or df.columns
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])
