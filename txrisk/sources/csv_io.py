"""CSV sources and sinks: raw staging files, report exports and their re-reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.schemas import STAGING
from txrisk.session import checkpointed


def read_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw transaction CSV files with a header, bound by position to the 39 staging columns.

    Header names are ignored; every value must parse as its column's type, otherwise the read
    fails (no row is returned).  Empty fields are nulls; text keeps its exact spelling.  All
    columns are parsed before this returns, so a bad value shows whatever is selected later.
    """
    return checkpointed(
        spark.read.schema(STAGING)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Export with a header; booleans as true/false, dates as YYYY-MM-DD, decimals plain."""
    out = df.select(*[
        F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType)
        else F.col(f.name) for f in df.schema.fields])
    (out.write.option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV folder with every column as text (callers convert what they use)."""
    return (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def parse_flag(col: str) -> F.Column:
    """t / true / 1 are true and f / false / 0 are false, any case, spaces trimmed; else null."""
    norm = F.lower(F.trim(F.col(col)))
    return F.when(norm.isin("t", "true", "1"), F.lit(True)).when(
        norm.isin("f", "false", "0"), F.lit(False))


def parse_number(col: str) -> F.Column:
    """The value as a double, null when it does not parse or is NaN."""
    v = F.col(col).try_cast("double")
    return F.when(~F.isnan(v), v)


def read_named_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw transaction CSV files bound by header name, types inferred, with the delivered
    header names mapped to the warehouse names (``Time`` -> ``time_seconds`` and so on)."""
    from txrisk.schemas import STAGING_COLUMNS, STAGING_CSV_HEADER
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    names = dict(zip(STAGING_CSV_HEADER, STAGING_COLUMNS))
    return df.withColumnsRenamed({c: names[c] for c in df.columns if c in names})
