"""Readers for raw log files: headerless UTF-8 text, one click per line.

The input is a single file, a flat folder of files, or a folder partitioned as ``log_date=2024-03-17/<file>``.
Multi-part logs may use ``log_date=2024-03-17/file_name=<file>/`` folders instead of single files. Log lines contain
no date, so jobs that need one take it from the partition path or from the caller.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from clickwake.functions.text import unescape_path
from clickwake.sources import files


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read log lines from any supported input layout as ``file_name`` and ``line``."""
    df = _scan(spark, path, "text")
    return df.select(_file_name(df), col("value").alias("line"))


def read_log_files(
    spark: SparkSession, path: str, log_date: date | None = None
) -> DataFrame:
    """Read log lines as ``file_name``, ``log_date`` and ``line``."""
    return _select_dated_lines(
        _with_log_date(_scan(spark, path, "text"), path, log_date)
    )


def stream_log_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_log_files`, but stream files as they arrive in a folder's date partitions."""
    _require_path_exists(spark, folder)
    reader = spark.readStream.schema("value string, log_date date")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_dated_lines(reader.text(folder))


def list_log_files(
    spark: SparkSession, path: str, log_date: date | None = None
) -> DataFrame:
    """List the input files as ``file_name`` and ``log_date`` without opening them."""
    files_df = _with_log_date(_scan(spark, path, "binaryFile"), path, log_date)
    return files_df.select(_file_name(files_df), "log_date").distinct()


def list_file_names(spark: SparkSession, path: str) -> DataFrame:
    """List the distinct ``file_name`` values in any supported input layout without opening the files."""
    files_df = _scan(spark, path, "binaryFile")
    return files_df.select(_file_name(files_df)).distinct()


def compute_delivery_revision(spark: SparkSession, path: str) -> str:
    """Compute a fingerprint that changes whenever an input file is added, removed or modified."""
    files_df = _scan(spark, path, "binaryFile")
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def _scan(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    _require_path_exists(spark, path)
    df = spark.read.load(path, file_format)
    if dict(df.dtypes).get("file_name", "string") == "string":
        return df
    # Spark inferred a numeric or date partition type. Force string so file names like 007 and 7 stay distinct.
    return spark.read.load(
        path,
        file_format,
        df.withColumn("file_name", col("file_name").cast("string")).schema,
    )


def _select_dated_lines(df: DataFrame) -> DataFrame:
    return df.select(_file_name(df), "log_date", col("value").alias("line"))


def _with_log_date(df: DataFrame, path: str, log_date: date | None) -> DataFrame:
    if "log_date" in df.columns:
        if log_date:
            raise ValueError(f"{path} has folders per day, so it takes no log date")
        return df.withColumn("log_date", col("log_date").cast("date"))
    if not log_date and df.inputFiles():
        raise ValueError(
            f"give a log date, or put the files in folders named {path}/log_date=yyyy-MM-dd"
        )
    return df.withColumn("log_date", lit(log_date).cast("date"))


def _file_name(df: DataFrame) -> Column:
    if "file_name" in df.columns:
        return col("file_name")
    return unescape_path(col("_metadata.file_name")).alias("file_name")


def _require_path_exists(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"the input {path} does not exist")
