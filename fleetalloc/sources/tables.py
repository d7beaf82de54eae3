"""Read the input tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetalloc.schemas import BY_TABLE


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet file or folder each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(BY_TABLE[name]).parquet(table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, n) for n in names]


def stream_input(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Streaming read of the Parquet files of table ``name`` arriving in ``folder``.

    The schema is declared, as a file stream requires.  ``file_glob`` picks
    the table's files when the folder holds other tables too;
    ``max_files_per_trigger`` bounds how much one micro-batch takes in.
    """
    reader = spark.readStream.schema(BY_TABLE[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name`` stored as ``<name>.parquet`` in ``data_dir``, one file or a folder of part files."""
    path = table_path(data_dir, name)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return stream_input(spark, path, name, max_files_per_trigger)
    return stream_input(spark, data_dir, name, max_files_per_trigger, file_glob=f"{name}.parquet")
