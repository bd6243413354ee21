"""Stream sources and the folders that hold a stream's progress and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakhwise.session import input_key, output_path
from lakhwise.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name``: one file, or a folder that files arrive in.

    New files are picked up by later triggers. The path is a pattern because a stream does
    not take the path of a single file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")


def stream_dirs(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) of one job over one input folder.

    Keyed by the input folder, so a restart resumes its own progress and two
    inputs never share state.
    """
    base = output_path(spark, "streams", f"{job}-{input_key(data_dir)}")
    return f"{base}/checkpoint", f"{base}/output"


def run_available(query) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
