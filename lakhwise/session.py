"""Session helpers: a configured session and the shared work folder.

Result tables, saved models and streaming checkpoints live under one shared folder.
It is read from the session (``lakhwise.output.dir``, else ``spark.checkpoint.dir``);
only a local session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "lakhwise.output.dir"


def build_session(master: str | None = None, app_name: str = "lakhwise",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on.

    UTC session time, ANSI SQL, adaptive execution (partition coalescing and
    skew-join splitting) and Arrow transfer for the few pandas steps.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _configured_checkpoint_base(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, as configured."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value.rstrip("/") if value else None


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this application (under the shared folder).

    A local session without a configured folder gets a fresh temporary one; a
    cluster session without one is an error, because a machine-local folder does
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    base = _configured_checkpoint_base(spark)
    if base is None:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
        base = tempfile.mkdtemp(prefix="lakhwise-ckpt-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    For results that several later steps read: they survive lost executors, are not
    computed again, and each reader loads only the columns it needs.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder that holds written result tables, saved models and stream state.

    It must outlive one application (a restarted stream resumes from its state
    there), so it hangs off the configured shared folder, not off the
    per-application checkpoint subfolder.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    base = _configured_checkpoint_base(spark)
    if base is None:
        base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/lakhwise-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named result under the output folder."""
    return "/".join([output_root(spark), *parts])


def input_key(data_dir: str) -> str:
    """Short stable key of an input folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def result_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of a job's written result for one input folder.

    Keyed by the input folder, so jobs over different inputs never overwrite
    each other's results; a rerun over the same input replaces them.
    """
    return output_path(spark, "results", input_key(data_dir), *parts)
