"""Session, table and scratch-space helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "glossa", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def one_thread_per_task(spark: SparkSession) -> None:
    """From now on NumPy uses one thread in every Python task, unless the session chose a number.

    Spark gives each core a task of its own. If each task starts a thread for every core as well, matrix products
    take many times as long.
    """
    for name in ("OPENBLAS_NUM_THREADS", "MKL_NUM_THREADS"):
        spark.sparkContext.environment.setdefault(name, "1")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table `<tables_dir>/<name>.parquet`, with a declared schema if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`; None if nothing was written there yet. Any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    Jobs write their intermediate and output tables below it, so that lineage can be cut
    and work survives the loss of an executor. A machine-local folder is never assumed.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # Single-machine session: the local disk is shared by every executor thread.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="glossa-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/glossa/{name}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite", **options) -> DataFrame:
    """Write a table as Parquet and read it back, cutting the lineage behind it."""
    df.write.mode(mode).options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def count_at_most(df: DataFrame, limit: int) -> int:
    """Count rows, but stop once `limit` is exceeded; used to prove a side is small."""
    return df.limit(limit + 1).count()


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = 2_000_000) -> DataFrame:
    """Join, broadcasting `small` only after checking that it holds at most `max_rows` rows.

    Past the bound the join falls back to a shuffle join that Spark (and AQE) plans.
    """
    from pyspark.sql import functions as F

    if count_at_most(small, max_rows) <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
