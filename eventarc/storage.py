"""Where jobs keep what they write: archive objects, receipts, rejects, state.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``. A job's folder is derived from the job name and
its input folder, so a rerun of the same job on the same input finds what the
earlier runs left.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir must name a folder shared by all executors")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str, work_root: str | None = None) -> str:
    """Stable output folder of ``job`` run on the tables in ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    base = work_root.rstrip("/") if work_root else f"{shared_root(spark)}/eventarc"
    return f"{base}/{job}/{digest}"


def store(df: DataFrame, job: str, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Compute ``df`` once into a new folder of ``job`` and return the stored rows."""
    path = f"{job_dir(df.sparkSession, job, data_dir, work_root)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
