"""Session helpers: where jobs may write, and how lineage is cut.

Jobs write their tables under a caller-given path.  When a caller gives none, a
folder under the cluster's shared ``spark.checkpoint.dir`` is used, so the same
code works on a laptop (tests set the setting) and on a cluster (the cluster sets it).
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing in local mode (a laptop or a test run), a private
    temporary folder is registered as the checkpoint folder instead; on a cluster
    a missing setting is an error, because executors need a shared location.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; granary writes its tables and "
                "checkpoints under that shared folder"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="granary-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/granary/{job}/{uuid.uuid4().hex}"


# Intermediate tables written by this process; removed when the process exits.
_MATERIALISED: list[tuple[SparkSession, str]] = []


def _remove_materialised() -> None:
    for spark, path in _MATERIALISED:
        try:
            jvm = spark.sparkContext._jvm
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
        except Exception:
            pass  # the session or file system is already gone; nothing more to do


atexit.register(_remove_materialised)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used after expensive shuffles whose result feeds several actions (for example
    clean rows that feed a scale fit, centres and scores).  Unlike an RDD
    checkpoint, the written table keeps column pruning and size statistics for
    later scans, and it survives lost executors.  The table is removed when the
    Python process exits.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/granary/materialised/{uuid.uuid4().hex}"
    _MATERIALISED.append((spark, path))
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
