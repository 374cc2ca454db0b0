"""Make this package importable in Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import granary

BATCH_ROWS = 2000


def context_with_package(spark: SparkSession) -> SparkContext:
    """The Spark context, after the package was sent along with its tasks once.

    The archive lies in the temporary folder of the process that calls this; Spark's own file
    service hands it to the executors.
    """
    context = spark.sparkContext
    if not any(name.startswith("granary-tasks") for name in context._python_includes):
        root = Path(granary.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="granary-")) / "granary-tasks.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(root.rglob("*.py")):
                out.write(file, file.relative_to(root.parent))
        context.addPyFile(str(archive))
        # Texts can be long: fewer rows per batch bound the memory of Python workers.
        if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return context
