"""Makes this package importable by the Python workers of a cluster."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_shipped: set[str] = set()


def _tidy(function):
    """``function``, after which the memory that it has freed goes back to the system.

    A Python worker stays for later tasks, and would otherwise keep what its largest task took.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
            if trim:
                trim(0)
    return run


def map_arrow(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` for a function of this package, which is sent along with the job.

    The package is zipped and added to the application once, so that it need
    not be installed on the executors.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).parent.parent
        archive = f"{tempfile.mkdtemp(prefix='wayline-package-')}/{package.name}.zip"
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for file in sorted(package.rglob("*.py")):
                z.write(file, file.relative_to(package.parent))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    return df.mapInArrow(_tidy(function), schema)
