"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage of iterative jobs, and tells the
planner its real size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import WRITE_OPTIONS
from tillhouse.sources import filesystem

_INPUT_BYTES_PER_FILE = 4 << 20
_NO_LIMIT = (1 << 31) - 1


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique scratch folder that is deleted when the application exits."""
    folder = f"{shared_folder(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"
    fs, path = filesystem.resolve_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder and delete it after the block, so long jobs do not accumulate them."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, path = filesystem.resolve_path(spark, folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def materialize(df: DataFrame, folder: str | None = None, **options: str) -> DataFrame:
    """Write `df` to a new table under `folder` (default: a new scratch folder) and read it back.

    `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    df.coalesce(_max_output_files(df)).write.options(
        **WRITE_OPTIONS, **options
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _max_output_files(df: DataFrame) -> int:
    """Return the output file limit: one per core or per few MB of input, whichever is greater.

    Writing one file per shuffle partition would mostly add small-file overhead.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    files_by_size = min(input_bytes // _INPUT_BYTES_PER_FILE, _NO_LIMIT)
    return max(df.sparkSession.sparkContext.defaultParallelism, files_by_size)
