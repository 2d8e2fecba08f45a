"""Helpers shared by the corpus operators: written intermediates and file access from tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from repo_pulse.sources.workspace import job_dir


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work root and read it back.

    This computes an expensive step once and cuts its lineage: a lost executor then costs a
    re-read, not a recomputation.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, job: str) -> str:
    """A new shared folder as a full URI, which tasks can open with ``open_store``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(job_dir(spark, job))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    return re.sub(r"^file:/+", "file:///", store.makeQualified(path).toString())


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri`` (local or shared disk, HDFS or an object store)."""
    return fs.FileSystem.from_uri(uri)


def byte_slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into slices whose texts in ``column`` hold about ``limit`` bytes, so that
    working memory does not follow the number of rows in an Arrow batch."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def each_row_a_task(files: DataFrame) -> DataFrame:
    """Spread a short table of files so that every task gets about one row."""
    return files.coalesce(1).repartition(max(1, files.count()))
