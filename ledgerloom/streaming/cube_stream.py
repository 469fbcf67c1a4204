"""Incremental load of cube fact files with Structured Streaming.

Fact files are read as a file stream and appended, typed, to the staged
fact table by the file sink.  The stream's checkpoint records which files
were taken and the sink's log records which output files were committed,
so a stop at any point followed by a restart neither drops nor repeats
rows: an interrupted batch is replayed and its uncommitted files ignored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.cube import conform_cube_facts
from ledgerloom.session import work_dir


def cube_facts_stream_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                           files_per_batch: int = 100, base_path: str | None = None) -> DataFrame:
    """Append every not yet loaded fact file below ``source`` to ``target``.

    ``source`` is a folder of fact files, a glob, or one file; for the latter
    two ``base_path`` names the folder that holds them.

    Runs until all files that have arrived are loaded, then returns the
    staged table.  Call it again when new files land.
    """
    schema = spark.read.parquet(source).schema
    # By default Spark skips files that are a week older than the newest one it has seen.
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "36500d"))
    if base_path:
        reader = reader.option("basePath", base_path)
    stream = reader.parquet(source)
    query = (conform_cube_facts(stream).writeStream
             .format("parquet")
             .option("path", target)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(target)


def cube_facts_stream_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the cube facts below ``root`` into a staged table in the work folder."""
    source = f"{root.rstrip('/')}/cube_facts*.parquet"
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = f"{work_dir(spark)}/ledgerloom/cube_facts_stream/{tag}"
    return cube_facts_stream_load(spark, source, f"{base}/table", f"{base}/checkpoint")
