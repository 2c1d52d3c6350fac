"""Written stage tables: each clean table is computed once for each state of its inputs.

A stage is written under ``<shared folder>/stages/<version>/<name>/<fingerprint>``.  The
fingerprint covers path, size and modification time of every file of the raw tables
that the stage rests on, so a new file renews the stages that need it and no others, and the
library's version keeps tables apart that were made by other rules.  Each attempt
to write a stage has a folder of its own and counts once Spark has marked it as complete, so
a reader never sees half a table, on object stores either.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel import __version__
from riskpanel.session import checkpoint_dir


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of path, size and modification time of every file in the given tables, found without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    one = F.xxhash64("path", "length", F.col("modificationTime").cast("double"))
    row = files.select(one.alias("file")).agg(F.count("*").alias("n"), F.bit_xor("file").alias("files")).first()
    return f"{row.n}-{(row.files or 0) & (1 << 64) - 1:016x}"


class StageStore:
    """Reads a stage table if it was written for the same inputs, else writes it first."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/stages/{__version__}"
        self._prints: dict[tuple[str, ...], str] = {}

    def folder(self, name: str, inputs: list[str]) -> str:
        key = tuple(sorted(inputs))
        if key not in self._prints:
            self._prints[key] = input_fingerprint(self.spark, list(key))
        return f"{self.root}/{name}/{self._prints[key]}"

    def complete(self, folder: str) -> str | None:
        """An attempt in the folder that was written to its end, if there is one."""
        done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        return min((str(status.getPath().getParent()) for status in found or []), default=None)

    def get(self, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
        folder = self.folder(name, inputs)
        written = self.complete(folder)
        if written is None:
            written = f"{folder}/{uuid.uuid4().hex}"
            build().write.parquet(written)
        return self.spark.read.parquet(written)
