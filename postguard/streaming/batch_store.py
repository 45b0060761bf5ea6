"""A table that grows by numbered batches, merged into one from time to time.

A stream leaves a small batch behind with every step, and reading gets slower with each of them. Here all
finished batches can be merged, at any moment, while others read. A batch counts once Spark has marked its
folder as finished, and so does a merged one: that mark is the one step that switches readers over.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postguard.streaming.sinks import batch_folder


class BatchStore:
    """The batches under ``root``, written in order of their numbers by one job at a time.

    ``merge`` makes one table of rows from any number of batches, such as one row per key; applied to its own
    result and further batches, it must give what it gives for all of them. Without it, rows are kept as they are.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, source: str = "parquet",
        options: Mapping[str, str] | None = None, merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark, self.root, self.schema, self.source = spark, root.rstrip("/"), schema, source
        self.options, self.merge = dict(options or {}), merge
        self._made: set[str] = set()
        self._replaced: set[str] = set()

    def write(self, batch: DataFrame, number: int, split_by: str | None = None) -> bool:
        """Add a batch; False if it is there already, by itself or merged, as after a restart.

        ``split_by`` names a column whose values get a folder each. It isn't kept as a column.
        """
        merged, batches = self._finished()
        if number <= merged or number in batches:
            return False
        out = batch.write.format(self.source).options(**self.options).mode("overwrite")
        self._save(out if split_by is None else out.partitionBy(split_by), batch_folder(self.root, number))
        return True

    def read(self) -> DataFrame:
        """Every finished batch exactly once. What this returns stays readable during the next compaction."""
        return self._rows(*self._finished())

    def compact(self) -> bool:
        """Merge all finished batches into one; False if there is nothing new to merge.

        The files that this replaces are deleted by the next compaction, so that readers can finish. Only those that this
        object wrote are: :meth:`replaced_folders` lists what earlier jobs left.
        """
        merged, batches = self._finished()
        if not batches:
            return False
        self._save(self._rows(merged, batches).write.format(self.source).options(**self.options).mode("overwrite"),
                   self._merged_folder(max(batches)))
        for folder in self._replaced:
            path, files = self._files(folder)
            files.delete(path, True)
        self._made -= self._replaced
        self._replaced = self._made - {self._merged_folder(max(batches))}
        return True

    def replaced_folders(self) -> list[str]:
        """Folders that new readers no longer use."""
        merged, _ = self._finished()
        old = {f"{self.root}/{name}={n}" for name, n in self._marked() if n <= merged}
        return sorted(old - {self._merged_folder(merged)})

    def _merged_folder(self, last: int) -> str:
        return f"{self.root}/merged_to={last}"

    def _save(self, writer, folder: str) -> None:
        writer.save(folder)
        self._made.add(folder)

    def _files(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _marked(self) -> list[tuple[str, int]]:
        """Kind and number of each finished folder."""
        path, files = self._files(f"{self.root}/*=*/_SUCCESS")
        names = [f.getPath().getParent().getName().split("=") for f in files.globStatus(path) or []]
        return [(name, int(number)) for name, number in names]

    def _finished(self) -> tuple[int, list[int]]:
        """The last batch that is merged (-1: none), and the finished ones after it."""
        marked = self._marked()
        merged = max((n for name, n in marked if name == "merged_to"), default=-1)
        return merged, sorted(n for name, n in marked if name == "batch_id" and n > merged)

    def _rows(self, merged: int, batches: list[int]) -> DataFrame:
        folders = [self._merged_folder(merged)] * (merged >= 0) + [batch_folder(self.root, n) for n in batches]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        # Folders of split batches aren't columns: merged batches don't have them.
        reader = self.spark.read.format(self.source).schema(self.schema).options(**self.options)
        rows = reader.option("recursiveFileLookup", "true").load(folders)
        return rows if self.merge is None or not batches else self.merge(rows)
