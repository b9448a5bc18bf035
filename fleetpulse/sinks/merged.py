"""Tables that batches are merged into, reading only the parts a batch touches.

Without a transactional table format, a merge is stored as the batch's own folder
(``<path>/batch=<id>``, overwritten if the batch is replayed), and rows of equal key are
folded into one when they are read. Rows lie in parts, such as days or buckets of a key,
so a merge reads only those parts it has rows for.

:meth:`MergedTable.compact` folds the parts that changed into ``<path>/upto=<id>``, so
that readers do not collect ever more batches. It adds folders and removes none: a reader
or a replayed batch that started before still finds all it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Fold = Callable[[DataFrame], DataFrame]


def newest(keys: Sequence[str], order: Sequence[str] = ()) -> Fold:
    """Keep per key the row with the greatest ``order``, among equals that of the latest batch."""
    def fold(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        best = F.max(F.struct(*(F.col(c).alias(f"by_{c}") for c in order), F.col("batch").alias("by_batch"), *rest))
        return rows.groupBy(*keys).agg(best.alias("best")).select(*keys, *(f"best.{c}" for c in rest))
    return fold


def summed(keys: Sequence[str], *counts: str) -> Fold:
    """Add up ``counts`` per key."""
    return lambda rows: rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts), F.max("batch").alias("batch"))


def greatest(keys: Sequence[str], value: str) -> Fold:
    """Keep the greatest ``value`` per key."""
    return lambda rows: rows.groupBy(*keys).agg(F.max(value).alias(value), F.max("batch").alias("batch"))


def last_version(part: str) -> Fold:
    """Keep of each part only the rows of the latest batch that wrote it, as that batch wrote it anew."""
    return lambda rows: rows.join(rows.groupBy(part).agg(F.max("batch").alias("batch")), [part, "batch"])


class MergedTable:
    """Rows of ``schema`` in parts by the column ``part`` (a date or a whole number), folded on reading by ``fold``."""

    def __init__(self, path: str, schema: str, part: str, fold: Fold | None = None):
        self.path, self.schema, self.part = path.rstrip("/"), schema, part
        self.fold = fold or (lambda rows: rows)
        self.columns = [field.split()[0] for field in schema.split(",")]

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch; storing the same batch again replaces them."""
        rows.select(*self.columns).write.mode("overwrite").partitionBy(self.part).parquet(f"{self.path}/batch={batch_id}")

    def _found(self, spark: SparkSession, pattern: str) -> list[list[str]]:
        """Names of the folders below the table that match, from the outer to the inner one."""
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        depth = pattern.count("/") + 1
        return [f.getPath().toString().rsplit("/", depth)[1:] for f in found or ()]

    def _complete(self, spark: SparkSession, kind: str, before: int | None) -> list[int]:
        ids = sorted(int(folder.split("=")[1]) for folder, _ in self._found(spark, f"{kind}=*/_SUCCESS"))
        return [i for i in ids if before is None or i < before]

    def _rows(self, spark: SparkSession, parts: Iterable | None, before: int | None) -> DataFrame:
        wanted = None if parts is None else {f"{self.part}={p}" for p in parts}
        compacted = self._complete(spark, "upto", before)
        last = compacted[-1] if compacted else -1
        # The latest compacted form of each part, and the batches after the last compaction.
        latest = {}
        for folder, part in sorted(self._found(spark, f"upto=*/{self.part}=*"), key=lambda f: int(f[0].split("=")[1])) if compacted else ():
            if int(folder.split("=")[1]) in compacted and (wanted is None or part in wanted):
                latest[part] = f"{self.path}/{folder}/{part}"
        batches = [f"{self.path}/batch={i}" for i in self._complete(spark, "batch", before) if i > last]
        reader = spark.read.option("basePath", self.path)
        columns = [*self.columns, "batch"]
        rows = spark.createDataFrame([], f"{self.schema}, batch BIGINT")
        if batches:
            rows = reader.schema(f"{self.schema}, batch BIGINT").parquet(*batches).select(*columns)
            if parts is not None:
                rows = rows.where(F.col(self.part).isin(list(parts)))
        if latest:
            rows = rows.unionByName(reader.schema(f"{self.schema}, batch BIGINT, upto BIGINT").parquet(*latest.values()).select(*columns))
        return self.fold(rows)

    def read(self, spark: SparkSession, parts: Iterable | None = None, before: int | None = None) -> DataFrame:
        """Folded rows of all parts or of ``parts``, as they were ``before`` a batch if one is given."""
        return self._rows(spark, parts, before).select(*self.columns)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch, as they were added."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch_id}")

    def compact(self, spark: SparkSession, before: int, every: int = 1) -> None:
        """Fold what ``every`` or more batches before the given one have changed since the last time.

        A running batch may be replayed, so only those before it are folded.
        """
        compacted = self._complete(spark, "upto", before)
        last = compacted[-1] if compacted else -1
        batches = [i for i in self._complete(spark, "batch", before) if i > last]
        if len(batches) < every:
            return
        changed = spark.read.option("basePath", self.path).schema(f"{self.schema}, batch BIGINT") \
            .parquet(*(f"{self.path}/batch={i}" for i in batches)).select(self.part).distinct()
        self._rows(spark, [r[0] for r in changed.collect()], before) \
            .write.mode("overwrite").partitionBy(self.part).parquet(f"{self.path}/upto={batches[-1]}")


def insert_absent(table: MergedTable, rows: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
    """Store those rows of a batch whose key no earlier batch holds, one for each key, and return them as stored.

    Equal keys must lie in the same part, so only the parts of the batch are searched.
    """
    spark = rows.sparkSession
    parts = [r[0] for r in rows.select(table.part).distinct().collect()]
    stored = table.read(spark, parts, batch_id).select(*keys)
    table.add(rows.dropDuplicates(list(keys)).join(stored, list(keys), "left_anti"), batch_id)
    return table.read_batch(spark, batch_id)
