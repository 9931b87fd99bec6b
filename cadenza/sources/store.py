"""Keyed tables that take upserts without being rewritten.

A table is a set of base files, dealt to buckets by a hash of the key, and the changes since: one small
folder per upsert. Readers take the newest row of each key. So an upsert writes as much as its batch
holds, and now and then the buckets with many changes are merged into new base files.

Every version has a record of its own that names its files. Files and records are never changed or
removed, so a version stays readable whatever is written later, and a stopped write leaves only
files that no record names.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cadenza.session import read_marker, write_marker

BUCKET_ROWS = 250_000
Part = tuple[str, dict[int, int]]  # a folder, and the rows of each of its buckets that still count


@dataclass(frozen=True)
class StoredTable:
    """One version of a keyed table: the path of its record, and what that says."""

    spark: SparkSession
    record: str
    folder: str
    key: str
    schema: StructType
    buckets: int
    base: tuple[Part, ...]
    changes: tuple[Part, ...]  # oldest first

    @staticmethod
    def create(rows: DataFrame, folder: str, key: str = "id", bucket_rows: int = BUCKET_ROWS) -> StoredTable:
        """Store ``rows`` as the first version of a table below ``folder``."""
        buckets = -(-rows.count() // bucket_rows) or 1
        empty = StoredTable(rows.sparkSession, "", folder, key, rows.schema, buckets, (), ())
        return empty._recorded((empty._written(rows, "base"),), ())

    @staticmethod
    def open(spark: SparkSession, record: str) -> StoredTable:
        """The version that ``record`` describes."""
        says = json.loads(read_marker(spark, record))
        parts = lambda name: tuple((path, {int(b): n for b, n in rows.items()}) for path, rows in says[name])
        return StoredTable(spark, record, says["folder"], says["key"], StructType.fromJson(says["schema"]), says["buckets"],
                           parts("base"), parts("changes"))

    def _recorded(self, base: tuple[Part, ...], changes: tuple[Part, ...]) -> StoredTable:
        record = f"{self.folder}/versions/{uuid.uuid4().hex}"
        live = lambda parts: tuple(part for part in parts if part[1])
        write_marker(self.spark, record, json.dumps({
            "folder": self.folder, "key": self.key, "schema": self.schema.jsonValue(), "buckets": self.buckets,
            "base": live(base), "changes": live(changes)}))
        return StoredTable.open(self.spark, record)

    def _written(self, rows: DataFrame, kind: str) -> Part:
        """Write ``rows`` to a new folder. Base files lie in a folder per bucket, which others needn't read."""
        path = f"{self.folder}/{kind}/{uuid.uuid4().hex}"
        rows = rows.select(*self.schema.names, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket"))
        if kind == "base":
            rows.repartition("bucket").write.partitionBy("bucket").parquet(path)
        else:
            rows.write.parquet(path)
        stored = self._files(path).groupBy("bucket").count()
        return path, {bucket: n for bucket, n in stored.collect()}

    def _files(self, path: str) -> DataFrame:
        return self.spark.read.schema(StructType([*self.schema.fields, StructField("bucket", IntegerType())])).parquet(path)

    def _rows(self, parts: tuple[Part, ...], buckets: set[int] | None) -> DataFrame:
        """The rows of ``parts`` that count, with the number of the part."""
        frames = [self.spark.createDataFrame([], self.schema).withColumn("part", F.lit(0))]
        for number, (path, rows) in enumerate(parts):
            wanted = sorted(rows if buckets is None else buckets & rows.keys())
            if wanted:
                frames.append(self._files(path).filter(F.col("bucket").isin(wanted)).drop("bucket").withColumn("part", F.lit(number)))
        return reduce(DataFrame.unionByName, frames[1:] or frames)

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """All rows of this version, or those of some buckets."""
        base = self._rows(self.base, buckets).drop("part")
        if not self.changes:
            return base
        latest = self._rows(self.changes, buckets)
        if len(self.changes) > 1:
            latest = latest.groupBy(self.key).agg(F.max_by(F.struct(*self.schema.names), "part").alias("row")).select("row.*")
        latest = latest.select(*self.schema.names)
        return base.join(latest.select(self.key), self.key, "left_anti").select(*self.schema.names).unionByName(latest)

    def upsert(self, batch: DataFrame) -> StoredTable:
        """The version after ``batch``, which has one row per key: these rows replace all that have their keys."""
        return self._recorded(self.base, (*self.changes, self._written(batch, "changes")))

    def compact(self, share: float = 0.25, folders: int = 16) -> StoredTable:
        """Merge the buckets whose changes are over ``share`` of their rows, or all once changes lie in over ``folders`` folders."""
        rows, changed = Counter(), Counter()
        for parts, total in ((self.base, rows), (self.changes, changed)):
            for _, counts in parts:
                total.update(counts)
        due = {bucket for bucket, n in changed.items() if len(self.changes) > folders or n > share * rows[bucket]}
        if not due:
            return self
        merged = self._written(self.read(due), "base")
        rest = lambda parts: tuple((path, {b: n for b, n in counts.items() if b not in due}) for path, counts in parts)
        return self._recorded((*rest(self.base), merged), rest(self.changes))
