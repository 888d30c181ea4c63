"""Table storage on a shared file system, safe against writes that stop midway.

Parquet has no in-place update, so every write fills a folder of its own, and a log names the
folders that make up the table. Paths are whatever the caller passes; nothing is ever overwritten
or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def by_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bring the rows of each table partition together before a write, so that not every task
    writes a file for every partition; large partitions are split over tasks."""
    return df.hint("rebalance", *columns) if columns else df


class StoredTable:
    """A table made up of the folders of finished writes.

    Only once a write has ended does the next entry of the log name the table's folders, along with
    its schema. Readers follow the newest entry, so a write that stops at any point leaves the table
    as it was and can be repeated. Earlier states stay readable. Of two writes at once, the one that
    ends second fails.

    With ``bucket_by``, rows are also dealt into ``buckets`` by that column. Reads can then be limited
    to some buckets, and some can be replaced while the others stay. ``then_by`` names columns that order
    the rows of one key: files are smaller where neighbours are alike.
    """

    BUCKET = "bucket"

    def __init__(self, spark: SparkSession, root: str, partition_by: Sequence[str] = (), bucket_by: str | None = None,
                 buckets: int = 16, then_by: Sequence[str] = ()):
        self.spark, self.root = spark, root.rstrip("/")
        self.partition_by, self.bucket_by, self.buckets = tuple(partition_by), bucket_by, buckets
        self.then_by = tuple(then_by)

    def versions(self) -> list[int]:
        """Numbers of the states that can be read, oldest first."""
        return [n for n in self._numbers() if self._entry(n)]

    def current_version(self) -> int | None:
        return next((n for n in reversed(self._numbers()) if self._entry(n)), None)

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The table, as it was at ``version`` if given; None before the first write has ended."""
        version = self.current_version() if version is None else version
        if version is None:
            return None
        entry, wanted = self._entry(version), buckets if buckets is None else {*buckets}
        folders = [f for f in entry["folders"] if wanted is None or self._bucket(f) in wanted]
        schema = T.StructType.fromJson(entry["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*(f"{self.root}/data/{f}" for f in folders)).select(*schema.names)

    def commit(self, df: DataFrame, partition_by: Sequence[str] = (), dealt: bool = False) -> DataFrame:
        """Replace all rows by ``df`` and return them read back; ``dealt`` is as for ``append``."""
        self.partition_by = tuple(partition_by) or self.partition_by
        self._log(df.schema, self._write(df if dealt else self._deal(df)))
        return self.read()

    def append(self, df: DataFrame, dealt: bool = False) -> int:
        """Add the rows of ``df`` and return how many there were.

        With ``dealt``, the rows of a bucket key already lie together and are written where they are.
        """
        added = self._write(df if dealt else self._deal(df))
        rows = self._rows(df.schema, added)
        if rows or not self.exists():
            self._log(df.schema, self._folders() + added)
        return rows

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Add the rows of one batch of a stream, unless it was added before a restart.

        The ids of batches rise, so that of the last one tells which have been added.
        """
        version = self.current_version()
        last = None if version is None else self._entry(version).get("batch_id")
        if last is None or last < batch_id:
            self._log(df.schema, self._folders() + self._write(self._deal(df)), batch_id)

    def compact(self, most: int, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Put the rows of each bucket that lies in more than ``most`` folders into one.

        ``merge`` may reduce them on the way. Small batches thus don't make later reads slower.
        """
        held = Counter(map(self._bucket, self._folders()))
        crowded = [bucket for bucket, folders in held.items() if folders > most]
        if crowded:
            self.replace_buckets(merge(self.read(buckets=crowded)), crowded)

    def replace_buckets(self, df: DataFrame, buckets: Iterable[int], dealt: bool = False) -> None:
        """Put ``df`` in place of all rows in ``buckets``; the files of the others stay.

        With ``dealt``, ``df`` holds stored rows that were changed or dropped where they lay, and so they
        are written without being dealt out again.
        """
        kept, gone = self._folders(), {*buckets}
        self._log(df.schema, [f for f in kept if self._bucket(f) not in gone] + self._write(df if dealt else self._deal(df)))

    def bucket(self, column: Column | str | None = None) -> Column:
        """The bucket of a row; those without a key are in the first."""
        return F.coalesce(F.pmod(F.hash(column or self.bucket_by), F.lit(self.buckets)), F.lit(0)).cast("int")

    def buckets_of(self, df: DataFrame) -> list[int]:
        """The buckets that hold the rows of ``df``: a list no longer than the number of buckets."""
        return [row[0] for row in df.select(self.bucket()).distinct().collect()]

    def _placed(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """``df`` with its buckets, and the columns that name the folders of a write."""
        if not self.bucket_by:
            return df, [*self.partition_by]
        return df.withColumn(self.BUCKET, self.bucket()), [self.BUCKET, *self.partition_by]

    def _deal(self, df: DataFrame) -> DataFrame:
        return by_partition(*self._placed(df))

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder; the paths that hold it, one for each bucket."""
        name = f"write=w{uuid.uuid4().hex}"
        df, columns = self._placed(df)
        if self.bucket_by:  # in order of the key, so that reads of few keys skip most of a file
            df = df.sortWithinPartitions(*columns, self.bucket_by, *self.then_by)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        (writer.partitionBy(*columns) if columns else writer).parquet(f"{self.root}/data/{name}")
        if not self.bucket_by:
            return [name]
        return [f"{name}/{child}" for child in list_children(self.spark, f"{self.root}/data/{name}") if "=" in child]

    def _rows(self, schema: T.StructType, folders: list[str]) -> int:
        """Number of rows in newly written folders, which Parquet footers tell."""
        if not folders:
            return 0
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*(f"{self.root}/data/{f}" for f in folders)).count()

    def _bucket(self, folder: str) -> int:
        return int(folder.rsplit(f"{self.BUCKET}=", 1)[1])

    def _numbers(self) -> list[int]:
        return sorted(int(name) for name in list_children(self.spark, f"{self.root}/log") if name.isdigit())

    def _folders(self) -> list[str]:
        version = self.current_version()
        return [] if version is None else self._entry(version)["folders"]

    def _entry(self, number: int) -> dict | None:
        """An entry of the log; None if its writer stopped before its end."""
        fs, path = _fs(self.spark, f"{self.root}/log/{number}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:
            return None
        finally:
            stream.close()

    def _log(self, schema: T.StructType, folders: list[str], batch_id: int | None = None) -> None:
        if batch_id is None and (version := self.current_version()) is not None:
            batch_id = self._entry(version).get("batch_id")
        fs, path = _fs(self.spark, f"{self.root}/log/{max(self._numbers(), default=0) + 1}")
        stream = fs.create(path, False)  # fails if another write has put down this number
        stream.write(json.dumps({"schema": schema.jsonValue(), "folders": folders, "batch_id": batch_id}).encode())
        stream.close()
