"""Tables whose partitions are replaced by pointing the catalogue to new folders.

A write puts its rows into a folder of its own.  Then the catalogue's entry of
each partition is set to its new place, one ``ALTER TABLE`` per partition.  So a
reader sees a partition whole, as it was or as it is now, and what a crashed job
left behind is never seen.  The catalogue is the only record of what is current:
keep it in a metastore that all jobs share.  A session without one (the default
of a bare PySpark installation) knows its tables only until it ends.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterable, Sequence
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Database of all tables that are found by their folder.
DATABASE = "logs_db"

#: Folder name of a missing partition value.
_NULL = "__HIVE_DEFAULT_PARTITION__"

#: Partitions named in one statement.
_AT_ONCE = 500

Part = tuple[str, ...]


class PartTable:
    """The table over the folder ``root``, partitioned by ``keys``; ``options`` apply to every file written."""

    def __init__(self, root: str, keys: Sequence[str], options: dict[str, str] | None = None):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.options = options or {}

    def _files(self, spark: SparkSession):
        path = spark._jvm.org.apache.hadoop.fs.Path
        return path, path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def name(self, spark: SparkSession, prefix: str = "parts") -> str:
        """The table's name in the catalogue, made from its folder."""
        path, fs = self._files(spark)
        place = fs.makeQualified(path(self.root)).toString()
        return f"{DATABASE}.{prefix}_{hashlib.sha256(place.encode()).hexdigest()[:16]}"

    def exists(self, spark: SparkSession) -> bool:
        """Whether the catalogue has the table.  A folder with rows that it does not know is an error."""
        if spark.catalog.tableExists(self.name(spark)):
            return True
        path, fs = self._files(spark)
        if fs.globStatus(path(self.root, f"*/{self.keys[0]}=*")):
            raise ValueError(f"{self.root} holds rows, but the catalogue has no table for it: use the catalogue of the jobs that wrote it")
        return False

    def create(self, spark: SparkSession, schema: T.StructType) -> str:
        """Create the table if absent; returns its name."""
        name = self.name(spark)
        if not self.exists(spark):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            options = ", ".join(f"'{k}' '{v}'" for k, v in self.options.items())
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {f'OPTIONS ({options})' if options else ''} "
                f"PARTITIONED BY ({', '.join(self.keys)}) LOCATION {_text(self.root)}"
            )
        return name

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows.  Filters on the keys choose partitions in the catalogue."""
        name = self.name(spark)
        spark.catalog.refreshTable(name)  # another session may have added files
        return spark.table(name)

    def parts(self, spark: SparkSession) -> list[Part]:
        """The key values of every partition, as text."""
        rows = spark.sql(f"SHOW PARTITIONS {self.name(spark)}").collect()
        return [tuple(unquote(level.partition("=")[2]) for level in r[0].split("/")) for r in rows]

    def put(self, rows: DataFrame, label: str = "load") -> dict[Part, str]:
        """Make ``rows`` the whole content of the partitions that they fall into; returns the new folder of each.

        The last partition is swapped first.  So if a job dies in between, the
        first ones still show it where its changes began.
        """
        spark = rows.sparkSession
        name = self.create(spark, rows.schema)
        run = f"{self.root}/{label}-{uuid.uuid4().hex}"
        rows.write.options(**self.options).partitionBy(*self.keys).parquet(run)
        path, fs = self._files(spark)
        found = [s.getPath() for s in fs.globStatus(path(run, "/".join(f"{k}=*" for k in self.keys))) or []]
        folders = {tuple(unquote(n.partition("=")[2]) for n in p.toString().split("/")[-len(self.keys) :]): p.toString() for p in found}
        known = set(self.parts(spark))
        last_first = sorted(folders, key=lambda part: [(len(value), value) for value in part], reverse=True)
        for stored, group in groupby(last_first, key=known.__contains__):
            if not stored:
                self._add(spark, {part: folders[part] for part in group})
                continue
            for part in group:
                spark.sql(f"ALTER TABLE {name} {self._spec(part)} SET LOCATION {_text(folders[part])}")
        return folders

    def _add(self, spark: SparkSession, folders: dict[Part, str]) -> None:
        added = [f"{self._spec(part)} LOCATION {_text(folder)}" for part, folder in folders.items()]
        for at in range(0, len(added), _AT_ONCE):
            spark.sql(f"ALTER TABLE {self.name(spark)} ADD IF NOT EXISTS {' '.join(added[at : at + _AT_ONCE])}")

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` to what their partitions hold.  New partitions start in an empty folder."""
        spark = rows.sparkSession
        name = self.create(spark, rows.schema)
        touched = {tuple(_NULL if v is None else v for v in r) for r in rows.select(*[F.col(k).cast("string") for k in self.keys]).distinct().collect()}
        path, fs = self._files(spark)
        run, folders = f"{self.root}/append-{uuid.uuid4().hex}", {}
        for part in touched - set(self.parts(spark)):
            folders[part] = "/".join([run, *[f"{k}={quote(v, safe='')}" for k, v in zip(self.keys, part)]])
            fs.mkdirs(path(folders[part]))
        self._add(spark, folders)
        rows.write.insertInto(name)

    def drop(self, spark: SparkSession, parts: Iterable[Part]) -> None:
        """Take partitions out of the table; their files stay."""
        gone = [self._spec(part) for part in parts]
        for at in range(0, len(gone), _AT_ONCE):
            spark.sql(f"ALTER TABLE {self.name(spark)} DROP IF EXISTS {', '.join(gone[at : at + _AT_ONCE])}")

    def size(self, spark: SparkSession, folder: str) -> int:
        """Bytes of the files in ``folder``."""
        path, fs = self._files(spark)
        return fs.getContentSummary(path(folder)).getLength()

    def retire(self, spark: SparkSession, used: set[str], older_than_s: float) -> int:
        """Move partition folders that are not in ``used`` and unchanged for a while to ``_retired``; returns how many."""
        path, fs = self._files(spark)
        used = {path(folder).toUri().getPath() for folder in used}
        latest, moved = (time.time() - older_than_s) * 1000, 0
        for status in fs.globStatus(path(self.root, "/".join(["[!_]*", *[f"{k}=*" for k in self.keys]]))) or []:
            folder = status.getPath()
            if folder.toUri().getPath() not in used and status.getModificationTime() <= latest:
                parent = path(self.root, f"_retired/{uuid.uuid4().hex}")
                fs.mkdirs(parent)
                if not fs.rename(folder, path(parent, folder.getName())):
                    raise OSError(f"could not retire {folder}")
                moved += 1
        return moved

    def _spec(self, part: Part) -> str:
        return f"PARTITION ({', '.join(f'{k}={_text(v)}' for k, v in zip(self.keys, part))})"


def _text(value: str) -> str:
    if value == _NULL:
        return "null"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
