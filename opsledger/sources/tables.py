"""Reading the given tables and writing keyed tables as numbered versions.

Parquet tables cannot be updated in place, and a table must not be overwritten
while a job still reads it.  Every job therefore writes its rows to a new folder.
They count once a version file names them: it appears only when all that belongs to the
version is written, so a failed write leaves the previous version current.  A
version's number can be taken once, so of two jobs that started from the same
version only the first can store its result.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from . import fs

#: Ids of one part of a table that is stored in parts.
RANGE_IDS = 1 << 16


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the named tables under ``root`` with its fixed schema."""
    return conform(spark.read.parquet(table_path(root, name)), schemas.TABLES[name])


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class StaleTableError(RuntimeError):
    """The table has a newer version than the one that a job started from."""


@dataclass(frozen=True)
class Version:
    """A stored state of a table: where its parts lie, and what was written together with them."""
    number: int
    tag: str | None = None
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A keyed table stored as numbered, immutable versions.

    With ``range_ids``, rows are stored in parts of so many ids.  A version that changes few
    of them then shares the files of all other parts with the one before."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, range_ids: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.range_ids = range_ids
        self._started_from: int | None = None

    def versions(self) -> list[Version]:
        """All versions, oldest first."""
        names = [n for n in fs.list_names(self.spark, f"{self.path}/versions") if n.endswith(".json")]
        return [self._version(n) for n in names]

    def latest(self) -> Version | None:
        names = [n for n in fs.list_names(self.spark, f"{self.path}/versions") if n.endswith(".json")]
        return self._version(names[-1]) if names else None

    def _version(self, name: str) -> Version:
        return Version(int(name.split(".")[0]), **json.loads(fs.read_text(self.spark, f"{self.path}/versions/{name}")))

    def read_latest(self, base: DataFrame | None = None) -> DataFrame:
        """The newest version, else ``base`` (the table it started from).

        What is written next has to follow this version."""
        current = self.latest()
        self._started_from = current.number if current else 0
        if current is None:
            return empty_frame(self.spark, self.schema) if base is None else conform(base, self.schema)
        return self.read(current)

    def read(self, version: Version, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version, or of some of its parts."""
        chosen = version.parts.keys() if parts is None else version.parts.keys() & set(parts)
        folders = [f"{self.path}/{version.parts[p]}" for p in sorted(chosen)]
        if not folders:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def new_folder(self, tag: str | None = None) -> str:
        """A folder, relative to the table's, for what a coming version consists of."""
        return "data/" + "-".join(x for x in (tag, uuid.uuid4().hex[:12]) if x)

    def _write_parts(self, rows: DataFrame, folder: str) -> dict[str, str]:
        rows = conform(rows, self.schema)
        if not self.range_ids:
            rows.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
            return {"all": folder}
        (rows.withColumn("id_range", F.floor(F.col("id") / F.lit(self.range_ids))).repartition("id_range")
         .write.mode("errorifexists").partitionBy("id_range").parquet(f"{self.path}/{folder}"))
        names = [n for n in fs.list_names(self.spark, f"{self.path}/{folder}") if n.startswith("id_range=")]
        return {n.split("=")[1]: f"{folder}/{n}" for n in names}

    def commit(self, parts: dict[str, str], tag: str | None = None, notes: dict | None = None) -> Version:
        """Make written parts the next version.

        Raises :class:`StaleTableError` if there is a newer one than was read last."""
        if self._started_from is None:
            newest = self.latest()
            self._started_from = newest.number if newest else 0
        version = Version(self._started_from + 1, tag, parts, notes or {})
        content = json.dumps({"tag": tag, "parts": parts, "notes": version.notes})
        try:
            fs.publish_text(self.spark, f"{self.path}/versions/{version.number:09d}.json", content)
        except FileExistsError:
            raise StaleTableError(f"{self.path} has changed since version {self._started_from}") from None
        self._started_from = version.number
        return version

    def write(self, df: DataFrame, tag: str | None = None, notes: dict | None = None) -> Version:
        """Store ``df`` as the next version of the whole table.

        Like :meth:`commit`, it refuses to follow a version that isn't the newest any more."""
        newest = self.latest()
        if self._started_from is not None and newest and newest.number > self._started_from:
            raise StaleTableError(f"{self.path} has changed since version {self._started_from}")
        return self.commit(self._write_parts(df, f"{self.new_folder(tag)}/rows"), tag, notes)

    def write_changes(self, start: Version, changes: DataFrame, folder: str) -> dict[str, str]:
        """Write the parts of ``start`` in which rows changed; returns where all parts now lie.

        ``changes`` has ``id`` and ``after``, the new row or null, and must be cheap to read twice."""
        part = F.floor(F.col("id") / F.lit(self.range_ids)) if self.range_ids else F.lit("all")
        changed = [str(r[0]) for r in changes.select(part).distinct().collect()]
        if not changed:
            return start.parts
        kept = self.read(start, changed).join(changes.select("id"), "id", "left_anti")
        rows = kept.unionByName(changes.where("after is not null").select("after.*"))
        return {p: f for p, f in start.parts.items() if p not in changed} | self._write_parts(rows, f"{folder}/rows")


def create_tables(spark: SparkSession, folder: str, schemas_by_name: dict[str, StructType]) -> dict[str, VersionedTable]:
    """The named tables under ``folder``; those that have no version yet are created empty."""
    tables = {name: VersionedTable(spark, f"{folder}/{name}", schema) for name, schema in schemas_by_name.items()}
    for table in tables.values():
        if table.latest() is None:
            table.write(empty_frame(spark, table.schema))
    return tables


def write_side_output(df: DataFrame, folder: str) -> DataFrame:
    """Write a side output (rejects, reports, figure tables) and read it back."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
