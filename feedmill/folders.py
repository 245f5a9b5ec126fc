"""Directory operations on the cluster's shared file system."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer recognizes as empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(ArrayType(as_struct(schema)))))
        .limit(0)
    )


@dataclass(frozen=True)
class Folder:
    """A path accessed through the session's Hadoop configuration. It does not have to exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of entries starting with ``prefix``, with the prefix removed."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(
            entry.removeprefix(prefix) for entry in entries if entry.startswith(prefix)
        )

    def has_match(self, pattern: str) -> bool:
        """Check whether any entry name matches a glob pattern."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return (
            self.exists()
            and len(self._file_system.listStatus(self._location, glob_filter)) > 0
        )

    def size(self) -> int:
        """Return the total size of the path in bytes, including subdirectories."""
        return self._file_system.getContentSummary(self._location).getLength()

    def move_to(self, target: Folder) -> None:
        """Move the directory with a single rename. The target must not exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read(
        self, schema: StructType | str, partitions: Iterable[Folder] | None = None
    ) -> DataFrame:
        """Read the directory or selected partitions as Parquet. Return an empty DataFrame if there are no files yet."""
        schema = as_struct(schema)
        reader = self.spark.read.schema(schema)
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            reader = reader.option("basePath", self.path)
            paths = [partition.path for partition in partitions]
        return (
            reader.parquet(*paths).select(*schema.names)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on directories the caller created in the current run."""
        self._file_system.delete(self._location, True)

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
