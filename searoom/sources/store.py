"""Versioned Parquet output tables with atomic multi-table commits.

Every write goes to a new directory ``<table>/version=<id>``, and a single-line JSON manifest in
``_commits`` lists the current directories. An interrupted job therefore leaves the last commit
intact, readers never see a partially overwritten table, and results are never deleted. A store
supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searoom.sources.files import Location, ManagedDirectory
from searoom.sources.scratch import create_scratch_dir


class Store:
    """A store of named tables, committed together with the ``notes`` metadata dictionary.

    ``working_tables`` lists tables that a job overwrites repeatedly. Versions of them written by
    this instance are deleted once a commit supersedes them, so long streams do not fill the disk.
    """

    def __init__(self, spark: SparkSession, root_dir: str | None = None) -> None:
        """Open the store at ``root_dir``, or a temporary one for the application's lifetime."""
        self.spark = spark
        self.root = Location(spark, root_dir or create_scratch_dir(spark, "output"))
        self.working_tables: set[str] = set()
        self._own_versions: dict[tuple[str, str], ManagedDirectory] = {}
        self._in_transaction = False
        self._load()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return a table's current data directories, for tools that read Parquet directly."""
        return [
            f"{self.root.path}/{name}/{part}" for part in self._tables[name]["parts"]
        ]

    def read(self, name: str, only: Iterable | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partition values in ``only``."""
        paths = self.folders(name)
        if only is not None:
            partition_values = set(map(str, only))
            paths = [
                path
                for path in paths
                if _parse_partition_value(path) in partition_values
            ]
        return self.read_folders(name, paths)

    def read_folders(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Read a table's rows from the given data directories."""
        schema = StructType.fromJson(self._tables[name]["schema"])
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root.path}/{name}"
        )
        return reader.parquet(*paths).selectExpr(
            *(f"`{column}`" for column in schema.names)
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        by: str | None = None,
        only: Iterable | None = None,
        sort: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table with ``df``, partitioned on column ``by``, and return the stored table.

        If ``only`` is given, overwrite just those partitions, dropping any for which ``df`` has no
        rows. ``sort`` orders the rows within each file.
        """
        retained_parts = []
        if only is not None:
            partition_values = set(map(str, only))
            df = df.filter(df[by].cast("string").isin(sorted(partition_values)))
            retained_parts = [
                part
                for part in self._parts(name)
                if _parse_partition_value(part) not in partition_values
            ]
        self._write(name, df, by, sort, retained_parts)
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, by: str | None = None, sort: Sequence[str] = ()
    ) -> None:
        """Append rows to a table. The partition column ``by`` must be the same on every write."""
        self._write(name, df, by, sort, self._parts(name))

    @contextmanager
    def new_folder(self, name: str) -> Iterator[str]:
        """Yield a path for a non-tabular artifact, such as a model, and make it current on exit."""
        version = self._new_version()
        with self.transaction():
            yield f"{self.root.path}/{name}/{version}"
            self._tables[name] = {"parts": [version]}

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes and metadata atomically, or roll back if it raises."""
        if self._in_transaction:
            yield
            return
        self._in_transaction = True
        try:
            yield
            self._commit()
        except BaseException:
            self._load()
            raise
        finally:
            self._in_transaction = False

    def pin(self, name: str, value: object) -> None:
        """Record a metadata value that must not change across incremental writes to the store."""
        if self.notes.setdefault(name, value) != value:
            raise ValueError(
                f"{self.root.path} was built with other {name}; use a new folder"
            )

    def superseded(self) -> list[str]:
        """List version directories not referenced by the latest commit, for a retention policy."""
        return [
            f"{self.root.path}/{name}/{version}"
            for name in self._tables
            for version in sorted(
                set((self.root / name).names()) - self._versions(name)
            )
        ]

    def _parts(self, name: str) -> list[str]:
        return self._tables[name]["parts"] if name in self else []

    def _versions(self, name: str) -> set[str]:
        return {part.partition("/")[0] for part in self._parts(name)}

    def _new_version(self) -> str:
        return f"version=v{self._commit_no + 1:06d}-{uuid.uuid4().hex[:8]}"

    def _write(
        self,
        name: str,
        df: DataFrame,
        by: str | None,
        sort: Sequence[str],
        retained_parts: list[str],
    ) -> None:
        version = self._new_version()
        target = ManagedDirectory(self.spark, f"{self.root.path}/{name}/{version}")
        if by is None:
            output_df = df.sortWithinPartitions(*sort) if sort else df
            output_df.write.parquet(target.path, mode="append")
            new_parts = [version]
        else:
            # Rebalancing writes a small partition as one file and splits a skewed one across tasks.
            output_df = df.hint("rebalance", by).sortWithinPartitions(by, *sort)
            output_df.write.parquet(target.path, mode="append", partitionBy=by)
            new_parts = [
                f"{version}/{part}"
                for part in target.names()
                if part.startswith(f"{by}=")
            ]
        if name in self.working_tables or not new_parts:
            self._own_versions[name, version] = target
        with self.transaction():
            self._tables[name] = {
                "schema": df.schema.jsonValue(),
                "parts": retained_parts + new_parts,
            }

    def _load(self) -> None:
        commit_log = self.root / "_commits"
        commits = [name for name in commit_log.names() if name.endswith(".json")]
        manifest = (
            json.loads((commit_log / commits[-1]).first_line()) if commits else {}
        )
        self._commit_no: int = manifest.get("commit_no", 0)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def _commit(self) -> None:
        self._commit_no += 1
        manifest = {
            "commit_no": self._commit_no,
            "notes": self.notes,
            "tables": self._tables,
        }
        temp_file = self.root / f"_commits/{uuid.uuid4().hex}.draft"
        temp_file.create(json.dumps(manifest))
        temp_file.move_to(self.root / f"_commits/{self._commit_no:09d}.json")
        for name, version in list(self._own_versions):
            if version not in self._versions(name):
                self._own_versions.pop((name, version)).remove()


def _parse_partition_value(partition_path: str) -> str:
    return partition_path.rpartition("=")[2]
