"""Versioned Parquet tables with atomic multi-table commits.

A commit writes new folders and then a manifest of all active folders, so a failure at any point
leaves the latest version intact, and finding that version needs no directory listing. Writes
overwrite regular tables and append to *log* tables. Logs are compacted so that their folder count
grows logarithmically. Keyed logs are bucketed by key hash, which lets lookups prune buckets.
A store supports only one writer at a time.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from tieout.functions.columns import columns
from tieout.session import estimate_size_bytes, map_concurrently
from tieout.sources import filesystem
from tieout.sources.filesystem import join_path

_log = logging.getLogger(__name__)

BUCKET_BYTES = 64 << 20
_MERGED_AT_ONCE = 8
_MANIFESTS = "_manifests"
_POINTER = "_last_manifest"
_BUCKET = "in_bucket"


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash expression used to bucket the rows of a log table."""
    return xxhash64(*columns(keys))


@dataclass(frozen=True)
class VersionedStore:
    """A set of versioned tables stored under ``path``.

    Attributes:
        logs: append-only table names mapped to their lookup key columns, if any.
        keep_versions: number of versions for which an unreferenced folder is retained. It is then
            deleted if this process wrote it; see :meth:`expired` for folders from earlier runs.
    """

    spark: SparkSession
    path: str
    logs: Mapping[str, Sequence[str]] = field(default_factory=dict)
    keep_versions: int = 4

    def last_version(self, table: str | None = None) -> int | None:
        """Return the latest committed version (that wrote ``table``, if given), or None."""
        manifest = self._manifest()
        return (
            manifest["tables"].get(table, {}).get("version")
            if table
            else manifest["version"]
        )

    def notes(self) -> dict:
        """Return the job metadata committed with the tables."""
        return self._manifest()["notes"]

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator["Step"]:
        """Open a transaction for ``version`` (default: the next) and commit it on normal exit."""
        manifest = self._manifest()
        if version is None:
            version = 0 if manifest["version"] is None else manifest["version"] + 1
        step = Step(
            self, manifest | {"number": manifest["number"] + 1, "version": version}
        )
        yield step
        expired_folders = step.close()
        if not step.abandoned:
            self._publish(step.manifest)
            _log.info("committed version %d of %s", version, self.path)
        for folder in expired_folders:
            if filesystem.is_owned_folder(self.spark, join_path(self.path, folder)):
                filesystem.remove_owned_folder(self.spark, join_path(self.path, folder))

    def folders(self, table: str) -> list[str]:
        """Return the data folders of ``table``, oldest first."""
        return [
            join_path(self.path, part["folder"]) for part in self._table(table)["parts"]
        ]

    def schema(self, table: str) -> StructType:
        """Return the schema of ``table``."""
        return StructType.fromJson(self._table(table)["schema"])

    def read(self, table: str, key_hashes: DataFrame | None = None) -> DataFrame:
        """Read ``table``, optionally pruning buckets by a column of :func:`key_hash` values."""
        parts = self._table(table)["parts"]
        max_buckets = max(part["buckets"] for part in parts)
        bucket_ids = None
        if key_hashes is not None and max_buckets > 1:
            bucket_ids = (
                key_hashes.select(pmod(key_hashes[0], max_buckets))
                .distinct()
                .toArrow()[0]
                .to_pylist()
            )
        folders = _iter_bucket_folders(self.path, parts, bucket_ids)
        return self.spark.read.schema(self.schema(table)).parquet(*folders)

    def expired(self) -> list[str]:
        """List leftover paths that no retained version needs. Delete them only while no job runs."""
        manifest = self._manifest()
        retained = {
            part["folder"]
            for entry in manifest["tables"].values()
            for part in entry["parts"]
        }
        retained |= {
            *manifest["retired"],
            join_path(_MANIFESTS, _format_manifest_name(manifest["number"])),
        }
        return [
            join_path(self.path, subdir, name)
            for subdir in sorted({folder.split("/")[0] for folder in retained})
            for name in filesystem.list_names(self.spark, join_path(self.path, subdir))
            if join_path(subdir, name) not in retained
        ]

    def _table(self, table: str) -> dict:
        if table not in (tables := self._manifest()["tables"]):
            raise LookupError(f"{self.path} has no committed {table}")
        return tables[table]

    def _manifest(self) -> dict:
        """Load the latest manifest, searching for it if the pointer file is stale or corrupt."""
        spark = self.spark
        manifest_dir = join_path(self.path, _MANIFESTS)
        number = None
        if filesystem.is_file(spark, pointer_path := join_path(self.path, _POINTER)):
            with suppress(ValueError, Py4JJavaError):
                number = int(filesystem.read_text(spark, pointer_path))
        if number is None:
            names = filesystem.list_names(spark, manifest_dir)
            number = max(
                (int(name[:-5]) for name in names if name.endswith(".json")), default=0
            )
        while filesystem.is_file(
            spark, join_path(manifest_dir, _format_manifest_name(number + 1))
        ):
            number += 1
        if number:
            return json.loads(
                filesystem.read_text(
                    spark, join_path(manifest_dir, _format_manifest_name(number))
                )
            )
        if filesystem.is_folder(spark, join_path(self.path, "_commits")):
            raise RuntimeError(
                f"{self.path} was written by tieout 0.1; rebuild it in a new folder"
            )
        return {"number": 0, "version": None, "tables": {}, "retired": {}, "notes": {}}

    def _publish(self, manifest: dict) -> None:
        target = join_path(
            self.path, _MANIFESTS, _format_manifest_name(manifest["number"])
        )
        filesystem.write_text(self.spark, f"{target}.draft", json.dumps(manifest))
        filesystem.move(self.spark, f"{target}.draft", target)
        filesystem.write_text(
            self.spark, join_path(self.path, _POINTER), str(manifest["number"])
        )


class Step:
    """An open transaction for one version. Metadata added to ``notes`` is committed with it."""

    def __init__(self, store: VersionedStore, manifest: dict):
        self.store = store
        self.manifest = manifest
        self.abandoned = False
        self.version = manifest["version"]
        self.notes = manifest["notes"]
        self._tables = manifest["tables"]
        self._written = []

    def folder(self, table: str, schema: StructType | None = None) -> str:
        """Reserve a new folder in ``table`` for output that :meth:`write` cannot produce."""
        return join_path(self.store.path, self._add_part(table, schema)["folder"])

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to ``table`` in this version and return a scan of them.

        For a keyed log, ``rows`` should be a file scan, as its size determines the bucket count.
        """
        return self._store(table, rows, level=0)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently with :meth:`write`."""
        spark = next(iter(tables.values())).sparkSession
        scans = map_concurrently(
            spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, scans, strict=True))

    def clear(self, table: str) -> None:
        """Drop all existing data from ``table``."""
        self._retire(self._tables.pop(table, {"parts": []})["parts"])

    def abandon(self) -> None:
        """Mark the transaction for rollback: on exit, skip the commit and delete its output."""
        self.abandoned = True

    def close(self) -> list[str]:
        """Compact log tables unless rolling back, and return the folders that can be deleted."""
        if self.abandoned:
            return self._written
        for table in self.store.logs.keys() & self._tables.keys():
            self._merge(table)
        retired = self.manifest["retired"]
        cutoff = self.manifest["number"] - self.store.keep_versions
        self.manifest["retired"] = {
            folder: retired_at
            for folder, retired_at in retired.items()
            if retired_at > cutoff
        }
        return [
            folder for folder, retired_at in retired.items() if retired_at <= cutoff
        ]

    def _merge(self, table: str) -> None:
        """Run tiered compaction, merging every eight folders of a level into one of the next."""
        parts = self._tables[table]["parts"]
        schema = self._tables[table]["schema"]
        while (
            sum(part["level"] == parts[-1]["level"] for part in parts)
            >= _MERGED_AT_ONCE
        ):
            parts_to_compact = [parts.pop() for _ in range(_MERGED_AT_ONCE)]
            self._retire(parts_to_compact)
            rows = self._scan(parts_to_compact, StructType.fromJson(schema))
            num_files = estimate_size_bytes(rows) // BUCKET_BYTES + 1
            self._store(
                table, rows.coalesce(num_files), parts_to_compact[0]["level"] + 1
            )

    def _store(self, table: str, rows: DataFrame, level: int) -> DataFrame:
        part = self._add_part(table, rows.schema, level)
        writer = rows.write
        folder = join_path(self.store.path, part["folder"])
        keys = self.store.logs.get(table)
        if keys and (num_full_buckets := estimate_size_bytes(rows) // BUCKET_BYTES):
            part["buckets"] = 1 << num_full_buckets.bit_length()
            bucketed_df = rows.withColumn(
                _BUCKET, pmod(key_hash(keys), part["buckets"])
            )
            writer = bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET)
        writer.parquet(folder)
        if part["buckets"] > 1:
            written_names = set(filesystem.list_names(rows.sparkSession, folder))
            part["empty"] = [
                n
                for n in range(part["buckets"])
                if f"{_BUCKET}={n}" not in written_names
            ]
        return self._scan([part], rows.schema)

    def _scan(self, parts: Sequence[dict], schema: StructType) -> DataFrame:
        return self.store.spark.read.schema(schema).parquet(
            *_iter_bucket_folders(self.store.path, parts)
        )

    def _add_part(self, table: str, schema: StructType | None, level: int = 0) -> dict:
        if table not in self.store.logs:
            self.clear(table)
        table_dir = join_path(self.store.path, table)
        *_, name = filesystem.reserve_folder(
            self.store.spark, table_dir, str(self.version)
        ).split("/")
        part = {
            "folder": join_path(table, name),
            "level": level,
            "buckets": 1,
            "empty": [],
        }
        entry = self._tables.setdefault(table, {"parts": []})
        entry.update(version=self.version, schema=schema and schema.jsonValue())
        entry["parts"].append(part)
        self._written.append(part["folder"])
        return part

    def _retire(self, parts: Sequence[dict]) -> None:
        self.manifest["retired"].update(
            {part["folder"]: self.manifest["number"] for part in parts}
        )


def _format_manifest_name(number: int) -> str:
    return f"{number:012d}.json"


def _iter_bucket_folders(
    path: str, parts: Sequence[dict], bucket_ids: list[int] | None = None
) -> Iterator[str]:
    """Yield the data folders of ``parts``, pruned to ``bucket_ids`` if given.

    Bucket counts are powers of two, so each ID maps to exactly one bucket of a coarser part.
    """
    for part in parts:
        num_buckets = part["buckets"]
        if num_buckets == 1:
            yield join_path(path, part["folder"])
            continue
        buckets = set(
            range(num_buckets)
            if bucket_ids is None
            else [bucket % num_buckets for bucket in bucket_ids]
        )
        for bucket in sorted(buckets.difference(part["empty"])):
            yield join_path(path, part["folder"], f"{_BUCKET}={bucket}")
