"""A Parquet table with one current row per key, updated by named loads that are applied exactly once.

Rows are hash-partitioned into buckets on the first key column and sorted by key. A bucket consists of a base part
and a few delta parts. A load writes a part for each affected bucket and compacts only those buckets; a lookup reads
only the buckets for its keys. A small manifest lists the live parts, and writing it commits the load. Before the
commit, the load is invisible to readers and a rerun overwrites it; after the commit, a rerun skips it.

Concurrent writers are not supported. Parts that the manifest no longer references are left to the storage retention
policy; `live_folders` lists the directories it must not delete.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lendlens.errors import InputError
from lendlens.sources import storage
from lendlens.sources.tables import create_local_df

CHANGES_PER_SNAPSHOT = 8
# Lookups with up to this many keys use predicate pushdown to skip row groups. Larger lookups use a semi join.
MAX_PUSHED_KEYS = 1000

PartsByBucket = Mapping[int, Sequence[str]]


@dataclass(frozen=True)
class _Manifest:
    """Table metadata: the latest load, the schema, and each bucket's live parts from oldest to newest."""

    version: int
    load: str
    schema: dict
    parts: list[list[str]]


class KeyedTable:
    """A table stored in `folder`, whose rows are uniquely identified by the non-null `keys` columns.

    The bucket count is fixed at creation to `buckets`, which defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        manifest = self._written()
        return self._merged(manifest, dict(enumerate(manifest.parts)))

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read the current rows that match `rows` on the first key column, scanning only the relevant buckets."""
        manifest, key = self._written(), self._keys[0]
        keys_df = rows.select(
            col(key).cast(StructType.fromJson(manifest.schema)[key].dataType)
        ).distinct()
        bucketed_keys_df = keys_df.select(self._bucket(manifest), key)
        if (
            len(key_rows := bucketed_keys_df.limit(MAX_PUSHED_KEYS + 1).collect())
            <= MAX_PUSHED_KEYS
        ):
            candidates_df = self._merged(
                manifest, {bucket: manifest.parts[bucket] for bucket, _ in key_rows}
            )
            return candidates_df.filter(col(key).isin([value for _, value in key_rows]))
        buckets = bucketed_keys_df.drop(key).distinct().collect()
        return self._merged(
            manifest, {bucket: manifest.parts[bucket] for (bucket,) in buckets}
        ).join(keys_df, key, "left_semi")

    def live_folders(self) -> list[str]:
        """Return the data directories referenced by the current manifest."""
        return self._paths(dict(enumerate(self._written().parts)))

    def has_applied(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        if not re.fullmatch(r"\w[\w.-]*", load):
            raise InputError(
                f"A load is named with letters, digits, '_', '.' and '-' only, unlike {load!r}."
            )
        manifest = self._manifest()
        return bool(manifest) and (
            manifest.load == load or storage.exists(self._spark, self._receipt(load))
        )

    def replace(self, rows: DataFrame, load: str) -> None:
        """Overwrite the table with `rows`, unless the load has already been applied."""
        if not self.has_applied(load):
            previous = self._manifest()
            self._commit(
                previous, self._added(self._emptied(previous, rows), rows, load)
            )

    def upsert(self, rows: DataFrame, load: str | None = None) -> None:
        """Upsert `rows`, which must be unique by key, unless the load has already been applied.

        An idempotent load may omit its name. An empty, unnamed load leaves an existing manifest unchanged.
        """
        if load and self.has_applied(load):
            return
        previous = self._manifest()
        updated = self._added(
            previous or self._emptied(previous, rows), rows, load or ""
        )
        if load or not previous or updated.parts != previous.parts:
            self._commit(previous, self._compacted(updated))

    def _emptied(self, previous: _Manifest | None, rows: DataFrame) -> _Manifest:
        return _Manifest(
            previous.version if previous else -1,
            "",
            rows.schema.toNullable().jsonValue(),
            [[]] * self._buckets,
        )

    def _added(self, manifest: _Manifest, rows: DataFrame, load: str) -> _Manifest:
        version = manifest.version + 1
        part = f"{version:010d}"
        affected = self._write(replace(manifest, version=version), rows, part)
        parts = [
            [*current, part] if bucket in affected else current
            for bucket, current in enumerate(manifest.parts)
        ]
        return replace(manifest, version=version, load=load, parts=parts)

    def _compacted(self, manifest: _Manifest) -> _Manifest:
        """Compact buckets with too many deltas, also rewriting the base once the deltas reach half its size."""
        parts_to_compact = {}
        for bucket, parts in enumerate(manifest.parts):
            if len(parts) > CHANGES_PER_SNAPSHOT + 1:
                base_size, *delta_sizes = (
                    storage.size(self._spark, path)
                    for path in self._paths({bucket: parts})
                )
                parts_to_compact[bucket] = (
                    parts if 2 * sum(delta_sizes) >= base_size else parts[1:]
                )
        if not parts_to_compact:
            return manifest
        compacted_part, parts = f"{manifest.version:010d}-merged", list(manifest.parts)
        self._write(manifest, self._merged(manifest, parts_to_compact), compacted_part)
        for bucket, replaced_parts in parts_to_compact.items():
            parts[bucket] = [*parts[bucket][: -len(replaced_parts)], compacted_part]
        return replace(manifest, parts=parts)

    def _bucket(self, manifest: _Manifest) -> Column:
        return (
            pmod(xxhash64(self._keys[0]), lit(len(manifest.parts)))
            .cast("int")
            .alias("bucket")
        )

    def _write(self, manifest: _Manifest, rows: DataFrame, part: str) -> set[int]:
        """Write `rows` as a new part, partitioned by bucket, and return the IDs of the buckets written."""
        path = storage.join(self._folder, "versions", part)
        columns = StructType.fromJson(manifest.schema).names
        bucketed_df = rows.select(
            *columns, lit(manifest.version).alias("_version"), self._bucket(manifest)
        )
        sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions(
            "bucket", *self._keys
        )
        sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("bucket").parquet(path)
        names = storage.list_names(self._spark, path)
        return {
            int(name.removeprefix("bucket="))
            for name in names
            if name.startswith("bucket=")
        }

    def _paths(self, parts: PartsByBucket) -> list[str]:
        return [
            storage.join(self._folder, "versions", part, f"bucket={bucket}")
            for bucket in parts
            for part in parts[bucket]
        ]

    def _merged(self, manifest: _Manifest, parts: PartsByBucket) -> DataFrame:
        """Return the latest row per key. Only deltas are deduplicated; base parts are anti-joined on the delta keys."""
        schema = StructType.fromJson(manifest.schema)

        def read_parts(paths: Iterable[str]) -> DataFrame:
            return self._spark.read.schema(
                StructType([*schema]).add("_version", "integer")
            ).parquet(*paths)

        base_paths = self._paths(
            {bucket: bucket_parts[:1] for bucket, bucket_parts in parts.items()}
        )
        if not (
            delta_paths := self._paths(
                {bucket: bucket_parts[1:] for bucket, bucket_parts in parts.items()}
            )
        ):
            return (
                read_parts(base_paths).select(schema.names)
                if base_paths
                else create_local_df(self._spark, [], schema)
            )
        latest_df = deltas_df = read_parts(delta_paths)
        if any(len(bucket_parts) > 2 for bucket_parts in parts.values()):
            row_number = F.row_number().over(
                Window.partitionBy(self._keys).orderBy(desc("_version"))
            )
            latest_df = deltas_df.withColumn("_place", row_number).filter(
                col("_place") == 1
            )
        unchanged_df = read_parts(base_paths).join(
            deltas_df.select(self._keys), self._keys, "left_anti"
        )
        return latest_df.select(schema.names).union(unchanged_df.select(schema.names))

    def _slot(self, version: int) -> str:
        """Return a version's manifest path. Two files alternate so a partial write leaves the previous one intact."""
        return storage.join(self._folder, f"manifest-{version % 2}.json")

    def _receipt(self, load: str) -> str:
        return storage.join(self._folder, "loads", load)

    def _manifest(self) -> _Manifest | None:
        manifests = (
            _Manifest(**data)
            for slot in (0, 1)
            if (data := storage.read_json(self._spark, self._slot(slot)))
        )
        return max(manifests, key=lambda manifest: manifest.version, default=None)

    def _written(self) -> _Manifest:
        if not (manifest := self._manifest()):
            raise InputError(
                f"Nothing has been written to the table in {self._folder} yet."
            )
        return manifest

    def _commit(self, previous: _Manifest | None, manifest: _Manifest) -> None:
        """Write the manifest. It records only its own load, so first write a marker file for the previous load."""
        if previous and previous.load:
            storage.write_bytes(self._spark, self._receipt(previous.load), b"")
        storage.write_json(self._spark, self._slot(manifest.version), asdict(manifest))
