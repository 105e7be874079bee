"""Versioned storage with atomic commits: each run writes a new numbered directory, then commits it with a manifest.

::

    model/v000001/user_factors.parquet/
    model/v000001/item_factors.parquet/
    model/v000001/_manifest.json      written last; schemas and metadata

Readers use the highest version that has a manifest. An interrupted job therefore leaves the previous
version in use, and all tables in a version are updated atomically. Versions are never deleted.
Concurrent writers to the same folder are not supported.
"""

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starshelf import files
from starshelf.session import run_concurrently

MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """A committed version: its tables and the metadata (``notes``) published with them."""

    folder: "VersionedFolder"
    number: int
    schemas: Mapping[str, dict]
    notes: Mapping

    @property
    def path(self) -> str:
        return self.folder.version_path(self.number)

    def table(self, name: str) -> DataFrame:
        return self.folder.read(
            name, [self.number], StructType.fromJson(self.schemas[name])
        )


@dataclass
class VersionedFolder:
    spark: SparkSession
    path: str
    _highest_seen: int | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def version_path(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(None, map(self._complete, reversed(self._numbers())))

    def latest(self) -> Version | None:
        return self._complete(self._highest()) or next(self.newest_first(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No complete version under {self.path}")
        return version

    def read(
        self, name: str, version_numbers: list[int], schema: StructType | str
    ) -> DataFrame:
        """Read a table across the given versions. ``version_numbers`` may be empty."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.version_path(n)}/{name}.parquet" for n in version_numbers)
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        texts: Mapping[str, DataFrame] | None = None,
        **notes,
    ) -> Version:
        """Commit Parquet ``tables``, single-column ``texts`` and JSON-serializable ``notes`` as the next version."""
        tables, texts = tables or {}, texts or {}
        number = self._highest() + 1
        path = self.version_path(number)
        writers = [
            *(
                df.write.format("parquet").option("path", f"{path}/{name}.parquet")
                for name, df in tables.items()
            ),
            *(
                df.write.format("text").option("path", f"{path}/{name}")
                for name, df in texts.items()
            ),
        ]
        run_concurrently(self.spark, lambda writer: writer.save(), writers)
        manifest = {
            "schemas": {name: df.schema.jsonValue() for name, df in tables.items()},
            "notes": notes,
        }
        files.create_text(self.spark, f"{path}/{MANIFEST_FILE}", json.dumps(manifest))
        return Version(self, number, **manifest)

    def _complete(self, number: int) -> Version | None:
        manifest_path = f"{self.version_path(number)}/{MANIFEST_FILE}"
        if not files.exists(self.spark, manifest_path):
            return None
        return Version(
            self, number, **json.loads(files.read_text(self.spark, manifest_path))
        )

    def _highest(self) -> int:
        """Return the highest version number in use, committed or not.

        Numbers are consecutive, so after the first listing it is enough to probe upward from the cached value.
        """
        if self._highest_seen is None or not files.exists(
            self.spark, self.version_path(self._highest_seen)
        ):
            self._highest_seen = max(self._numbers(), default=0)
        while files.exists(self.spark, self.version_path(self._highest_seen + 1)):
            self._highest_seen += 1
        return self._highest_seen

    def _numbers(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name))
