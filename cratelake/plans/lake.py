"""Table locations for each lake layer, and error handling for layer jobs."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import permutations

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cratelake import schemas
from cratelake.errors import LayerError
from cratelake.sources.arguments import Options, require_format, require_text
from cratelake.sources.folders import to_absolute_uri, is_within_folder
from cratelake.sources.snapshots import SnapshotTable
from cratelake.sources.tables import Table, get_input_table, resolve_output_folder

logger = logging.getLogger(__name__)

_SOURCE_SCHEMAS = {
    "addresses": schemas.ADDRESSES,
    "clients": schemas.CLIENTS,
    "products": schemas.PRODUCTS,
}

# Table schemas for each layer, in write order.
LAYER_SCHEMAS = {
    "raw": _SOURCE_SCHEMAS,
    "bronze": _SOURCE_SCHEMAS,
    "silver": {
        "addresses": schemas.SILVER_ADDRESSES,
        "clients": schemas.CLIENTS,
        "products": schemas.SILVER_PRODUCTS,
    },
    "gold": {
        "clients_address": schemas.GOLD_CLIENT_ADDRESSES,
        "products": schemas.GOLD_PRODUCTS,
        "packages": schemas.GOLD_PACKAGES,
    },
}


@dataclass(frozen=True)
class Lake:
    """Storage layout for the raw folders and the nine tables under one root path.

    By default, a table is stored at ``<root>/<layer>/<name>``, as JSON in the raw layer and Parquet
    elsewhere. Per-table overrides use qualified names such as ``gold.packages``:

    - ``locations``: a custom path, relative to the root unless it is absolute or a URI.
    - ``formats`` and ``options``: a custom file format, and its reader and writer options.
    - ``partitions``: the columns to partition by, enabling partition pruning.
    - ``atomic``: the tables to overwrite atomically, using :class:`SnapshotTable`.

    Tables within a layer are independent, so up to ``parallel_writes`` are written concurrently.
    """

    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    formats: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, Options] = field(default_factory=dict)
    atomic: Collection[str] = ()
    parallel_writes: int = 3
    partitions: Mapping[str, str | Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_text(self.root, "root path")
        if self.parallel_writes < 1:
            raise ValueError("At least one table must be written at a time.")
        known = [
            f"{layer}.{name}" for layer in LAYER_SCHEMAS for name in self.tables(layer)
        ]
        configured = {
            *self.locations,
            *self.formats,
            *self.options,
            *self.partitions,
            *self.atomic,
        }
        if unknown := configured - {*known}:
            raise ValueError(
                f"Unknown tables {sorted(unknown)}; the tables are {known}."
            )

    def table(self, layer: str, name: str) -> Table:
        key = f"{layer}.{name}"
        location = require_text(
            self.locations.get(key, f"{layer}/{name}"), f"path of {key}"
        )
        if not location.startswith("/") and ":/" not in location:
            location = f"{self.root.rstrip('/')}/{location}"
        file_format = self.formats.get(key, "json" if layer == "raw" else "parquet")
        table_cls = SnapshotTable if key in self.atomic else Table
        table_args = self.options.get(key, {}), self.partitions.get(key), layer == "raw"
        return table_cls(location, LAYER_SCHEMAS[layer][name], file_format, *table_args)

    def tables(self, layer: str) -> dict[str, Table]:
        return {name: self.table(layer, name) for name in LAYER_SCHEMAS[layer]}

    def with_catalog_format(self, file_format: str) -> "Lake":
        """Return a copy that stores gold products and packages in ``file_format``, e.g. Delta."""
        formats = dict.fromkeys(("gold.products", "gold.packages"), file_format)
        return replace(self, formats={**self.formats, **formats})

    def read_layer(self, spark: SparkSession, layer: str) -> dict[str, DataFrame]:
        return {name: table.read(spark) for name, table in self.tables(layer).items()}

    def write_layer(
        self,
        spark: SparkSession,
        layer: str,
        names: Sequence[str],
        build: Callable[[str], DataFrame],
    ) -> None:
        """Overwrite each named table in a layer with the DataFrame returned by ``build(name)``.

        Paths, formats and inputs are validated before any write. After a failure, no new writes
        start, but in-flight writes finish to avoid leaving partially written tables.
        """
        self._require_separate_paths(spark)
        dfs = {}
        for name in names:
            with self._reporting(layer, name) as table:
                require_format(spark, table.file_format)
                dfs[name] = build(name)

        def write_table(name: str) -> None:
            with self._reporting(layer, name) as table:
                table.write(dfs[name])

        for start in range(0, len(names), self.parallel_writes):
            with ThreadPoolExecutor() as pool:
                futures = [
                    pool.submit(inheritable_thread_target(spark)(write_table), name)
                    for name in names[start : start + self.parallel_writes]
                ]
            for future in futures:
                future.result()

    def _require_separate_paths(self, spark: SparkSession) -> None:
        uris = {
            f"{layer}.{name}": to_absolute_uri(spark, table.path)
            for layer in LAYER_SCHEMAS
            for name, table in self.tables(layer).items()
        }
        for inner, outer in permutations(uris, 2):
            if is_within_folder(uris[inner], uris[outer]):
                raise ValueError(
                    f"{inner} lies within {outer}, so an overwrite would lose one."
                )

    @contextmanager
    def _reporting(self, layer: str, name: str) -> Iterator[Table]:
        """Yield a table, logging and re-raising any failure as a :class:`LayerError` naming it."""
        table = self.table(layer, name)
        try:
            yield table
        except Exception as cause:
            error = LayerError(layer, name, table.path, cause)
            logger.error("%s", error)
            raise error from cause


def create_lake_from_bronze(
    spark: SparkSession, data_dir: str, output: str | None
) -> Lake:
    """Create a lake whose bronze layer reads the ``raw_`` tables in ``data_dir`` in place."""
    bronze_locations = {
        f"bronze.{name}": to_absolute_uri(
            spark, get_input_table(data_dir, f"raw_{name}").path
        )
        for name in _SOURCE_SCHEMAS
    }
    return Lake(
        resolve_output_folder(spark, output, "lake"), locations=bronze_locations
    )
