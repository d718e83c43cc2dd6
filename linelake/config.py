"""Configuration for the curation jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from linelake.functions.casts import EpochUnit
from linelake.schemas import LANDED_BRONZE, LEGACY_BRONZE, TEXT_BRONZE
from linelake.sources.bronze import BronzeLayout
from linelake.sources.folder_table import PartitionedTable
from linelake.sources.silver import SILVER_PARTITION_COLUMNS, silver_table

# Allowed values for `bronze.schema` in a config file.
_BRONZE_SCHEMAS = {
    "detect": None,
    "landed": LANDED_BRONZE,
    "text": TEXT_BRONZE,
    "legacy": LEGACY_BRONZE,
}


@dataclass(frozen=True)
class CurationConfig:
    """`conf/curation.yaml` explains each setting."""

    bronze_root: str | None = None
    silver_root: str | None = None
    bronze: BronzeLayout = field(default_factory=BronzeLayout)
    epoch_unit: EpochUnit = "auto"
    trim_ids: bool = False
    silver_folders: tuple[str, ...] = SILVER_PARTITION_COLUMNS
    max_files: int = 0
    spark: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str | Path) -> CurationConfig:
        """Load the config from a JSON file, or from a YAML file if PyYAML is installed."""
        path = Path(path)
        if path.suffix == ".json":
            return cls.from_mapping(json.loads(path.read_text()))
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                f"reading {path} needs PyYAML; install it or use a .json file"
            ) from error
        return cls.from_mapping(yaml.safe_load(path.read_text()) or {})

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> CurationConfig:
        paths, bronze, silver, spark_conf = (
            settings.get(section) or {}
            for section in ("paths", "bronze", "silver", "spark")
        )
        schema_name = bronze.get("schema", "detect")
        if schema_name not in _BRONZE_SCHEMAS:
            raise ValueError(
                f"bronze.schema must be one of {', '.join(_BRONZE_SCHEMAS)}, not {schema_name!r}"
            )
        bronze_partition_columns = tuple(
            bronze.get("partitioning", BronzeLayout.folder_columns)
        )
        return cls(
            bronze_root=paths.get("bronze_root"),
            silver_root=paths.get("silver_root"),
            bronze=BronzeLayout(bronze_partition_columns, _BRONZE_SCHEMAS[schema_name]),
            epoch_unit=bronze.get("epoch_unit", cls.epoch_unit),
            trim_ids=silver.get("trim_ids", cls.trim_ids),
            silver_folders=tuple(silver.get("partitioning", cls.silver_folders)),
            max_files=max(silver.get("coalesce_files") or 0, 0),
            spark=spark_conf,
        )

    def with_roots(
        self, bronze_root: str | None, silver_root: str | None
    ) -> CurationConfig:
        """Return a copy with the given root path overrides. Each root must be passed in or already configured."""
        roots = {
            "bronze_root": bronze_root or self.bronze_root,
            "silver_root": silver_root or self.silver_root,
        }
        if missing := [name for name, root in roots.items() if not root]:
            raise ValueError(
                f"give {' and '.join(missing)} as an argument or in the settings"
            )
        return replace(self, **roots)

    def silver_table(
        self, spark: SparkSession, root: str | None = None
    ) -> PartitionedTable:
        """Return the Silver table with the configured layout at `root`, which defaults to `silver_root`."""
        if not (root := root or self.silver_root):
            raise ValueError("give silver_root as an argument or in the settings")
        return silver_table(spark, root, self.silver_folders, self.max_files)
