"""Warehouse table definitions: columns, types and keys."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    Parquet does not enforce keys or lengths, so they are declared here and validated by `operators.constraints`.
    `parents` are the tables that this table references through foreign keys.
    `smart_key` means the primary key is derived from the natural key rather than generated as a surrogate key.
    Growing tables are partitioned by the month derived from the key column `month_from` (see `sources.months`).
    """

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    smart_key: bool = False
    month_from: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition from the schema of `df`."""
        return cls(name, dict(df.dtypes))

    @property
    def types(self) -> dict[str, str]:
        """DataFrame column types, with `varchar(n)` mapped to `string`."""
        return {
            column: _VARCHAR.sub("string", sql_type)
            for column, sql_type in self.columns.items()
        }

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    @property
    def max_lengths(self) -> dict[str, int]:
        """The maximum length of each varchar column, in characters."""
        matches = {
            column: _VARCHAR.fullmatch(sql_type)
            for column, sql_type in self.columns.items()
        }
        return {column: int(match[1]) for column, match in matches.items() if match}

    @property
    def id_column(self) -> str:
        """The single primary key column of a dimension."""
        (column,) = self.primary_key
        return column

    @property
    def has_surrogate_key(self) -> bool:
        return bool(self.natural_key) and not self.smart_key

    @property
    def attributes(self) -> tuple[str, ...]:
        """The columns outside the primary and natural keys."""
        return tuple(
            column
            for column in self.columns
            if column not in self.primary_key + self.natural_key
        )


TEXT_TYPES = {
    "batch_number": "varchar(80)",
    "shift": "varchar(20)",
    "line_number": "varchar(50)",
    "plant_name": "varchar(255)",
    "city": "varchar(100)",
    "country": "varchar(100)",
    "region": "varchar(100)",
    "continent": "varchar(100)",
    "sku_code": "varchar(50)",
    "product_name": "varchar(255)",
    "product_line": "varchar(100)",
    "category": "varchar(100)",
    "packaging_type": "varchar(100)",
}
RESOURCES = ("carbon_emissions_kg_co2e", "waste_kg", "energy_kwh", "water_liters")
MEASURE_TYPES = {
    "units_produced": "int",
    "units_rejected": "int",
    "quality_test_score": "decimal(10,4)",
    **dict.fromkeys(RESOURCES, "decimal(18,6)"),
}
TEXT_COLUMNS = tuple(TEXT_TYPES)
MEASURES = tuple(MEASURE_TYPES)
EXTRACT_COLUMNS = ("production_date", *TEXT_COLUMNS, *MEASURES)

# Short label for each resource, used in report column names.
RESOURCE_LABELS = dict(zip(RESOURCES, ("emissions", "waste", "energy", "water")))

# Business keys for the batch, plant and product.
KEY_COLUMNS = ("batch_number", "plant_name", "sku_code")
# Grain of a production record. The fact table's grain is coarser: it excludes shift and line.
GRAIN = ("production_date", *KEY_COLUMNS, "shift", "line_number")
FACT_NATURAL_KEY = (
    "batch_number",
    "plant_name",
    "city",
    "country",
    "sku_code",
    "date_id",
)


def _get_text_types(columns: Iterable[str]) -> dict[str, str]:
    return {column: TEXT_TYPES[column] for column in columns}


_RAW_STRING_TYPES = dict.fromkeys(EXTRACT_COLUMNS, "string")

# Star schema.

DATES = Table(
    "dw_date",
    {
        "date_id": "bigint",
        "full_date": "date",
        **dict.fromkeys(("day", "week", "month", "quarter", "year"), "int"),
        "season": "varchar(20)",
    },
    primary_key=("date_id",),
    natural_key=("full_date",),
    smart_key=True,
)
PRODUCTS = Table(
    "dw_product",
    {
        "product_id": "bigint",
        **_get_text_types(
            ["sku_code", "product_name", "product_line", "category", "packaging_type"]
        ),
    },
    primary_key=("product_id",),
    natural_key=("sku_code",),
)
PLANTS = Table(
    "dw_plant",
    {
        "plant_id": "bigint",
        **_get_text_types(["plant_name", "city", "country", "region", "continent"]),
    },
    primary_key=("plant_id",),
    natural_key=("plant_name", "city", "country"),
)
BATCHES = Table(
    "dw_batch",
    {"batch_id": "bigint", **_get_text_types(["batch_number", "shift", "line_number"])},
    primary_key=("batch_id",),
    natural_key=("batch_number",),
    month_from="batch_number",
)
DIMENSIONS = (BATCHES, PLANTS, PRODUCTS, DATES)
FACT_KEY = tuple(dimension.id_column for dimension in DIMENSIONS)
SURROGATE_IDS = tuple(
    dimension.id_column for dimension in DIMENSIONS if not dimension.smart_key
)
FACTS = Table(
    "dw_fact",
    {**dict.fromkeys(FACT_KEY, "bigint"), **MEASURE_TYPES},
    primary_key=FACT_KEY,
    parents=DIMENSIONS,
    month_from="date_id",
)
STAR = (*DIMENSIONS, FACTS)

# Source tables.

RAW_EXTRACT = Table(
    "batch_data_raw", {**_RAW_STRING_TYPES, "received_at": "timestamp_ntz"}
)
EXTRACT_FILES = Table(
    "extract_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
    primary_key=("file_id",),
)
FACT_BACKFILL = Table(
    "fact_backfill",
    {
        **dict.fromkeys((*FACT_KEY, "units_produced", "units_rejected"), "bigint"),
        **dict.fromkeys(("quality_test_score", *RESOURCES), "decimal(28,8)"),
    },
)

# Reference tables maintained by the business.

NAME_RULES = Table(
    "name_rules",
    {
        "rule_id": "bigint",
        **dict.fromkeys(
            ("column_name", "match_kind", "pattern", "canonical"), "string"
        ),
    },
    primary_key=("rule_id",),
)
PLANT_RULES = Table(
    "plant_rules",
    {
        "plant_name": "string",
        **dict.fromkeys(("emission_mult", "waste_mult", "quality_bonus"), "double"),
    },
    primary_key=("plant_name",),
)

# Staging tables.

STAGED_RAW = Table("stg_raw", {"file_id": "bigint", **_RAW_STRING_TYPES})
_FILE_METADATA_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
}
FILE_LOG = Table(
    "stg_files",
    {
        **_FILE_METADATA_TYPES,
        "status": "string",
        "reason": "string",
        "records": "bigint",
    },
    primary_key=("file_id",),
)
LOADED_FILES = Table(
    "stg_files_loaded",
    {"file_id": "bigint", "received_at": "timestamp_ntz"},
    ("file_id",),
)
STAGED_CLEAN = Table(
    "stg_clean",
    {"production_date": "date", "date_id": "int", **TEXT_TYPES, **MEASURE_TYPES},
    primary_key=GRAIN,
)
