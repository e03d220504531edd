"""Test row factories with overridable defaults. All names and numbers are synthetic."""

from datetime import datetime
from decimal import Decimal

from lotstar.schema import MEASURE_TYPES

_SEASON_OF_MONTH = (
    2 * ["Winter"] + 3 * ["Spring"] + 3 * ["Summer"] + 3 * ["Autumn"] + ["Winter"]
)


def raw_row(**overrides):
    return {
        "production_date": "2025-03-04",
        "batch_number": "B-20250304-0000001",
        "shift": "A",
        "line_number": "L1",
        "plant_name": "Plant Elmsby",
        "city": "Elmsby",
        "country": "Norland",
        "region": "Fells",
        "continent": "Boreas",
        "sku_code": "FG-1",
        "product_name": "Oat Thins",
        "product_line": "Crackers",
        "category": "Savoury",
        "packaging_type": "Tin",
        "units_produced": "1000",
        "units_rejected": "20",
        "quality_test_score": "88.5",
        "carbon_emissions_kg_co2e": "60.25",
        "waste_kg": "4.5",
        "energy_kwh": "210",
        "water_liters": "1800.5",
        "received_at": datetime(2025, 3, 5, 6),
        **overrides,
    }


def fact_row(batch_id, **overrides):
    row = {
        "batch_id": batch_id,
        "plant_id": 1,
        "product_id": 1,
        "date_id": 20240304,
        "units_produced": 1000,
        "units_rejected": 20,
        "quality_test_score": 88.5,
        "carbon_emissions_kg_co2e": 60.25,
        "waste_kg": 4.5,
        "energy_kwh": 210,
        "water_liters": 1800.5,
        **overrides,
    }
    decimal_columns = [
        name
        for name, sql_type in MEASURE_TYPES.items()
        if sql_type != "int" and row[name] is not None
    ]
    return row | {name: Decimal(str(row[name])) for name in decimal_columns}


def date_id(day):
    return day.year * 10000 + day.month * 100 + day.day


def date_row(day):
    quarter = (day.month + 2) // 3
    week = day.isocalendar().week
    return (
        date_id(day),
        day,
        day.day,
        week,
        day.month,
        quarter,
        day.year,
        _SEASON_OF_MONTH[day.month - 1],
    )


def csv_line(values):
    """Format a CSV record without a line terminator. Nulls become empty fields; empty strings are quoted."""

    def format_field(value):
        if value is None:
            return ""
        needs_quotes = value == "" or any(character in value for character in '",\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(map(format_field, values))
