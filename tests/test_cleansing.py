"""Test data cleansing against hand-written expected values. The dirty inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from lotstar.functions.dates import calendar_attributes
from lotstar.functions.numbers import fixed_point
from lotstar.functions.text import (
    alternating_case,
    capitalized,
    literal,
    title_cased,
    zero_pad,
)
from lotstar.operators.cleansing import UPPERCASE_BATCH_FORMATS, clean_extract
from lotstar.operators.name_rules import NameRules
from lotstar.operators.reshape import rewrite
from lotstar.schema import EXTRACT_COLUMNS, NAME_RULES, RAW_EXTRACT, STAGED_CLEAN
from lotstar.session import session_settings
from lotstar.sources.tables import read_extract, read_tables
from tests.rows import date_row, raw_row
from tests.support import create_df, collect_dicts, collect_sorted_tuples

UNKNOWN_DATE = date(2000, 1, 1)

CLEANSING_CASES = {
    "production_date": {
        " 2023-01-05 ": date(2023, 1, 5),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["2023/01/05", "2023-02-30", "0000-01-01", "2023-01-05\n", "n/a", "", None],
            UNKNOWN_DATE,
        ),
    },
    "batch_number": {
        "  b-1 ": "b-1",
        "\tB-1": "\tB-1",
        "  ": "B-UNKNOWN",
        None: "B-UNKNOWN",
    },
    "shift": {" b ": "B", "": "A"},
    "sku_code": {"sku001": "SKU001", None: "UNKNOWN_SKU"},
    "plant_name": {
        "  pLaNt MUNICH 2": "Plant Munich",
        "vienna or bolzano": "Plant Bolzano",
        "old mill": "Old Mill",
    },
    "country": {
        "ITALIA": "Italy",
        " u.s.a ": "USA",
        "u.s.a.": "U.S.A.",
        "ÖSTERREICH": "Austria",
        " ": "Unknown Country",
    },
    "region": {
        "SÜDTIROL": "South Tyrol",
        "Mid West": "Midwest",
        "upper-east": "Upper-East",
    },
    "continent": {
        "Northern Europe": "North America",
        "EUROPE": "Europe",
        "asia": "Asia",
    },
    "units_produced": {
        " 12 ": 12,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(
            [
                "-3",
                "12.0",
                "+5",
                "1e3",
                "1,000",
                "12\n",
                "１２",
                "2147483648",
                "",
                None,
            ],
            0,
        ),
    },
    "quality_test_score": {
        "1,5": Decimal("1.5"),
        "1.00005": Decimal("1.0001"),
        "150": 100,
        "999999.99994": 100,
        **dict.fromkeys(["999999.99995", "-1", "1,234.5", ".5", "5.", "NaN"], 0),
    },
    "waste_kg": {
        "0.0000005": Decimal("0.000001"),
        "999999999999.5": Decimal("999999999999.5"),
        "9" * 45: 0,
    },
}


def apply_sql_function(spark, function, sql_type, values):
    df = create_df(spark, f"value {sql_type}", [(value,) for value in values])
    return dict(
        collect_sorted_tuples(df.selectExpr("value", f"{function('value')} AS result"))
    )


@pytest.mark.parametrize("column", CLEANSING_CASES)
def test_values_are_cleaned_column_by_column(spark, rules, column):
    raw_df = create_df(
        spark,
        f"given string, {column} string",
        [(value, value) for value in CLEANSING_CASES[column]],
    )
    assert (
        dict(
            collect_sorted_tuples(clean_extract(raw_df, rules).select("given", column))
        )
        == CLEANSING_CASES[column]
    )


def test_rejected_units_are_capped_at_cleaned_produced_units(spark):
    rows = [("-10", "4"), ("10", "12"), ("20", "-1"), ("junk", "5")]
    raw_df = create_df(spark, "units_produced string, units_rejected string", rows)
    assert collect_sorted_tuples(clean_extract(raw_df)) == [
        (0, 0),
        (0, 0),
        (10, 10),
        (20, 0),
    ]


def test_all_null_row_is_filled_with_typed_defaults(spark, rules):
    cleaned_df = clean_extract(
        create_df(spark, RAW_EXTRACT, [{}]).drop("received_at"), rules
    )
    assert cleaned_df.dtypes == list(STAGED_CLEAN.types.items())
    assert None not in cleaned_df.first()


@pytest.mark.parametrize(
    "column, value",
    [
        ("production_date", "2023-02-30"),
        ("units_produced", "99999999999"),
        ("quality_test_score", "1234567.1"),
    ],
)
def test_strict_cleaning_raises_on_out_of_range_value(spark, column, value):
    with pytest.raises(PySparkException, match=f"Impossible {column}: {value}"):
        clean_extract(
            create_df(spark, RAW_EXTRACT, [raw_row(**{column: value})]), strict=True
        ).collect()


def test_strict_cleaning_still_defaults_malformed_values(spark):
    raw_df = create_df(
        spark,
        RAW_EXTRACT,
        [raw_row(production_date="n/a", waste_kg=None, energy_kwh="1e3")],
    )
    assert collect_dicts(clean_extract(raw_df, strict=True)) == collect_dicts(
        clean_extract(raw_df)
    )


def test_batch_numbers_can_be_normalized_to_uppercase(spark):
    raw_df = create_df(spark, "batch_number string", [("b-1",)])
    assert collect_sorted_tuples(
        clean_extract(raw_df, styles=UPPERCASE_BATCH_FORMATS)
    ) == [("B-1",)]


def test_cleaning_is_idempotent(spark, small_folder):
    raw_df, rules = read_extract(spark, small_folder)
    cleaned_df = clean_extract(raw_df, rules)
    string_df = rewrite(
        cleaned_df.drop("date_id"), EXTRACT_COLUMNS, "string({})".format
    )
    assert collect_sorted_tuples(
        clean_extract(string_df, rules)
    ) == collect_sorted_tuples(cleaned_df)


def test_rules_over_inline_limit_match_inlined_rules(spark, awkward_folder):
    raw_df, rules_df = read_tables(spark, awkward_folder, RAW_EXTRACT, NAME_RULES)
    assert collect_sorted_tuples(
        clean_extract(raw_df, NameRules(rules_df, max_inline=3))
    ) == collect_sorted_tuples(clean_extract(raw_df, NameRules(rules_df)))


def test_results_do_not_depend_on_ansi_mode_or_time_zone(spark, awkward_folder):
    expected = collect_sorted_tuples(
        clean_extract(*read_extract(spark, awkward_folder))
    )
    with session_settings(
        spark,
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    ):
        assert (
            collect_sorted_tuples(clean_extract(*read_extract(spark, awkward_folder)))
            == expected
        )


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            capitalized,
            {
                "mid-west": "Mid-West",
                "Mid-west": "Mid-West",
                "o'brien CO": "O'Brien Co",
                "SKU001a b2c": "Sku001a B2c",
                "3rd ünder": "3rd Ünder",
                "İzmir": "İzmir",
                "DİYARBAKIR": "Diyarbakir",
                "ΩΣ ΕΔΩ": "Ως Εδω",
                "Tin\n": "Tin\n",
                "a_b\tc": "A_B\tC",
            },
        ),
        (title_cased, {"sku001a b": "Sku001A B", "İZMİR": "İzmir", "": ""}),
        (alternating_case, {"harbour": "HaRbOuR", "  AB\nc🍪d": "  Ab\nc🍪d", "": ""}),
    ],
)
def test_case_conversion(spark, function, expected):
    assert apply_sql_function(spark, function, "string", expected) == expected


def test_zero_pad_does_not_truncate(spark):
    expected = {1: "0000001", 12345678: "12345678"}
    assert (
        apply_sql_function(spark, lambda value: zero_pad(value, 7), "bigint", expected)
        == expected
    )


def test_fixed_point_avoids_scientific_notation_and_negative_zero(spark):
    expected = {12345678.5: "12345678.500", 0.0005: "0.001", -0.0004: "0.000"}
    assert (
        apply_sql_function(
            spark, lambda value: fixed_point(value, 3), "double", expected
        )
        == expected
    )


@pytest.mark.parametrize(
    "text",
    ["", "it's", "back\\slash\\", "${java:user.name}", "100\\% \\_", "a\nb", "\\u0041"],
)
def test_sql_literal_round_trips_special_characters(spark, text):
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_calendar_attributes_use_iso_weeks_and_calendar_years(spark):
    days = [
        date(2023, 1, 1),
        date(2024, 12, 30),
        date(2021, 1, 3),
        *(date(2025, month, 1) for month in range(1, 13)),
    ]
    calendar_df = create_df(spark, "d date", [(day,) for day in days]).selectExpr(
        *calendar_attributes("d").values()
    )
    assert collect_sorted_tuples(calendar_df) == sorted(map(date_row, days))
