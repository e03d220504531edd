"""Small tables dense with edge cases: nulls, malformed values, ties, orphan keys, duplicates and one skewed key.

All data is synthetic, and the corrupted text is deliberate.
"""

from datetime import date, datetime, timedelta
from random import Random

from lotstar import schema
from lotstar.plans.merge import mart_table
from lotstar.schema import EXTRACT_COLUMNS, FACT_KEY, MEASURES, RESOURCES
from tests.rows import csv_line, date_id, date_row, fact_row, raw_row

BLANK_VALUES = [None, "", "   "]
NUMERIC_EDGE_CASES = [
    *(
        "0",
        "-0",
        "7",
        " 12 ",
        "007",
        "-3",
        "100",
        "101",
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
    ),
    *(
        "1,5",
        "1.00005",
        "-0.00004",
        "-0.00005",
        "0.0000005",
        "100.00004",
        "100.00005",
        "999999.99994",
        "999999.99995",
    ),
    *(
        "999999999999.9999995",
        "9" * 45 + ".5",
        "0." + "4" * 45,
        "12.0",
        "+5",
        ".5",
        "5.",
        "1e3",
        "1,234.5",
        "-",
    ),
    *("12\n", "\t40", "１２", "NaN", "--3", "-x"),
]
TEXT_EDGE_CASES = [
    *("o'brien CO", "MID-vale 5G", "crème BRÛLÉE", "тавроск"),
    *('tin 12"', "a,b\\", "two\r\nlines", "\tTabbed", "🍪 jar"),
]
COLUMN_VARIANTS = {
    "production_date": [
        *(
            " 2025-03-04 ",
            "2025-03-05",
            "2024-02-29",
            "2025-12-29",
            "2024-01-01",
            "0001-01-01",
            "9999-12-31",
        ),
        *(
            "2025-02-29",
            "0000-01-01",
            "2025-13-01",
            "2025-3-4",
            "2025/03/04",
            "2025-03-04\n",
            "2000-01-01",
        ),
    ],
    "batch_number": [
        *(
            f"B-20250304-{counter:07d}"
            for counter in (2, 3, 5, 9, 2**21 - 1, 2**21, 2**42 + 7, 10**18 - 1, 10**18)
        ),
        *(
            "b-20250304-0000001",
            " B-20250304-0000002 ",
            "B-20250230-0000004",
            "B202503040000006",
            "b-unknown",
        ),
        *("B-20250304-0000007\n", "B-1", "B-2", "b-2", "N" * 80, "N" * 81),
    ],
    "shift": ["a", "B", " c ", "s" * 20, "s" * 21],
    "line_number": ["l1", "L2", "L" * 51],
    "plant_name": [
        *("PLANT NEW ELMSBY", "elmsby " + "x" * 300),
        *("Plant Öde", "plant ode", "Plnat Öde", "Pl Öde", "Q", "zz"),
    ],
    "city": ["ELMSBY", "Ashford", "Öde", "🍪" * 100, "🍪" * 101],
    "country": [
        "NORLAND",
        "n.l",
        "N.L.",
        "тавроск",
        "100% land",
        "${java:user.name}",
        "it's\\here",
    ],
    "region": ["the fells", "THE FELLS ", "Vale"],
    "continent": ["Northern Boreas", "BOREAS"],
    "sku_code": ["fg-1", " FG-2", "FG-3", "tr-9", "unknown_sku", "k" * 51],
    **dict.fromkeys(
        ("product_name", "product_line", "category", "packaging_type"),
        [*TEXT_EDGE_CASES, "w" * 101, "w" * 256],
    ),
    **dict.fromkeys(MEASURES, NUMERIC_EDGE_CASES),
}

NAME_RULES = [
    (20, "plant_name", "contains", "elmsby", "Plant Elmsby"),
    (10, "plant_name", "contains", "new elmsby", "Plant New Elmsby"),
    (30, "plant_name", "contains", "plant elmsby", "Shadowed"),
    (40, "plant_name", "regex", "q", "Other Kind"),
    (-5, "country", "equals", "n.l", "Norland"),
    (50, "country", "contains", "0%", "Percent"),
    (51, "country", "contains", "_", "Underscore"),
    (52, "country", "equals", "${java:user.name}", "${env:HOME}"),
    (53, "country", "contains", "'s\\", "Quote's \\n"),
    (54, "country", "equals", "NORLAND", "Never Lower"),
    (60, "region", "equals", "the fells", "Fells"),
    (61, "region", "equals", "vale ", "Never Trimmed"),
    (62, "region", "equals", "", "Never Blank"),
    (70, "continent", "contains", "north", "North"),
    (71, "continent", "contains", "", "Boreas"),
    (80, "city", "equals", "ashford", "Other Column"),
]
PLANTS = [
    (1, "Plant Elmsby", "Elmsby", "Norland", "Fells", "Boreas"),
    (2, "Plant Elmsby", "Ashford", "Norland", "Vale", "Boreas"),
    (4, "Plant Öde", "Öde", "Тавроск", " padded ", ""),
    (5, "Plant Ade", 'say "hi"', "a,b\\", "two\r\nlines\n", "#\rBoreas"),
    (
        7,
        "Unknown Plant",
        "Unknown City",
        "Unknown Country",
        "Unknown Region",
        "Unknown Continent",
    ),
    (9, "Z", "Idle", "Norland", "Fells", "Boreas"),
]
PRODUCTS = [
    (1, "FG-1", "Oat Thins", "Crackers", "Savoury", "Tin"),
    (2, "FG-2", "Rye Thins", "Crackers", "Savoury", 'Tin 12"'),
    (3, "FG-3", "O'Brien Co", "Toffees", "Sweet", "Tin"),
    (
        8,
        "UNKNOWN_SKU",
        "Unknown Product",
        "Unknown Line",
        "Unknown Category",
        "Unknown Packaging",
    ),
    (11, "FG-EVEN", "Steady", "Steady", "Sweet", "Jar"),
    (12, "FG-ONCE", "Single", "Single", "Sweet", "Jar"),
]
PLANT_RULES = [
    ("Plant Elmsby", 0.9, 1.1, 0.5),
    ("Plant Öde", 0.0, 0.0, -1.0),
    ("Plant Nowhere", 2.0, 2.0, 2.0),
]
DAYS = [
    date(2000, 1, 1),
    *(date(2022, month, 15) for month in (2, 11)),
    *(date(2023, 1, 1), date(2023, 3, 31)),
    *(
        date(2023, 12, 27) + timedelta(days)
        for days in (0, 1, 2, 3, 5, 6, 7, 8, 27, 28, 29, 64)
    ),
]


def build_edge_case_tables(seed=7):
    rng = Random(seed)
    raw_rows = _generate_raw_rows(rng, 600)
    facts = _generate_facts(rng)
    return {
        schema.RAW_EXTRACT: raw_rows + raw_rows[:40] + _build_resent_rows(),
        schema.EXTRACT_FILES: _files(raw_rows),
        schema.NAME_RULES: NAME_RULES,
        schema.PLANT_RULES: PLANT_RULES,
        schema.DATES: [date_row(day) for day in DAYS],
        schema.PLANTS: PLANTS,
        schema.PRODUCTS: PRODUCTS,
        schema.BATCHES: [(0, "B-UNKNOWN", "A", "L1")]
        + [
            (batch_id, f"B-{batch_id}", rng.choice("ABC"), rng.choice(["L1", "L2"]))
            for batch_id in range(1, 60)
        ],
        schema.FACTS: facts,
        schema.FACT_BACKFILL: _generate_backfill_rows(rng, facts),
        **{
            mart_table(table): rows
            for table, rows in _generate_mart_tables(rng, facts).items()
        },
    }


def _generate_raw_rows(rng, num_rows):
    """Generate rows that override a few columns of the default row, so that keys collide in every possible way."""
    hour_offsets = [0, 0, 0, 6, 48, 96, 144.001, 700, 2500, -2000]
    rows = []
    for _ in range(num_rows):
        columns = rng.sample(EXTRACT_COLUMNS, rng.choice([0, 1, 2, 3, 5, 9]))
        overrides = {
            column: rng.choice(COLUMN_VARIANTS[column] + BLANK_VALUES)
            for column in columns
        }
        rows.append(
            raw_row(
                **overrides,
                received_at=datetime(2025, 3, 5)
                + timedelta(hours=rng.choice(hour_offsets)),
            )
        )
    return rows


def _build_resent_rows():
    existing_key = {"batch_number": "B-1", "production_date": "2024-01-01"}
    chained_rows = [
        raw_row(batch_number=f"C-{(edge + offset) * 7 % 13}", waste_kg=f"{edge}")
        for edge in range(9)
        for offset in (0, 1)
    ]
    return [
        raw_row(**existing_key, waste_kg="1", received_at=datetime(2025, 3, 1)),
        raw_row(**existing_key, waste_kg="9"),
        raw_row(**existing_key, waste_kg="8", units_rejected="21"),
        *chained_rows,
    ]


def _files(raw_rows):
    header = ",".join(EXTRACT_COLUMNS)
    lines = [csv_line(row[column] for column in EXTRACT_COLUMNS) for row in raw_rows]
    valid_line = csv_line(raw_row()[column] for column in EXTRACT_COLUMNS)
    malformed_lines = [
        "",
        valid_line + ",",
        valid_line.split(",", 1)[1],
        '"' + valid_line,
        'x"' + valid_line,
        '"x"' + valid_line,
        "x\r" + valid_line,
    ]
    contents = [
        "\n".join([header, *lines[:200]]) + "\n",
        "\r\n".join(["\ufeff" + header.upper(), *lines[200:400]]),
        "\n".join(['un"read, header', *lines[400:420]]),
        "\n" + valid_line,
        *(
            None,
            None,
            "",
            "",
            "\n",
            header,
            header + "\r\n",
            header + "\r\n",
            header + "\r\n",
            header + "\r",
        ),
        f"{header}\n{valid_line}\r",
        f"{header}\n{valid_line}\n\n",
        f"{header}\n{valid_line}".replace(",", ";"),
        *(
            f"{header}\n{valid_line}\n{malformed_line}\n{valid_line}\n"
            for malformed_line in malformed_lines
        ),
    ]
    return [
        (3 * i - 4, "same.csv", datetime(2026, 1, 1), content)
        for i, content in enumerate(contents)
    ]


def _generate_facts(rng):
    def generate_fact():
        return fact_row(
            rng.choice([0, 0, 99, *range(1, 60, 3)]),
            plant_id=rng.choice([1, 1, 1, 2, 4, 5, 7, 99]),
            product_id=rng.choice([1, 1, 1, 2, 3, 8, 99]),
            date_id=rng.choice([20991231, *map(date_id, DAYS[:-1])]),
            units_produced=rng.choice([0, -5, 3, 100, 100, 200, 200, 1500, 2**31 - 1]),
            units_rejected=rng.choice([0, 0, 1, 4, 8, 250, -2]),
            quality_test_score=rng.choice(
                [0, -3, 5, 70, 79.9999, 80, 81.0001, 81.5, 82, 82, 84.995, 100, 150]
            ),
            **{
                name: rng.choice([0, -0.0004, 0.05, 0.0005, 20, 40, 41.5, 55, 9000])
                for name in RESOURCES
            },
        )

    # Equal rates that differ in floating point, and a score exactly three standard deviations from its product's mean.
    boundary_facts = [
        fact_row(
            i,
            plant_id=5 - i % 2,
            product_id=11,
            date_id=20240229,
            units_produced=i * 10,
            units_rejected=i,
            quality_test_score=80.1 if i < 10 else 80.7,
            **dict.fromkeys(RESOURCES, i / 10),
        )
        for i in range(1, 11)
    ]
    singleton_fact = fact_row(1, plant_id=77, product_id=12, date_id=20240101)
    rows = [
        *(generate_fact() for _ in range(500)),
        *boundary_facts,
        singleton_fact,
        fact_row(1, date_id=20240101),
    ]
    return list(
        {tuple(row[column] for column in FACT_KEY): row for row in rows}.values()
    )


def _generate_backfill_rows(rng, facts):
    edge_values = {
        **dict.fromkeys(FACT_KEY, [None, -1, 2, 2, 20240229, 12345]),
        **dict.fromkeys(MEASURES[:2], [None, -1, 2**31 - 1, 2**31, -(2**31), 2**62]),
        **dict.fromkeys(
            MEASURES[2:],
            [
                None,
                "-0.00005",
                "1.0000005",
                "100.00000001",
                "999999.99995",
                "1e12",
                "1e19",
            ],
        ),
    }
    rows = []
    for row in rng.choices(facts, k=250):
        columns = rng.sample(list(edge_values), rng.choice([0, 1, 1, 2]))
        batch_override = {"batch_id": rng.choice([row["batch_id"], 2])}
        rows.append(
            fact_row(
                **(
                    row
                    | batch_override
                    | {column: rng.choice(edge_values[column]) for column in columns}
                )
            )
        )
    return [*rows, *rows[:20], dict.fromkeys(edge_values), dict.fromkeys(edge_values)]


def _generate_mart_tables(rng, facts):
    """Generate a second star schema with warehouse ids offset by 100 and every kind of invalid dimension member."""

    def offset_dimension_ids(rows):
        return [(member_id + 100, *attributes) for member_id, *attributes in rows]

    def to_mart_fact(row):
        ids = {column: row[column] + 100 for column in schema.SURROGATE_IDS}
        column = rng.choice([*schema.SURROGATE_IDS, *MEASURES[:2]])
        return (
            row
            | ids
            | rng.choice(
                [{}, {column: rng.choice([None, 200, 200, 201, 202, 203, 999])}]
            )
        )

    batch_variants = [
        (200, "B-1", "s" * 20 + "  ", "L1"),
        (201, "b-1", "A", "L1"),
        (202, "B-1 ", "🍪" * 20, "L1"),
    ]
    invalid_batches = [
        (107, "B-7", "A", None),
        (203, "B-X", "s" * 21, "L1"),
        *((None, name, "A", "L1") for name in "YZ"),
    ]
    product_variants = [
        (product_id, "FG-NEW", f"Name {product_id}", "a", "b", "c")
        for product_id in (200, 201)
    ]
    rows = [to_mart_fact(row) for row in rng.choices(facts, k=400)]
    return {
        schema.BATCHES: [
            *offset_dimension_ids((i, f"B-{i}", "A", "L1") for i in range(60)),
            *batch_variants,
            *invalid_batches,
        ],
        schema.PLANTS: [
            *offset_dimension_ids(PLANTS * 2),
            (200, *PLANTS[0][1:]),
            (201, "New", "City", "Land", "Vale", "Boreas"),
        ],
        schema.PRODUCTS: [*offset_dimension_ids(PRODUCTS), *product_variants],
        schema.DATES: [
            date_row(day) for day in (*DAYS[1:], DAYS[3], date(2099, 12, 31))
        ],
        schema.FACTS: [*rows, *rows[:50]],
    }
