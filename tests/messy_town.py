"""Synthetic source data for a small town, with deliberate nulls, duplicates, conflicts and malformed values.

Values are sampled from small pools so that keys, dates and amounts collide frequently.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime

from lotwatch.features import codes
from tests.helpers import ALTERATION, lot_shape, point, rectangle, ring

NAN = float("nan")
LOTS = 40
PINS = [f"{number:03d}" for number in range(70)]
ADDRESSES = [f"{number} Élm St" for number in range(45)]
EDGE_YEARS = (2017, 2018, 2021, 2022, 2023, 2024, 2026, 2027)
EDGE_DAYS = [
    date(year, *month_day) for year in EDGE_YEARS for month_day in ((1, 1), (12, 31))
]


def generate_dirty_sources(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def choose(*options):
        return rng.choice(options)

    def maybe_corrupt(value, *edge_cases):
        return value if rng.random() < 0.85 else choose(None, *edge_cases)

    def random_pin():
        return maybe_corrupt(choose(*PINS), "", " ", "0-01", "999")

    def random_address():
        address = choose(str.upper, str.lower, str)(choose(*ADDRESSES))
        return maybe_corrupt(address, "", address + " ")

    def random_date():
        return maybe_corrupt(choose(*EDGE_DAYS))

    def random_amount(*valid_values):
        return maybe_corrupt(float(choose(*valid_values)), NAN, 0.0, -50.0)

    def random_parcel_shape():
        lot_index = rng.randrange(LOTS)
        x = 100 * lot_index
        concave_ring = ring((x, 0), (x + 50, 0), (x + 50, 100), (x + 25, 50), (x, 100))
        polygon_with_hole = [
            rectangle(x, 0, x + 50, 100),
            rectangle(x + 10, 30, x + 40, 70),
        ]
        return maybe_corrupt(
            choose(
                lot_shape(lot_index),
                [[concave_ring[::-1]]],
                [polygon_with_hole],
                lot_shape(lot_index) + lot_shape(lot_index + 1),
            ),
            [],
        )

    def random_point():
        x = 100 * rng.randrange(LOTS) + choose(5, 25, 50, 60, 61)
        return maybe_corrupt(
            point(x, choose(0, 50, 110)),
            point(None, 50),
            point(NAN, NAN),
            point(-999999, -999999),
        )

    def random_district_shape():
        west = 100 * rng.randrange(LOTS) + choose(-10, 25)
        return maybe_corrupt(
            [[rectangle(west, -100, west + choose(300, 900), 200)]], []
        )

    def random_numeric_string(*valid_values):
        return maybe_corrupt(
            choose(*valid_values),
            "",
            "n/a",
            "1,925",
            "NaN",
            "Infinity",
            "12f",
            "0",
            " 1925 ",
            "1.9e+03",
            "1e999",
        )

    def random_taxpayer_json():
        name = choose(
            "Acme llc", "Vincent", "Ann Ödd", "", None, 'A "B",\n\\ C', " nan", "nan"
        )
        return maybe_corrupt(
            json.dumps({"agent": {"name": "X CORP"}, "name": name}),
            "{",
            "[]",
            "{'name': 'A LLC'}",
        )

    def random_pins_json():
        return maybe_corrupt(
            json.dumps([random_pin() for _ in range(choose(0, 1, 1, 2))]),
            "junk",
            '"001"',
            '["001"',
        )

    def generate_with_duplicates(count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    assessment_columns = [
        f"{stage}_{component}"
        for stage in ("board", "certified", "mailed")
        for component in ("land", "tot")
    ]
    return {
        "parcels": [
            {
                "pin14": pin,
                "pin10": maybe_corrupt(pin[:2]),
                "address": random_address(),
                "city": choose("TARNWICK", maybe_corrupt("TARNWICK", "Tarnwick")),
                "building_size": random_amount(900),
                "property_class": maybe_corrupt(
                    choose("2-01", "2-02", "1-00", "299"), "2-99", " 2-01", "5-10"
                ),
                "address_latest": random_taxpayer_json(),
                "deleted_at": datetime(2020, 1, 1) if rng.random() < 0.05 else None,
                "geom_2025": random_parcel_shape(),
            }
            for pin in PINS
        ],
        "assessed_values": generate_with_duplicates(
            300,
            lambda: {
                "pin": random_pin(),
                "year": maybe_corrupt(choose(2017, 2018, 2023, 2024)),
            }
            | {
                name: choose(
                    None,
                    (
                        random_amount(15, 30, 50)
                        if "land" in name
                        else random_amount(50, 100, 200)
                    ),
                )
                for name in assessment_columns
            },
        ),
        "building_characteristics": generate_with_duplicates(
            200,
            lambda: {
                "pin": random_pin(),
                "year": maybe_corrupt(choose(2019, 2023, 2024)),
                "char_yrblt": random_numeric_string("1900", "1925.0", "2030"),
                "char_bldg_sf": random_numeric_string("900", "+1200"),
                "char_land_sf": random_numeric_string("3000", ".5e4"),
                "char_ext_wall": maybe_corrupt(
                    choose("Brick", "BRICK", "Timber + Brick"), "UNKNOWN", ""
                ),
            },
        ),
        "permits": generate_with_duplicates(
            600,
            lambda: {
                "permit_": maybe_corrupt(f"B{rng.randrange(250)}"),
                "_permit_type": maybe_corrupt(
                    choose(
                        codes.DEMOLITION, codes.NEW_CONSTRUCTION, ALTERATION, ALTERATION
                    )
                ),
                "issue_date": random_date(),
                "address": choose(random_address(), None, "NOWHERE"),
                "pins_jsonb": choose(random_pins_json(), None, None, None),
                "_estimated_cost": random_amount(100.1, 200.2),
                "geom_3435": random_point(),
            },
        ),
        "parcel_shapes": generate_with_duplicates(
            50, lambda: {"pin14": random_pin(), "geom": random_parcel_shape()}
        ),
        "violations": generate_with_duplicates(
            200,
            lambda: {
                "address": random_address(),
                "violation_date": random_date(),
                "violation_status": maybe_corrupt(
                    choose("OPEN", "RESOLVED"), "Open", "OPEN "
                ),
            },
        ),
        "property_sales": generate_with_duplicates(
            300,
            lambda: {
                "pin14": random_pin(),
                "daterecorded": random_date(),
                "price_fullconsideration": random_amount(10_000, 10_001, 90_000),
                "line5_instrumenttype": maybe_corrupt(
                    "Warranty Deed", "", "quit claim deed", *codes.NON_MARKET_DEEDS
                ),
                "sale_filter_ptax_flag": maybe_corrupt(False, True),
            },
        ),
        "vacancy_registry": generate_with_duplicates(
            30, lambda: {"pin14": random_pin()}
        ),
        "tax_sales": generate_with_duplicates(
            40,
            lambda: {
                "pin14": random_pin(),
                "status": maybe_corrupt(choose("Forfeited", "Sold"), "FORFEITED"),
            },
        ),
        "zoning_districts": generate_with_duplicates(
            14,
            lambda: {
                "zone_class": choose("A", "B", "C", "D", None),
                "geom": random_district_shape(),
            },
        ),
        "zoning_lookup": generate_with_duplicates(
            10,
            lambda: {
                "zone_class": choose("A", "B", "C", "d", None),
                "far": random_amount(1, 2),
            },
        ),
        "community_areas": generate_with_duplicates(
            10,
            lambda: {
                "community": choose("North", "Öst", "OTHER", None),
                "geom": random_district_shape(),
            },
        ),
    }
