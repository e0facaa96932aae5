"""Random test tables with a high density of edge cases. All data is synthetic, including the corrupt text.

Values are sampled from small pools, so that nulls, ties, duplicate keys, padded codes and boundary values
occur together far more often than in real data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan

PRODUCTS = [
    *(f"P{number}" for number in range(14)),
    "PA",
    "PB",
    "PC",
    "p1",
    "",
    "Ñ1",
    "a:b",
    "\U0001f4e6",
    "L" * 256,
]
VARIANTS = [f"V{number}" for number in range(9)]
SHEETS = [*(f"M{number}" for number in range(9)), "m1", "b:c"]
UNKNOWN_MATERIALS = ["M", "M10", "m2", "XM3", "4M", "Ñ", "nothing like it"]
PROCESSES = [
    *(f"R{number}" for number in range(8)),
    "RA",
    "RB",
    "RC",
    "RD",
    "\tR1",
    "R2\xa0",
]
ORDERS = [0, 13214, 13215, 13344, 13388, *range(14000, 14025)]
SMALL_ORDERS = range(15000, 15030)
CATEGORIES = [
    *["OTRO", "CALADO", "IMPRESION", "PEGADO", "TROQUELADO"] * 3,
    "otro",
    "OTRO ",
    "",
    "ALL",
]
STATES = [
    "PENDIENTE",
    "EN PROCESO",
    "EN PROCESO",
    "PAUSADO",
    "LISTO",
    "LISTO",
    "LISTO",
    "listo",
    "LISTO ",
]
STEP_DESCRIPTIONS = [
    "calado manual",
    " Impresión\xa0",
    "PEGAR E IMPRIMIR",
    "TROQUELAR Y EMBALAR",
    "pegado",
    "EMBALADO",
    "troquel",
    "MÚLTIPLE",
    "\t ",
]
SHEET_DESCRIPTIONS = [
    "PLACA A",
    "placa a",
    " PLACA A ",
    "Placa B",
    "PLACA\nC",
    "PLACA D",
    "adhesivo de placa",
    "TINTA",
]
CUSTOMER_NAMES = [
    "Viñas Sur S.A.",
    "VINAS SUR SA",
    "vinas  sur s a",
    "Otra Ltda.",
    "otra ltda",
    "Sola",
    " ",
    "...",
]
QUANTITIES = [
    1.0,
    2.0,
    5.0,
    5.0,
    8.0,
    10.0,
    40.0,
    0.5,
    2.5,
    0.0,
    -3.0,
    nan,
    inf,
    2147483647.5,
    2147483648.0,
]
BILLED_QUANTITIES = [1.0, 2.0, 5.0, 5.0, 0.5, 0.0, -1.0, -4.0, nan, -inf]
PRICES = [
    10.0,
    10.0,
    12.0,
    9.0,
    1.005,
    2.675,
    50.0,
    0.0,
    -1.115,
    99999999.994,
    99999999.995,
    nan,
]
MATERIAL_QUANTITIES = [
    1.0,
    1.0,
    2.0,
    0.5,
    0.3333,
    0.333,
    1.0005,
    0.0,
    -0.0005,
    9999999.9994,
    9999999.9995,
    nan,
]
STORED_DATES = [
    "2025-02-27",
    "2025-02-27 23:59:59",
    "2025-02-28",
    "2024-02-29",
    "2024-09-08",
    "2025-06-01",
    "2025-08-30",
    "2025-08-31",
    "1970-01-01",
    "2025-02-30",
    "2024-1-5",
    " 2024-01-05",
    "0000-01-01",
    "por confirmar",
    "",
]
TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 9, 8, 0, 30),
    datetime(2025, 1, 31, 12),
    datetime(2025, 2, 27),
    datetime(2025, 6, 2),
    datetime(2025, 8, 29),
]
UPCOMING_TIMESTAMPS = [
    datetime(2025, 8, 31, 22),
    datetime(2025, 9, 1),
    datetime(2025, 9, 2, 23),
    datetime(2025, 9, 7, 0, 30),
]
GAPS = [
    timedelta(),
    timedelta(),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=3),
    timedelta(days=3, microseconds=1),
    timedelta(days=30),
    timedelta(days=30, microseconds=1),
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all tables, enforcing only their not-null and uniqueness constraints."""
    rng = random.Random(seed)

    def sample_or_null(pool):
        return None if rng.random() < 0.07 else rng.choice(pool)

    def maybe_pad(code):
        return code + "  " if code is not None and rng.random() < 0.2 else code

    def sample_code(pool):
        return maybe_pad(sample_or_null(pool))

    def sample_timestamp():
        return sample_or_null([rng.choice(TIMESTAMPS) + rng.choice(GAPS)])

    def make_rows(keys, **generators):
        """Build one row per key. The column passed as None gets the key, and the others call their generator."""
        return [
            {
                name: key if generate is None else generate()
                for name, generate in generators.items()
            }
            for key in keys
        ]

    def value_gen(pool):
        return lambda: sample_or_null(pool)

    def code_gen(pool):
        return lambda: sample_code(pool)

    def make_catalog_entries(kind, codes, descriptions, corrections=(None,)):
        return make_rows(
            map(maybe_pad, codes),
            code=None,
            kind=lambda: kind,
            description=value_gen(descriptions),
            run_time=value_gen([1.5, 4.0, 9.0, 0.0, -2.0, nan, 3e9]),
            corrected_code=code_gen(corrections),
        )

    billing_docs = make_rows(
        rng.choices(range(45), k=70),
        doc_no=None,
        doc_type=value_gen("FFFFNNSf"),
        order_no=value_gen(ORDERS),
        doc_ts=sample_timestamp,
    )
    reports = make_rows(
        range(260),
        history_id=None,
        work_item_id=value_gen([*range(0, 160, 2), *[8] * 40]),
        event_ts=sample_timestamp,
        recorded_ts=sample_timestamp,
        state=value_gen(STATES),
        produced_qty=value_gen([0, 1, 5, -2, 2147483647]),
        user_name=value_gen(["ana", "luis", ""]),
    )
    return {
        "sales_orders": [
            *make_rows(
                ORDERS[:-2],
                order_no=None,
                status=value_gen([*"AAAAAAAAACa", "A "]),
                order_ts=sample_timestamp,
                due_ts=sample_timestamp,
                order_note=value_gen(["", " nota\t", "x" * 5000]),
                customer_code=code_gen([f"C{number}" for number in range(11)]),
            ),
            *make_rows(
                SMALL_ORDERS,
                order_no=None,
                status=value_gen("AC"),
                order_ts=sample_timestamp,
                customer_code=code_gen(["C1"]),
            ),
        ],
        "order_lines": [
            *make_rows(
                range(330),
                line_seq=None,
                order_no=value_gen(ORDERS),
                product_code=code_gen([*PRODUCTS, *["P1"] * 8, "P2", "P2", "gone"]),
                qty=value_gen(QUANTITIES),
                unit_price=value_gen(PRICES),
                product_detail=value_gen(["", " caja "]),
            ),
            *make_rows(
                range(400, 450),
                line_seq=None,
                order_no=value_gen(SMALL_ORDERS),
                product_code=value_gen("AB"),
                qty=value_gen([1, 2]),
            ),
        ],
        "customers": make_rows(
            [maybe_pad(f"C{number}") for number in range(10)],
            customer_code=None,
            customer_name=value_gen(CUSTOMER_NAMES),
        ),
        "catalog_entries": [
            *make_catalog_entries("PROCESS", PROCESSES[1:], STEP_DESCRIPTIONS),
            *make_catalog_entries("ITEM", PRODUCTS[1:], ["CAJA 10x20", "BANDEJA"]),
            *make_catalog_entries(
                "ITEM",
                SHEETS,
                SHEET_DESCRIPTIONS,
                [*SHEETS, "NEW", "W" * 256, *[None] * 10],
            ),
        ],
        "routings": make_rows(
            range(75),
            product_code=code_gen([*PRODUCTS[:-3], "M1"]),
            process_code=code_gen(PROCESSES),
        ),
        "billing_docs": list(
            {tuple(doc.values()): doc for doc in billing_docs}.values()
        ),
        "billing_lines": make_rows(
            range(300),
            doc_no=value_gen(range(48)),
            product_code=code_gen([*PRODUCTS, *["P1"] * 8]),
            billed_qty=value_gen(BILLED_QUANTITIES),
        ),
        "bom": [
            *make_rows(
                rng.sample(range(1000), 190),
                src_seq=None,
                product_code=code_gen([*PRODUCTS[2:], "P3", "P3", "P3"]),
                material_code=code_gen(
                    [*SHEETS[:4] * 12, *SHEETS * 4, *UNKNOWN_MATERIALS, *PRODUCTS]
                ),
                material_qty=value_gen(MATERIAL_QUANTITIES),
            ),
            *make_rows(
                range(1000, 1090),
                src_seq=None,
                product_code=code_gen(VARIANTS),
                material_code=code_gen(SHEETS[:5]),
            ),
        ],
        "recipes": make_rows(
            range(110),
            product_code=lambda: maybe_pad(rng.choice(PRODUCTS)),
            material_code=lambda: maybe_pad(
                rng.choice([*SHEETS[:4] * 3, *SHEETS, "M10"])
            ),
            item_desc=value_gen([*SHEET_DESCRIPTIONS, ""]),
            material_qty=value_gen(
                [Decimal("1.000"), Decimal("0.333"), Decimal("1.001"), Decimal("0.000")]
            ),
        ),
        "work_items": make_rows(
            rng.sample(range(150), 130),
            id=None,
            order_no=lambda: rng.choice(ORDERS),
            order_date=value_gen(STORED_DATES),
            due_date=value_gen(STORED_DATES),
            product_code=code_gen([*PRODUCTS, *["P1"] * 20]),
            ordered_qty=value_gen([0, 2, 5, 8]),
            billed_qty=value_gen([0]),
            pending_qty=value_gen([2, 5, 8]),
            process_code=code_gen(["R1"]),
            category=value_gen(CATEGORIES),
            run_time=value_gen([0, 4, -1]),
        ),
        "work_status": make_rows(
            rng.sample(range(155), 135),
            id=None,
            state=value_gen(STATES),
            produced_qty=value_gen([0, 1, 5, -1, None]),
            to_produce_qty=value_gen([0, 5, 8, 2147483647]),
            sheet=code_gen(SHEETS[:5]),
            sheets_used=value_gen([0, 3, 7]),
            total_time=value_gen([Decimal("0.00"), Decimal("12.50"), Decimal("90.25")]),
            notes=value_gen(["", "rehacer"]),
            user_name=value_gen(["ana", "luis"]),
        ),
        "work_history": [*reports, *rng.choices(reports, k=50)],
        "routing_sequence": make_rows(
            range(700),
            product_code=code_gen(PRODUCTS),
            process_code=code_gen(PROCESSES),
            step_no=value_gen([10, 20, 30, -1]),
        ),
        "work_shifts": make_rows(
            range(60),
            shift_id=None,
            category=value_gen(CATEGORIES),
            start_ts=value_gen(UPCOMING_TIMESTAMPS),
            work_minutes=value_gen([1, 1, 2, 0, -5, 2147483647]),
        ),
        "stock_lots": make_rows(
            range(60),
            lot_id=None,
            item_code=code_gen([*SHEETS * 2, *PRODUCTS, "NEW"]),
            on_hand_qty=value_gen(QUANTITIES[:-2]),
        ),
        "purchase_lines": make_rows(
            range(120),
            purchase_seq=None,
            item_code=code_gen([*SHEETS * 4, *PRODUCTS, "NEW"]),
            status=value_gen([*"AAAACa", "A "]),
            due_ts=value_gen(UPCOMING_TIMESTAMPS),
            qty=value_gen(QUANTITIES[:-2]),
            received_qty=value_gen(BILLED_QUANTITIES),
        ),
    }
