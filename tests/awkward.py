"""Generate a small dataset with many ties, boundary values and malformed records.

All data is synthetic, including the corrupted files and misspelled names.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from cuadre.schema import REGIONS, SALES_COLUMNS
from cuadre.sources import inputs
from tests.support import write_parquet

_EDGE_CASE_DATES = [
    *(
        "",
        " ",
        "2025",
        "pendiente",
        "2025-02-30",
        "2025-13-01",
        "0000-00-00",
        "2025-01-15\n",
    ),
    *(
        "2025-1-6",
        "6/1/2025",
        "06/01/2025",
        "2025/01/06",
        " 2025-01-06",
        "2025-01-06\xa0",
    ),
    *(
        "2025-01-06 ",
        "2025-01-31T23:45:00-06:00",
        "2024-02-29",
        "1970-01-01",
        "2099-12-31",
    ),
    *("2025-01/06", "31/02/2025", "2025-01-066"),
]
_EDGE_CASE_REGIONS = [
    *("", " ", "sur", "SUR ", "Sur\xa0"),
    *('Sur, "costa"', "Área 5", "Area  5", "other", "NA"),
]
_PRODUCTS = [
    *(
        "Silla",
        "Silla",
        "Silla",
        "silla",
        "Sila",
        "Sillas",
        "Mesa",
        "Mesa ",
        "Cafe",
        "",
        " ",
    ),
    *(
        "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "a\\b",
        '24"',
    ),
    *(
        "dos\nlíneas",
        "#1, 'x'",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        "larga " * 700,
    ),
]
_QUANTITIES = [1, 1, 2, 2, 3, 4, 0, -1, -2, 31, 32, 33, 500]
_PRICES = [
    *(
        "10",
        "10",
        "10",
        "10.01",
        "10.0101",
        "9.99",
        "30",
        "30.0001",
        "3.3333",
        "3.3334",
    ),
    *("0", "-10", "0.125", "1.015", "1.6383", "1.6384", "1.6483", "12345678901.2345"),
]
_EDGE_CASE_FIELDS = [
    "NA",
    "na",
    " NA",
    "",
    "null",
    "2.0",
    "2.5",
    "1e1",
    " 3 ",
    "12,50",
    "$3",
    "9" * 20,
]
# Boundary times around the morning run, midnight and the DST transition on 2 November 2025.
_TIMES = [
    timedelta(seconds=n) for n in (0, 5400, 8 * 3600 - 1, 8 * 3600, 8 * 3600 + 1, 86399)
]


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {
        inputs.RAW_SALES: [
            *_sales(rng, 3000, date(2023, 10, 1), days=820),
            *_sales(rng, 600, date(2025, 3, 1), days=2),
        ],
        inputs.CSV_RECORDS: [
            (3 * n, *fields)
            for n, fields in enumerate(_generate_text_records(rng, 800))
        ],
        inputs.DELIVERED_FILES: _files(rng),
        inputs.SNAPSHOTS: _generate_snapshots(rng),
        inputs.FEED: _generate_feed(rng),
        inputs.PRODUCT_LIMITS: _generate_limits(rng),
    }
    for source, records in tables.items():
        rng.shuffle(records)
        for part in range(3):
            path = folder / f"{source.name}.parquet" / f"{part}.parquet"
            write_parquet(path, records[part::3], source.schema)
    return str(folder)


def _sales(
    rng: random.Random, count: int, start_date: date, days: int, nulls: float = 0.02
) -> list:
    valid_dates = [str(start_date + timedelta(n)) for n in range(days)]

    def generate_sale() -> tuple:
        values = (
            rng.choice(_EDGE_CASE_DATES if rng.random() < 0.15 else valid_dates),
            rng.choice(_EDGE_CASE_REGIONS if rng.random() < 0.2 else REGIONS),
            rng.choice(_PRODUCTS),
            rng.choice(_QUANTITIES),
            Decimal(rng.choice(_PRICES)),
        )
        return tuple(None if rng.random() < nulls else value for value in values)

    sales = [generate_sale() for _ in range(count)]
    return sales + rng.choices(sales, k=count // 3) + [sales[0]] * (count // 2)


def _generate_text_records(rng: random.Random, count: int) -> list:
    def to_raw_field(value) -> str | None:
        if rng.random() < 0.04:
            return rng.choice(_EDGE_CASE_FIELDS)
        return None if value is None else str(value)

    return [
        tuple(map(to_raw_field, sale))
        for sale in _sales(rng, count, date(2024, 12, 30), 5)
    ]


def _files(rng: random.Random) -> list:
    def generate_csv(header: list[str], **dialect) -> str:
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, header, restval="x", extrasaction="ignore", **dialect
        )
        writer.writeheader()
        for record in _generate_text_records(rng, 30):
            writer.writerow(dict(zip(SALES_COLUMNS, record, strict=True)))
        return buffer.getvalue()

    columns = list(SALES_COLUMNS)
    csv_texts = [
        generate_csv(columns, lineterminator="\n"),
        "\N{BYTE ORDER MARK}" + generate_csv(columns[::-1], quoting=csv.QUOTE_ALL),
        "\n\n" + generate_csv(["folio", *columns, "nota"]).rstrip(),
        generate_csv(columns) + "\n" + generate_csv(columns),
        generate_csv(columns) + '2025-01-01,Sur\n""\n \n',
        generate_csv(columns) + "2025-01-01,Sur,Silla,1,10,\n",
        generate_csv(
            columns, delimiter=";", quoting=csv.QUOTE_NONE, escapechar="\\"
        ).replace('"', ""),
        generate_csv(["Fecha", *columns[1:4]]),
        ",".join([*columns, "region"]) + "\n2025-01-01,Sur,Silla,1,10,Norte",
        *(",".join(columns), "", "\r\n", "\N{BYTE ORDER MARK}"),
    ]
    contents = [text.encode() for text in [*csv_texts, csv_texts[0], csv_texts[1]]]
    contents.append(
        csv_texts[0].encode() + "2025-01-01,Área 5,Silla,1,10".encode("latin-1")
    )
    received_at = datetime(2025, 1, 1)
    return [
        (n, f"sucursal {n % 5}.csv", received_at, content)
        for n, content in enumerate(contents)
    ]


def _generate_snapshots(rng: random.Random) -> list:
    base_sales = _sales(rng, 300, date(2025, 9, 20), 75, nulls=0)
    snapshots = {
        date(2025, 10, 30): [(None, "Sur", "Silla", 1, None)] * 2,
        date(2025, 10, 31): base_sales,
        date(2025, 11, 1): [
            sale for sale in base_sales if sale[1] != "Sur" and sale[0] >= "2025-10"
        ],
        date(2025, 11, 4): base_sales + _sales(rng, 4, date(2025, 11, 1), 3, nulls=0.2),
        date(2025, 12, 1): base_sales,
    }
    return [
        (snapshot_date, *sale)
        for snapshot_date, sales in snapshots.items()
        for sale in sales
    ]


def _generate_feed(rng: random.Random) -> list:
    upload_days = [
        datetime(2025, 10, 29) + timedelta(n) for n in (0, 1, 2, 3, 4, 5, 7, 8, 12)
    ]
    sales = _sales(rng, 250, date(2025, 10, 29), 6)
    uploads = [
        (rng.randrange(-5, 150), rng.choice(upload_days) + rng.choice(_TIMES), *sale)
        for sale in sales
    ]
    return [*uploads, (999, datetime(2025, 11, 11, 8, 0, 1), *[None] * 5)]


def _generate_limits(rng: random.Random) -> list:
    def generate_limit(product: str, effective_date: date) -> tuple:
        quantity_bounds = (rng.choice([0, 1, 3]), rng.choice([2, 32]))
        bounds = (*quantity_bounds, Decimal("3.3334"), Decimal(rng.choice([10, 30])))
        return tuple(
            None if rng.random() < 0.1 else value
            for value in (product, effective_date, *bounds)
        )

    start_date = date(2023, 11, 1)
    long_history = [
        generate_limit("Silla", start_date + timedelta(rng.randrange(150) * 5))
        for _ in range(200)
    ]
    other_limits = [
        generate_limit(name, start_date + timedelta(rng.randrange(3) * 300))
        for name in _PRODUCTS[5:] * 3
    ]
    return long_history + other_limits
