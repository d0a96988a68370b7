"""Test data factories with valid defaults, so tests specify only the relevant fields."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq

from balcao.sources.exports import SCHEMAS, export_path
from tests.support.frames import create_arrow_table

parse_timestamp = datetime.fromisoformat

STATES = [
    {"id": index, "sigla": code, "nome": name, "regiao": {"id": index, "nome": region}}
    for index, (code, name, region) in enumerate(
        [
            ("SN", "Serra do Norte", "Sudeste"),
            ("VA", "Vale Alto", "Norte"),
            ("PB", "Praia Branca", "Nordeste"),
            ("CG", "Chapadão", "Centro-Oeste"),
            ("PM", "Pampa", "Sul"),
        ]
    )
]


def sale(
    key,
    time="2025-12-20 10:30:00",
    customer="c1",
    product="p1",
    channel="ecommerce",
    units=1,
    price=10.0,
):
    return (
        key,
        time and parse_timestamp(time),
        customer,
        product,
        channel,
        units,
        price,
    )


def product(
    key, name="Bola", category="Lazer", brand="Zeta", price=100.0, created="2025-01-01"
):
    return (key, name, category, brand, price, created and parse_timestamp(created))


def customer(key, name="Ana Lima", state="SN", country="Brasil", joined="2025-01-01"):
    return (key, name, state, country, joined and parse_timestamp(joined))


def quote(product, competitor="Feira", price=100.0, collected_at="2026-01-05 14:30:00"):
    return (product, competitor, price, collected_at)


def get_load_time(load_index):
    return parse_timestamp("2026-01-12 03:00") + timedelta(hours=6 * load_index)


def add_load_metadata(load_index, *rows, file=None):
    """Append the load's source file name and ingestion timestamp to each sale or product row."""
    return [
        (*row, file or f"load-{load_index}.parquet", get_load_time(load_index))
        for row in rows
    ]


def write_export_file(path, export, rows):
    pq.write_table(create_arrow_table(SCHEMAS[export], rows), path)


def write_exports(folder, **rows):
    """Write all exports to `folder` and return its path.

    Omitted exports get valid default rows, except incremental loads, which are left empty.
    """
    defaults = {
        "vendas": [sale("v1")],
        "produtos": [product("p1")],
        "clientes": [customer("c1")],
        "preco_competidores": [quote("p1")],
        "estados": STATES,
    }
    for export in SCHEMAS:
        write_export_file(
            export_path(str(folder), export), export, (defaults | rows).get(export, [])
        )
    return str(folder)


def make_valid_period_sales():
    """Return two valid sales that pass every check when the other exports use their defaults."""
    return [sale("first", "2025-12-13 00:00:00"), sale("last", "2026-01-11 23:59:59")]
