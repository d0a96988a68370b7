"""Synthetic exports deliberately corrupted with the data quality issues real exports can have.

Keys are skewed: one sale ID, one product and one customer each account for about a third of
the sale rows.
"""

import random
from datetime import timedelta
from math import inf, nan

from tests.support.shop import (
    parse_timestamp,
    customer,
    add_load_metadata,
    product,
    quote,
    sale,
)

_BRANDS = ["Zeta", "zeta", "LG", "Vale Sul", "C++", "D'Or", "Água & Cia.", "", "  "]
_PRODUCT_NAMES = [
    "Bola",
    "bola",
    "Bolo",
    "Algodão",
    "Capa 😀",
    "Tênis\tleve",
    "Pote\u00a0azul",
    "",
]
_CATEGORIES = [
    "Lazer",
    "Lazer",
    "lazer",
    "Lazer ",
    "Ótica",
    "Casa",
    "",
    "Não cadastrado",
]
_TITLES = ["", "", "Sra. ", " Dr.", "\tSr. ", "SR. ", "Dr. Sra. ", "Sramos "]
_NAMES = [
    "MARIA DA SILVA",
    "joão dos santos e souza",
    "Da Da  Luz De",
    "Jose\u0301 D'ávila ",
    "",
]
_STATES = ["SN", "SN", "SN", "sn", " VA ", "VA", "PB", "CG", "PM", "XX", ""]
_COMPETITORS = ["Feira", "Feira ", "FEIRA", "Balaio", "Quitanda", "Ágora"]
_COLLECTED_AT_TEMPLATES = [
    "2026-01-0{} 14:30:00",
    "2026-01-0{}T14:30:00.25",
    "2026-01-0{}T23:30:00-03:00",
    "2026-01-0{} 00:10:00Z",
    " 2026-01-0{} ",
    "0{}/01/2026",
    "2026-02-3{}",
    "ontem",
]
_EDGE_CASE_PRICES = [
    nan,
    inf,
    0.0,
    -5.0,
    0.004,
    0.005,
    1.005,
    2.675,
    99999999.995,
    1e300,
]


class _RandomRowGenerator(random.Random):
    def key(self, prefix, cardinality, hot=False):
        return f"{prefix}{0 if hot and self.random() < 1 / 3 else self.randrange(cardinality)}"

    def price(self, typical_prices):
        return self.choice(
            _EDGE_CASE_PRICES if self.random() < 0.08 else typical_prices
        )

    def time(self, start, days):
        return str(
            parse_timestamp(start)
            + timedelta(hours=self.randrange(0, 24 * days, 7), minutes=59)
        )

    def spoil(self, rows):
        """Inject random nulls and duplicate rows, then randomize the row order."""
        rows_with_nulls = [
            tuple(None if self.random() < 0.03 else value for value in row)
            for row in rows
        ]
        rows_with_duplicates = rows_with_nulls + self.sample(
            rows_with_nulls, len(rows) // 10
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def sale(self, ids, days):
        return sale(
            self.key("v", ids, hot=True),
            self.time("2025-12-13", days),
            self.key("c", 45, hot=True),
            self.key("p", 60, hot=True),
            self.choice(
                10 * ["ecommerce", "loja_fisica"] + ["app", "Ecommerce", "ecommerce "]
            ),
            self.choice([1, 1, 1, 2, 2, 3, 4, 7, 17, 22, 0, -1]),
            self.price([9.9, 33.335, 100.0, 480.5, 1000.0]),
        )

    def product(self, ids):
        name_template = self.choice(["{}", "{} {}", " {} {} ", "{}{}", "{} ({})"])
        return product(
            self.key("p", ids),
            name_template.format(self.choice(_PRODUCT_NAMES), self.choice(_BRANDS)),
            self.choice(_CATEGORIES),
            self.choice(_BRANDS),
            self.price([100.0, 100.0, 100.0, 104.5, 500.0, 500.01, 1000.0, 1000.005]),
            self.choice(["2025-01-01", "2025-01-01", self.time("2025-12-13", 30)]),
        )

    def customer(self):
        name = self.choice(_TITLES) + self.choice(_NAMES)
        signup_date = self.choice(["2024-02-29", "2025-01-01", "2026-03-01"])
        return customer(
            self.key("c", 55), name, self.choice(_STATES), "Brasil", signup_date
        )

    def quote(self):
        return quote(
            self.key("p", 65, hot=True),
            self.choice(_COMPETITORS),
            self.price([59.99, 60.0, 95.0, 100.0, 100.0, 100.01, 110.0, 495.0, 1200.0]),
            self.choice(_COLLECTED_AT_TEMPLATES).format(self.randrange(1, 5)),
        )


def _make_boundary_rows():
    """Return valid rows with boundary values for IDs, timestamps and prices."""
    boundary_values = [
        ("", "0001-01-01 00:00:00", 0.01),
        ("'\"\\\0", "1582-10-10 12:00:00", 99999999.99),
        ("😀", "9999-12-31 23:59:59.999999", 5.0),
        ("\uffff", "1969-12-31 23:59:59.5", 5.0),
    ]
    return {
        "vendas": [
            sale(key, time, key, key, units=10**5, price=price)
            for key, time, price in boundary_values
        ],
        "produtos": [
            product(key, 600 * "Zeta ", key, key, price, time)
            for key, time, price in boundary_values
        ],
        "clientes": [
            customer(key, key, joined=time) for key, time, _ in boundary_values
        ],
        "preco_competidores": [
            quote(key, key, 0.01, time) for key, time, _ in boundary_values
        ],
    }


def generate_edge_case_exports(seed=1):
    """Generate dirty and boundary-value rows, keyed by export name."""
    generator = _RandomRowGenerator(seed)
    sale_load_rows, product_load_rows = [], []
    for load_index in range(5):
        for file_suffix in "ab":
            rows = generator.spoil(
                [generator.sale(ids=700, days=31 + load_index) for _ in range(20)]
            )
            sale_load_rows += add_load_metadata(
                load_index, *rows, file=f"{load_index}{file_suffix}"
            )
        product_load_rows += add_load_metadata(
            load_index, *generator.spoil([generator.product(ids=60) for _ in range(15)])
        )
    rows_by_export = {
        "vendas": generator.spoil(
            [generator.sale(ids=500, days=30) for _ in range(900)]
        ),
        "produtos": generator.spoil([generator.product(ids=55) for _ in range(110)]),
        "clientes": generator.spoil([generator.customer() for _ in range(130)]),
        "preco_competidores": generator.spoil([generator.quote() for _ in range(260)]),
        "vendas_lotes": sale_load_rows
        + add_load_metadata(5, sale("v1"))
        + add_load_metadata(6, sale("v2", units=0)),
        "produtos_lotes": product_load_rows,
    }
    return {
        export: rows + _make_boundary_rows().get(export, [])
        for export, rows in rows_by_export.items()
    }


def make_invalid_exports():
    """Return exports where every row violates a fail rule, leaving all downstream tables empty."""
    return {
        "vendas": [sale("v1", units=0)],
        "produtos": [product("p1", price=nan)],
        "clientes": [customer("c1", state="XX")],
        "preco_competidores": [quote(None)],
        "vendas_lotes": add_load_metadata(0, sale(None)),
    }
