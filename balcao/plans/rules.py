"""Row-level data quality rules for the four sources.

FAIL rules detect invalid rows in the raw data. A violating row is quarantined, or fails the table
build in strict mode. WARN rules detect suspect rows in the silver layer. These rows are only
flagged and counted, and still contribute to revenue.
"""

from balcao.operators.expectations import ViolationAction, Rule
from balcao.vocabulary import CHANNELS

# Accept doubles that round to between 0.01 and 99,999,999.99, which excludes NaN and infinity.
# Filtering on the raw value allows predicate pushdown to the Parquet scan.
_VALID_PRICE_SQL = "{0} >= 0.005D AND {0} < 99999999.995D"

SALE_RULES = (
    Rule("id_venda_preenchido", "id_venda IS NOT NULL"),
    Rule("data_venda_preenchida", "data_venda IS NOT NULL"),
    Rule("id_cliente_preenchido", "id_cliente IS NOT NULL"),
    Rule("id_produto_preenchido", "id_produto IS NOT NULL"),
    Rule("quantidade_preenchida", "quantidade IS NOT NULL"),
    Rule("preco_unitario_preenchido", "preco_unitario IS NOT NULL"),
    Rule("quantidade_positiva", "quantidade > 0"),
    Rule("preco_unitario_positivo", _VALID_PRICE_SQL.format("preco_unitario")),
    Rule("canal_venda_valido", f"canal_venda IN {tuple(CHANNELS)}"),
)
SALE_WARNINGS = (
    Rule("produto_cadastrado", "produto_cadastrado", ViolationAction.WARN),
    Rule(
        "venda_depois_do_cadastro", "NOT venda_antes_do_cadastro", ViolationAction.WARN
    ),
)
# Revenue is null on overflow. The sale is kept and reported separately from the rule metrics.
REVENUE_OVERFLOW_RULE = Rule(
    "receita_preenchida", "receita IS NOT NULL", ViolationAction.WARN
)

PRODUCT_RULES = (
    Rule("id_produto_preenchido", "id_produto IS NOT NULL"),
    Rule("preco_atual_positivo", _VALID_PRICE_SQL.format("preco_atual")),
)
PRODUCT_WARNINGS = (
    Rule(
        "marca_consistente_com_nome",
        "NOT marca_divergente_do_nome",
        ViolationAction.WARN,
    ),
)

CUSTOMER_RULES = (
    Rule("id_cliente_preenchido", "id_cliente IS NOT NULL"),
    Rule("regiao_preenchida", "regiao IS NOT NULL"),
)

QUOTE_RULES = (
    Rule("id_produto_preenchido", "id_produto IS NOT NULL"),
    Rule("preco_concorrente_positivo", _VALID_PRICE_SQL.format("preco_concorrente")),
)
QUOTE_WARNINGS = (Rule("preco_plausivel", "NOT preco_suspeito", ViolationAction.WARN),)
