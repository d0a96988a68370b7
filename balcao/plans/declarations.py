"""Declarations of the ten silver and gold tables: schemas, comments, dependencies and layouts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from balcao.operators.expectations import Rule
from balcao.operators.schemas import build_schema
from balcao.plans import rules
from balcao.plans.gold import TIME_CHANNEL_KEY
from balcao.plans.silver import QUOTE_KEY
from balcao.plans.tables import Tables
from balcao.sources.layouts import DIRECT_BUCKETS, DEFAULT_LAYOUT, Layout

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
COUNT = LongType()
DATE, TIME = DateType(), TimestampNTZType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(18, 2)


@dataclass(frozen=True, kw_only=True, eq=False)
class Declaration:
    """The definition of a table built by the daily refresh.

    Attributes:
        name: The qualified table name in the warehouse.
        comment: Describes the table's grain and any usage caveats.
        key: The primary key columns.
        schema: The columns in order, each with a comment.
        plan: Builds the table's DataFrame.
        needs: The stored upstream tables it depends on.
        reuses: Upstream tables used to avoid recomputation, only if built in the same refresh.
        layout: The physical file layout.
    """

    name: str
    comment: str
    key: Sequence[str]
    schema: StructType
    plan: Callable[[Tables], DataFrame]
    needs: Sequence[str] = ()
    reuses: Sequence[str] = ()
    layout: Layout = DEFAULT_LAYOUT

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]

    def derived_by(self, plan: Callable[[Tables], DataFrame]) -> "Declaration":
        """Return a copy that gets already cleaned rows from `plan`, skipping source validation."""
        base_fields = {
            attr.name: getattr(self, attr.name) for attr in fields(Declaration)
        }
        return Declaration(**base_fields | {"plan": plan})


@dataclass(frozen=True, kw_only=True, eq=False)
class SilverDeclaration(Declaration):
    """The definition of a table cleaned from the source export with the same short name.

    Attributes:
        rules: Validation rules that a raw row must pass to be included.
        warnings: Rules whose violations are counted on the output rows.
        watched: Additional rules on the output rows, keyed by the table that records violations.
        tested: Returns the raw rows with any additional columns that `rules` require.
    """

    rules: Sequence[Rule]
    warnings: Sequence[Rule] = ()
    watched: Mapping[str, Rule] = field(default_factory=dict)
    tested: Callable[[Tables], DataFrame]


_WEEKDAY = {
    "dia_semana": (TEXT, "Weekday name in Portuguese, from Domingo to Sábado."),
    "dia_semana_num": (
        INT,
        "Weekday number for sorting: 1 is Sunday and 7 is Saturday.",
    ),
}
_SALE_ID = (TEXT, "Identifier of the sale; unique.")
_SALE_TIME = (TIME, "Time of the sale, in UTC.")
_DATE = (DATE, "UTC date of the sale.")
_HOUR = (INT, "UTC hour of the sale, 0 to 23.")
_CHANNEL = (TEXT, "Sales channel: ecommerce or loja_fisica.")
_PRODUCT_ID = (
    TEXT,
    "Identifier of the product. Count products by it, since names repeat.",
)
_CUSTOMER_ID = (TEXT, "Identifier of the customer.")
_CUSTOMER_NAME = (TEXT, "Personal name without honorific, in title case.")
_STATE = (TEXT, "Two-letter code of the customer's state.")
_STATE_NAME = (TEXT, "Full name of the customer's state.")
_REGION = (TEXT, "Region of the customer's state.")
_SALES = (COUNT, "Number of sales.")
_UNITS = (COUNT, "Units sold.")
_REVENUE = (AMOUNT, "Gross revenue: units times price charged. No cost is deducted.")
_TICKET = (
    AMOUNT,
    "Revenue per sale. Never sum or average it; divide the sums instead.",
)
_SALE_VALUES = {
    "quantidade": (COUNT, "Units in the sale."),
    "preco_unitario": (PRICE, "Price charged per unit."),
    "receita": _REVENUE,
    "produto_cadastrado": (
        FLAG,
        "False if the catalogue lacks the product. It still counts.",
    ),
    "venda_antes_do_cadastro": (
        FLAG,
        "True if the sale precedes the product's creation.",
    ),
}
_PRODUCT = {
    "nome_produto": (TEXT, "Product name, without outer spaces."),
    "categoria": (TEXT, "Category as the catalogue spells it."),
    "marca": (TEXT, "Brand as the catalogue spells it."),
}
_LABELLED_PRODUCT = {
    "nome_produto": (
        TEXT,
        "Product name, or 'Produto não cadastrado' if there is none.",
    ),
    "categoria": (TEXT, "Category, or 'Não cadastrado' if there is none."),
    "marca": (TEXT, "Brand, or 'Não cadastrado' if there is none."),
    "faixa_preco": (TEXT, "Price tier: PREMIUM, MEDIO, BASICO or 'Não cadastrado'."),
}

PRODUCTS = SilverDeclaration(
    name="silver.produtos",
    comment="The catalogue: one row per product.",
    key=["id_produto"],
    plan=lambda tables: tables.products,
    tested=lambda tables: tables.raw("produtos"),
    rules=rules.PRODUCT_RULES,
    warnings=rules.PRODUCT_WARNINGS,
    schema=build_schema(
        id_produto=_PRODUCT_ID,
        **_PRODUCT,
        preco_atual=(PRICE, "Our list price."),
        faixa_preco=(TEXT, "Price tier: PREMIUM, MEDIO or BASICO."),
        data_criacao=(TIME, "When the product was created, in UTC."),
        marca_divergente_do_nome=(
            FLAG,
            "True if the name cites another brand of the catalogue.",
        ),
    ),
)

CUSTOMERS = SilverDeclaration(
    name="silver.clientes",
    comment="The customer register: one row per customer with a known state.",
    key=["id_cliente"],
    plan=lambda tables: tables.customers,
    tested=lambda tables: tables.located_customers,
    rules=rules.CUSTOMER_RULES,
    schema=build_schema(
        id_cliente=_CUSTOMER_ID,
        nome_cliente=_CUSTOMER_NAME,
        nome_original=(TEXT, "Personal name exactly as exported."),
        estado=_STATE,
        nome_estado=_STATE_NAME,
        regiao=_REGION,
        pais=(TEXT, "Country exactly as exported."),
        data_cadastro=(TIME, "When the customer signed up, in UTC."),
    ),
)

COMPETITOR_PRICES = SilverDeclaration(
    name="silver.preco_competidores",
    comment="The latest price of each product at each competitor.",
    key=QUOTE_KEY,
    plan=lambda tables: tables.competitor_prices,
    needs=[PRODUCTS.name],
    tested=lambda tables: tables.raw("preco_competidores"),
    rules=rules.QUOTE_RULES,
    warnings=rules.QUOTE_WARNINGS,
    schema=build_schema(
        id_produto=_PRODUCT_ID,
        nome_concorrente=(TEXT, "Competitor's name exactly as collected."),
        preco_concorrente=(PRICE, "The competitor's price."),
        data_coleta=(TIME, "When the price was collected, in UTC; null if unreadable."),
        preco_suspeito=(
            FLAG,
            "True if the price is so far below ours that it needs confirming.",
        ),
    ),
)

SALES = SilverDeclaration(
    name="silver.vendas",
    comment="One row per valid sale. Doubtful sales are flagged and keep their revenue.",
    key=["id_venda"],
    plan=lambda tables: tables.sales,
    needs=[PRODUCTS.name],
    layout=Layout(bucket_by="id_cliente", files_per_task=DIRECT_BUCKETS),
    tested=lambda tables: tables.raw("vendas"),
    rules=rules.SALE_RULES,
    warnings=rules.SALE_WARNINGS,
    watched={"metrics.vendas_sem_receita": rules.REVENUE_OVERFLOW_RULE},
    schema=build_schema(
        id_venda=_SALE_ID,
        data_venda=_SALE_TIME,
        data=_DATE,
        hora=_HOUR,
        dia_semana_num=_WEEKDAY["dia_semana_num"],
        dia_semana=_WEEKDAY["dia_semana"],
        id_cliente=_CUSTOMER_ID,
        id_produto=_PRODUCT_ID,
        canal_venda=_CHANNEL,
        **_SALE_VALUES,
    ),
)

SALES_BY_TIME_CHANNEL = Declaration(
    name="gold.vendas_temporais",
    comment="One row per date, hour and channel with a sale. Use it to ask when and where we sell.",
    key=TIME_CHANNEL_KEY,
    plan=lambda tables: tables.time_channel,
    needs=[SALES.name],
    schema=build_schema(
        data=_DATE,
        **_WEEKDAY,
        hora=_HOUR,
        canal_venda=_CHANNEL,
        total_vendas=_SALES,
        itens_vendidos=_UNITS,
        receita=_REVENUE,
        clientes_unicos=(
            COUNT,
            "Distinct buyers within this row. It cannot be added across rows.",
        ),
    ),
)

PRODUCT_SALES = Declaration(
    name="gold.vendas_produtos",
    comment="One row per sold product, unregistered ones included, ranked by revenue.",
    key=["id_produto"],
    plan=lambda tables: tables.product_sales,
    needs=[SALES.name, PRODUCTS.name],
    schema=build_schema(
        id_produto=_PRODUCT_ID,
        **_LABELLED_PRODUCT,
        produto_cadastrado=(FLAG, "False if the catalogue lacks the product."),
        total_vendas=_SALES,
        itens_vendidos=_UNITS,
        receita=_REVENUE,
        ticket_medio=_TICKET,
        ranking_receita=(
            INT,
            "Place among all sold products by revenue; 1 sells most.",
        ),
        ranking_na_categoria=(
            INT,
            "Place within the category by revenue; 1 sells most.",
        ),
    ),
)

CUSTOMER_SEGMENTS = Declaration(
    name="gold.clientes_segmentacao",
    comment="One row per registered customer, buyer or not. Unknown customers' sales are absent.",
    key=["id_cliente"],
    plan=lambda tables: tables.customer_segments,
    needs=[SALES.name, CUSTOMERS.name],
    schema=build_schema(
        id_cliente=_CUSTOMER_ID,
        nome_cliente=_CUSTOMER_NAME,
        estado=_STATE,
        nome_estado=_STATE_NAME,
        regiao=_REGION,
        total_compras=(COUNT, "Number of purchases; 0 if the customer never bought."),
        receita=_REVENUE,
        ticket_medio=_TICKET,
        primeira_compra=(TIME, "Time of the first purchase, in UTC; null without one."),
        ultima_compra=(TIME, "Time of the latest purchase, in UTC; null without one."),
        segmento_cliente=(
            TEXT,
            "Revenue segment, from the top: VIP, TOP_TIER or REGULAR.",
        ),
        ranking_receita=(INT, "Place among all customers by revenue; 1 spends most."),
    ),
)

SALES_WIDE = Declaration(
    name="gold.vendas_detalhadas",
    comment="One row per sale with product and customer beside it, for questions that cross them.",
    key=["id_venda"],
    plan=lambda tables: tables.sales_wide_in_full,
    needs=[SALES.name, PRODUCTS.name, CUSTOMER_SEGMENTS.name],
    layout=Layout(partition_by=["data"], files_per_task=100),
    schema=build_schema(
        id_venda=_SALE_ID,
        data_venda=_SALE_TIME,
        data=_DATE,
        **_WEEKDAY,
        hora=_HOUR,
        canal_venda=_CHANNEL,
        id_produto=_PRODUCT_ID,
        **_LABELLED_PRODUCT,
        id_cliente=_CUSTOMER_ID,
        nome_cliente=_CUSTOMER_NAME,
        estado=_STATE,
        regiao=_REGION,
        segmento_cliente=(
            TEXT,
            "The buyer's revenue segment; null for an unknown customer.",
        ),
        **_SALE_VALUES,
    ),
)

PRICE_POSITION = Declaration(
    name="gold.precos_competitividade",
    comment="One row per registered product with a competitor price: our price against theirs.",
    key=["id_produto"],
    plan=lambda tables: tables.price_position,
    needs=[SALES.name, PRODUCTS.name, COMPETITOR_PRICES.name],
    reuses=[PRODUCT_SALES.name],
    schema=build_schema(
        id_produto=_PRODUCT_ID,
        **_PRODUCT,
        nosso_preco=(PRICE, "Our list price."),
        preco_medio_concorrentes=(
            PRICE,
            "Mean competitor price, suspect ones included.",
        ),
        preco_minimo_concorrentes=(PRICE, "Lowest competitor price."),
        preco_maximo_concorrentes=(PRICE, "Highest competitor price."),
        total_concorrentes=(COUNT, "Named competitors that quote the product."),
        diferenca_pct_vs_media=(
            AMOUNT,
            "Our price over the mean in percent: 10 is 10% dearer.",
        ),
        diferenca_pct_vs_minimo=(
            AMOUNT,
            "Our price over the lowest in percent: 10 is 10% dearer.",
        ),
        classificacao_preco=(
            TEXT,
            "Our class, MAIS_CARO_QUE_TODOS to MAIS_BARATO_QUE_TODOS.",
        ),
        possui_preco_suspeito=(
            FLAG,
            "True if a quote is suspect: confirm it before reacting.",
        ),
        receita=_REVENUE,
        itens_vendidos=_UNITS,
    ),
)

QUALITY_SCOREBOARD = Declaration(
    name="gold.qualidade_dados",
    comment="One row per tolerated data problem. The affected revenue stays in every total.",
    key=["regra"],
    plan=lambda tables: tables.scoreboard,
    needs=[SALES.name, PRODUCTS.name, CUSTOMERS.name, COMPETITOR_PRICES.name],
    schema=build_schema(
        regra=(TEXT, "Name of the problem."),
        tabela=(TEXT, "The silver table in which it occurs."),
        severidade=(
            TEXT,
            "ALERTA calls for action, INFORMATIVO for care; CORRIGIDO is fixed.",
        ),
        linhas_afetadas=(
            COUNT,
            "Sales, quotes, products or customers that have the problem.",
        ),
        receita_afetada=(
            AMOUNT,
            "Revenue of the affected sales; null if no sale is affected.",
        ),
    ),
)

# Tables are listed in dependency order.
SILVER_TABLES = (PRODUCTS, CUSTOMERS, COMPETITOR_PRICES, SALES)
GOLD_TABLES = (
    SALES_BY_TIME_CHANNEL,
    PRODUCT_SALES,
    CUSTOMER_SEGMENTS,
    SALES_WIDE,
    PRICE_POSITION,
    QUALITY_SCOREBOARD,
)
