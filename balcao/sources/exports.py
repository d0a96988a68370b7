"""Schemas and readers for source system exports. Executors read them directly from storage."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_SALE_SCHEMA = (
    "id_venda string, data_venda timestamp_ntz, id_cliente string, id_produto string, "
    "canal_venda string, quantidade bigint, preco_unitario double"
)
_PRODUCT_SCHEMA = (
    "id_produto string, nome_produto string, categoria string, marca string, "
    "preco_atual double, data_criacao timestamp_ntz"
)
_INGESTION_METADATA_SCHEMA = "arquivo_origem string, ingerido_em timestamp_ntz"

SCHEMAS = {
    "vendas": _SALE_SCHEMA,
    "produtos": _PRODUCT_SCHEMA,
    "clientes": (
        "id_cliente string, nome_cliente string, estado string, pais string, "
        "data_cadastro timestamp_ntz"
    ),
    "preco_competidores": (
        "id_produto string, nome_concorrente string, preco_concorrente double, data_coleta string"
    ),
    "estados": (
        "id bigint, sigla string, nome string, regiao struct<id bigint, sigla string, nome string>"
    ),
    "vendas_lotes": f"{_SALE_SCHEMA}, {_INGESTION_METADATA_SCHEMA}",
    "produtos_lotes": f"{_PRODUCT_SCHEMA}, {_INGESTION_METADATA_SCHEMA}",
    "perguntas": "id_pergunta bigint, pergunta string",
}

# Ingestion metadata columns that the loader adds to every row, mapped to their bronze names.
CONTROL_COLUMNS = {"arquivo_origem": "_arquivo_origem", "ingerido_em": "_ingerido_em"}


class SourceError(RuntimeError):
    """Raised when an export is missing, empty or malformed."""


def export_path(folder: str, name: str) -> str:
    """Return the path to `<name>.parquet`, which may be a single file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _open(reader: DataFrameReader, path: str) -> DataFrame:
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        raise SourceError(f"{path} is missing or holds no Parquet file") from error


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an export with its declared schema from `SCHEMAS`."""
    return _open(spark.read.schema(SCHEMAS[name]), export_path(folder, name))


def read_as_sent(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an export with the schema inferred from its files."""
    return _open(spark.read, export_path(folder, name))


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 JSON array, which may span multiple lines, as one row per object.

    Raises:
        SourceError: The file is malformed or contains no objects.
    """
    try:
        df = spark.read.json(path, multiLine=True, mode="FAILFAST", encoding="UTF-8")
    except (AnalysisException, SparkRuntimeException, Py4JJavaError) as error:
        raise SourceError(
            f"{path} cannot be read as a JSON array of objects"
        ) from error
    if not df.columns:
        raise SourceError(f"{path} holds no objects")
    return df
