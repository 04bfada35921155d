"""Declared schemas of the raw retail tables and readers for them.

Every table is read with an explicit schema (never inferred), so a file
whose types drift fails loudly instead of silently changing a mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_D, _TS, _B = T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _money(precision: int = 12) -> T.DecimalType:
    return T.DecimalType(precision, 2)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "marca": _struct(("id", _L), ("nome", _S), ("criado_em", _TS), ("atualizado_em", _TS)),
    "categoria": _struct(
        ("id_categoria", _L), ("nome", _S), ("id_categoria_pai", _L), ("nivel", _I),
        ("caminho_completo", _S), ("ativo", _B), ("criado_em", _TS), ("atualizado_em", _TS)),
    "geografia": _struct(
        ("id_geografia", _L), ("cidade", _S), ("uf", _S), ("regiao", _S), ("cep", _S),
        ("latitude", T.DecimalType(10, 7)), ("longitude", T.DecimalType(10, 7))),
    "produto": _struct(
        ("id", _L), ("id_marca", _L), ("nome", _S), ("descricao", _S), ("id_categoria", _L),
        ("categoria", _S), ("criado_em", _TS), ("atualizado_em", _TS)),
    "cliente_pii": _struct(
        ("cliente_id", _L), ("nome_full", _S), ("cpf", _S), ("email", _S), ("telefone", _S),
        ("endereco", _S), ("criado_em", _TS)),
    "calendario": _struct(("data", _D), ("ano", _I), ("mes", _I), ("dia", _I), ("descricao", _S)),
    "meta": _struct(("ano", _I), ("mes", _I), ("dia", _I), ("id_marca", _L), ("vlr_meta", _money())),
    "feriado": _struct(
        ("id", _L), ("data", _D), ("nome", _S), ("tipo", _S), ("uf", _S), ("cidade", _S),
        ("criado_em", _TS)),
    "pedido": _struct(
        ("id", _L), ("data", _D), ("status", _S), ("sgl_uf_entrega", _S), ("vlr_total", _money()),
        ("cliente_id_hash", _S), ("id_geografia_entrega", _L), ("id_canal", _L),
        ("id_campanha", _L), ("vlr_desconto", _money()), ("vlr_frete", _money()),
        ("criado_em", _TS), ("atualizado_em", _TS)),
    "pedido_item": _struct(
        ("id", _L), ("id_pedido", _L), ("id_produto", _L), ("flg_cancelado", _S),
        ("qtd_produto", _I), ("vlr_unitario", _money(10))),
    "pedido_status_evento": _struct(
        ("id", _L), ("id_pedido", _L), ("status", _S), ("ts_evento", _TS), ("recebido_em", _TS),
        ("origem", _S)),
    "preco_produto": _struct(
        ("id", _L), ("id_produto", _L), ("preco", _money(10)), ("data_vigencia", _D),
        ("capturado_em", _TS)),
}

# Columns holding personal data; they are never exposed as examples.
PERSONAL_COLUMNS = {
    "cliente_pii": ("nome_full", "cpf", "email", "telefone", "endereco"),
    "pedido": ("cliente_id_hash",),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """A bundle of named DataFrames, read lazily from a folder.

    ``Tables(spark, folder)`` reads ``<folder>/<name>.parquet`` on first
    access; keyword frames override or supply tables directly, which is
    how tests and partial reloads pass their own rows.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None,
                 **frames: DataFrame):
        self._spark = spark
        self._folder = folder
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            if self._folder is None or name not in SCHEMAS:
                raise AttributeError(f"no table {name!r}")
            self._frames[name] = read_table(self._spark, self._folder, name)
        return self._frames[name]

    @property
    def folder(self) -> str | None:
        return self._folder

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def has(self, name: str) -> bool:
        """True when ``name`` was supplied as a frame (not read from the folder)."""
        return name in self._frames

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some frames replaced; frames derived from a replaced
        table (see ``DERIVED``) are dropped so they cannot go stale."""
        merged = dict(self._frames)
        for derived, sources in DERIVED.items():
            if sources & frames.keys():
                merged.pop(derived, None)
        merged.update(frames)
        return Tables(self._spark, self._folder, **merged)


# Frames a bundle may carry that are computed from its raw tables.
DERIVED = {"pedido_atual": {"pedido"}, "pedido_linhas": {"pedido", "pedido_item"}}
