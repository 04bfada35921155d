"""Data governance: customer pseudonyms, the data dictionary and the audit
of what changed between an order's versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quitanda.plans.loading import customer_hash
from quitanda.sources.tables import PERSONAL_COLUMNS


def pseudonymize(pii: DataFrame, salt: str = "") -> DataFrame:
    """Customer id to the lower-case hex SHA-256 of salt + id, and nothing
    else from the personal data. With the empty salt the hash equals the
    one orders carry; real use needs a secret salt, since integer ids can
    be enumerated."""
    return pii.select("cliente_id").distinct().select(
        "cliente_id", customer_hash("cliente_id", salt).alias("cliente_id_hash"))


def data_dictionary(tables: dict[str, DataFrame],
                    personal: dict[str, tuple[str, ...]] | None = None,
                    described: dict[str, T.StructType] | None = None) -> DataFrame:
    """One row per table and column: type, stored description and an example.

    The example is the least non-NULL value as text (strings by code point),
    withheld for personal data. One aggregate pass per table. Column
    descriptions come from ``described``, the schemas as stored, if given.
    """
    personal = PERSONAL_COLUMNS if personal is None else personal
    parts = []
    for table, df in tables.items():
        hidden = set(personal.get(table, ()))
        shown = [f.name for f in df.schema.fields if f.name not in hidden]
        mins = df.agg(*[F.min(c).cast("string").alias(c) for c in shown]) if shown else None
        comments = {f.name: f.metadata.get("comment") for f in (described or {}).get(table, df.schema)}
        rows = []
        for f in df.schema.fields:
            comment = comments.get(f.name)
            example = F.col(f.name) if f.name in shown else F.lit(None).cast("string")
            rows.append(F.struct(F.lit(table).alias("tabela"), F.lit(f.name).alias("coluna"),
                                 F.lit(f.dataType.simpleString()).alias("tipo"),
                                 F.lit(comment).cast("string").alias("descricao"),
                                 example.alias("exemplo")))
        base = mins if mins is not None else df.limit(0).groupBy().count()
        parts.append(base.select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


AUDITED_ORDER_COLUMNS = ["data", "status", "sgl_uf_entrega", "vlr_total", "cliente_id_hash",
                         "id_geografia_entrega", "id_canal", "id_campanha", "vlr_desconto",
                         "vlr_frete"]


def change_audit(pedido: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order and column that differs between the order's first
    and latest version (NULL equals NULL), with both values as text.

    Both versions come out of a single aggregation per id (``min_by`` and
    ``max_by`` on the version time), so the orders are shuffled once.
    """
    columns = columns or AUDITED_ORDER_COLUMNS
    row = F.struct(*columns)
    versions = pedido.groupBy("id").agg(F.min_by(row, "atualizado_em").alias("_antes"),
                                        F.max_by(row, "atualizado_em").alias("_depois"))
    diffs = F.array(*[F.struct(F.lit(c).alias("coluna"),
                               F.col(f"_antes.{c}").cast("string").alias("valor_antes"),
                               F.col(f"_depois.{c}").cast("string").alias("valor_depois"),
                               (~F.col(f"_antes.{c}").eqNullSafe(F.col(f"_depois.{c}")))
                               .alias("_differs"))
                      for c in columns])
    return (versions.select("id", F.inline(diffs)).filter(F.col("_differs"))
            .drop("_differs"))


# Reference SQL (DuckDB, over the raw tables) stating what each query returns.
PSEUDONYMIZE_CUSTOMERS_SQL = """
SELECT DISTINCT cliente_id, sha256(CAST(cliente_id AS VARCHAR)) AS cliente_id_hash FROM cliente_pii"""

CHANGE_AUDIT_SQL = """
WITH v AS (SELECT id, arg_min(struct_pack(data, status, sgl_uf_entrega, vlr_total, cliente_id_hash,
                  id_geografia_entrega, id_canal, id_campanha, vlr_desconto, vlr_frete), atualizado_em) AS a,
                  arg_max(struct_pack(data, status, sgl_uf_entrega, vlr_total, cliente_id_hash,
                  id_geografia_entrega, id_canal, id_campanha, vlr_desconto, vlr_frete), atualizado_em) AS b
           FROM pedido GROUP BY id),
u AS (""" + " UNION ALL ".join(
    f"SELECT id, '{c}' AS coluna, CAST(a.{c} AS VARCHAR) AS valor_antes, "
    f"CAST(b.{c} AS VARCHAR) AS valor_depois FROM v WHERE a.{c} IS DISTINCT FROM b.{c}"
    for c in AUDITED_ORDER_COLUMNS) + ") SELECT * FROM u"


def _dictionary_sql() -> str:
    from quitanda.sources.tables import SCHEMAS
    parts = []
    for table, schema in SCHEMAS.items():
        hidden = set(PERSONAL_COLUMNS.get(table, ()))
        for f in schema.fields:
            example = "CAST(MIN(NULL) AS VARCHAR)" if f.name in hidden else f"CAST(MIN({f.name}) AS VARCHAR)"
            parts.append(f"SELECT '{table}' AS tabela, '{f.name}' AS coluna, "
                         f"'{f.dataType.simpleString()}' AS tipo, CAST(NULL AS VARCHAR) AS descricao, "
                         f"{example} AS exemplo FROM {table}")
    return " UNION ALL ".join(parts)


DATA_DICTIONARY_SQL = _dictionary_sql()
