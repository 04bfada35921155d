"""Bring raw files to the trusted schema: header aliases, declared types and
defaults for absent columns, and the CSV reader of the source system's
extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quitanda.functions.calendar import ntz_literal
from quitanda.sources.tables import SCHEMAS

# Alternative source headers and the trusted column each one means.
ALIASES = {
    "meta": {"vlr_meta": "valor"},
    "produto": {"idMarca": "id_marca"},
}

# Column defaults, applied only when a source file lacks the column
# entirely (a blank cell stays NULL). Audit times default to the load time.
DEFAULTS = {
    "pedido": {"status": "FINALIZADO"},
    "pedido_item": {"flg_cancelado": "N"},
    "produto": {"descricao": "Sem descrição disponível"},
    "categoria": {"ativo": True},
}
AUDIT_COLUMNS = ("criado_em", "atualizado_em")


def trusted_schema(name: str) -> T.StructType:
    """The trusted layer's schema: the raw one with aliases applied, plus
    audit columns on the target table."""
    fields = [T.StructField(ALIASES.get(name, {}).get(f.name, f.name), f.dataType, True)
              for f in SCHEMAS[name].fields]
    if name == "meta":
        fields += [T.StructField(c, T.TimestampNTZType(), True) for c in AUDIT_COLUMNS]
    return T.StructType(fields)


def normalize_columns(df: DataFrame, name: str) -> DataFrame:
    """Rename alternative headers to the trusted names, when present."""
    renames = {old: new for old, new in ALIASES.get(name, {}).items() if old in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def conform(df: DataFrame, name: str, at: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the trusted columns in order, cast to their declared types.

    A column absent from the source is filled with its default (or the
    load time for audit columns, else NULL). Values that do not parse as
    their type become NULL rather than failing the load, so the NOT NULL
    rules can quarantine them. Columns named in ``keep`` pass through.
    """
    df = normalize_columns(df, name)
    present = set(df.columns)
    cols = []
    for field in trusted_schema(name).fields:
        if field.name in present:
            source_type = df.schema[field.name].dataType
            col = F.col(field.name) if source_type == field.dataType \
                else F.col(field.name).try_cast(field.dataType)
        elif field.name in DEFAULTS.get(name, {}):
            col = F.lit(DEFAULTS[name][field.name]).cast(field.dataType)
        elif field.name in AUDIT_COLUMNS:
            col = ntz_literal(at)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols, *keep)


def read_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Read a comma-separated extract with a header, every column as text.

    Columns bind by header name, not position, so reordered files load the
    same; doubled quotes inside quoted fields are unescaped. Texts keep every
    character, but an empty one reads as NULL. Types are applied by
    :func:`conform`.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True) \
        .option("inferSchema", False)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    table = reader.csv(path)
    return table.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in table.columns))
