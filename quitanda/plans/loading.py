"""Load raw tables into the typed, validated trusted layer.

Per table, parents first:

1. conform to the trusted schema (aliases, types, defaults);
2. collapse exact repeated rows (and, for orders, keep each id's latest
   version); what is dropped is counted as ``descartadas``;
3. tag each remaining row with every rule it breaks: NOT NULL, length,
   range, state pattern, duplicate key among remaining rows, and a
   reference to a parent row that was not accepted. Rejection therefore
   cascades from parents to children;
4. keep the table in the shared folder (orders and lines before their
   references are checked), which both cuts the lineage of the cascade and
   lets children look up accepted parent keys without recomputing the parent;
5. write accepted rows, quarantined rows with their reasons, and one
   ingestion-log row per table.
"""

from __future__ import annotations

import datetime as dt
import getpass
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from quitanda.functions import sqltext as _q
from quitanda.functions.calendar import day_label
from quitanda.functions.money import percent
from quitanda.operators import constraints as R
from quitanda.operators.keys import assign_keys
from quitanda.operators.materialize import removes_intermediate_tables, stored
from quitanda.operators.parts import merge_into_parts, write_parts
from quitanda.operators.versions import latest_version
from quitanda.plans.quality import STATE_PATTERN
from quitanda.session import shared_folder
from quitanda.sources.conform import conform, read_csv, trusted_schema
from quitanda.sources.tables import Tables

# Load order: every table after the tables it refers to.
LOAD_ORDER = ["marca", "categoria", "produto", "cliente_pii", "calendario", "pedido",
              "pedido_item", "meta"]

# Files that a delivery of extracts should hold; delivery cities are stored as they come.
EXPECTED_FILES = ["geografia", *LOAD_ORDER]

KEYS = {
    "geografia": ["id_geografia"],
    "marca": ["id"], "categoria": ["id_categoria"], "produto": ["id"],
    "cliente_pii": ["cliente_id"], "calendario": ["data"], "pedido": ["id"],
    "pedido_item": ["id"], "meta": ["ano", "mes", "id_marca"],
}

REQUIRED = {
    "marca": ["nome"], "categoria": ["nome", "nivel"], "produto": ["nome", "id_marca"],
    "pedido": ["data"], "pedido_item": ["id_pedido", "id_produto"],
    "meta": ["ano", "mes", "id_marca"],
}

# Declared text lengths (characters).
LENGTHS = {
    "marca": {"nome": 100}, "categoria": {"nome": 100, "caminho_completo": 500},
    "produto": {"nome": 255}, "calendario": {"descricao": 50},
    "cliente_pii": {"nome_full": 255, "cpf": 11, "email": 255, "telefone": 50},
    "pedido": {"status": 50, "sgl_uf_entrega": 2, "cliente_id_hash": 64},
    "pedido_item": {"flg_cancelado": 1},
}

# (child column, parent table, parent key column) per table.
REFERENCES = {
    "produto": [("id_marca", "marca", "id"), ("id_categoria", "categoria", "id_categoria")],
    "pedido": [("data", "calendario", "data"), ("cliente_id_hash", "cliente_pii", "_hash")],
    "pedido_item": [("id_pedido", "pedido", "id"), ("id_produto", "produto", "id")],
    "meta": [("id_marca", "marca", "id")],
}


# The tables that grow with sales volume; the rest are bounded dimensions.
FACT_TABLES = {"pedido", "pedido_item"}


def collapse(df: DataFrame, name: str) -> DataFrame:
    """Rows with equal values count once; orders keep each id's latest version.

    Values are compared as typed in the trusted schema; columns beyond it do not count.

    Fact tables are first hash-partitioned on their key, so removing
    repeats, keeping the latest version and counting key duplicates all run
    on that one partitioning instead of shuffling the table for each.
    """
    df = df.repartition(*KEYS[name]) if name in FACT_TABLES else df
    if name == "pedido":  # one version per id leaves no repeats
        return latest_version(df, "id")
    return df.dropDuplicates(trusted_schema(name).names)


def own_rules(df: DataFrame, name: str) -> DataFrame:
    """Tag the rules a row breaks on its own (no other table involved)."""
    checks = R.not_null_rules(REQUIRED.get(name, []))
    checks += R.length_rules(LENGTHS.get(name, {}))
    if name == "categoria":
        checks.append(R.range_rule("nivel", 1, 3))
    if name == "pedido":
        checks.append(R.pattern_rule("sgl_uf_entrega", STATE_PATTERN))
    return R.flag_duplicate_keys(R.with_reasons(df, checks), KEYS[name])


def customer_hash(cliente_id: str = "cliente_id", salt: str = "") -> F.Column:
    """Lower-case hex SHA-256 of the salt followed by the id's decimal text."""
    return F.sha2(F.concat(F.lit(salt), F.col(cliente_id).cast("string")), 256)


def _accepted_keys(tagged: DataFrame, name: str, key: str) -> DataFrame:
    ok = tagged.filter(F.size(F.col(R.REASONS)) == 0)
    if key == "_hash":
        return ok.select(customer_hash().alias("_k")).distinct()
    return ok.select(F.col(key).alias("_k")).distinct()


def _cascade_categories(tagged: DataFrame) -> DataFrame:
    """Reject categories whose non-NULL parent is not an accepted category,
    repeating until no more rows change (the tree's depth bounds the
    passes). Categories are a small fixed dimension, so each pass is a
    broadcast-sized join."""
    tagged = tagged.checkpoint(eager=True)
    while True:
        keys = _accepted_keys(tagged, "categoria", "id_categoria")
        step = R.flag_missing_parent(tagged, "id_categoria_pai", keys, "categoria")
        step = R.sorted_reasons(step).checkpoint(eager=True)
        before = tagged.filter(F.size(R.REASONS) == 0).count()
        after = step.filter(F.size(R.REASONS) == 0).count()
        tagged = step
        if after == before:
            return tagged


ROW_JSON = "_linha"


def received_columns(raw: DataFrame, name: str) -> dict[str, str]:
    """Where each column as received can be read once the table is conformed: under
    its own name if conforming leaves it as it is, else under a copy's name."""
    same = {f.name: f.dataType for f in trusted_schema(name).fields}
    return {f.name: f.name if same.get(f.name) == f.dataType else f"_recebido_{f.name}" for f in raw.schema.fields}


def row_as_received(columns: dict[str, str]) -> F.Column:
    """The row as it arrived, as a JSON object of column to value (as text,
    NULL as null), in the source's column order."""
    return F.to_json(F.struct(*[F.col(place).cast("string").alias(c) for c, place in columns.items()]),
                     {"ignoreNullFields": "false"})


def tag_table(raw: DataFrame, name: str, parents: dict[str, DataFrame], at: dt.datetime
              ) -> DataFrame:
    """Conform, collapse and tag one table; ``parents`` are tagged parents.

    Rejected rows also get themselves as received, as JSON. Orders and lines
    are stored before their references are checked, so that each file is read
    and shuffled once however many references its rows have.
    """
    columns = received_columns(raw, name)
    copies = {place: F.col(c) for c, place in columns.items() if place != c}
    tagged = own_rules(collapse(conform(raw.withColumns(copies), name, at, keep=tuple(copies)), name), name)
    if name == "categoria":
        tagged = _cascade_categories(tagged)
    if name in FACT_TABLES:
        tagged = stored(tagged, f"collapsed-{name}")
    for column, parent, key in REFERENCES.get(name, []):
        if parent not in parents:
            warnings.warn(f"{name}.{column} is not checked: {parent} is not part of this load", stacklevel=2)
            continue
        tagged = R.flag_missing_parent(tagged, column, _accepted_keys(parents[parent], parent, key),
                                       parent, via_distinct=name in FACT_TABLES)
    tagged = R.sorted_reasons(tagged)
    return tagged.withColumn(ROW_JSON, F.when(F.size(R.REASONS) > 0, row_as_received(columns))).drop(*copies)


def key_text(name: str) -> F.Column:
    """The row's key as text; composite keys join with '|' and NULL as ''."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in KEYS[name]]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def quarantine_rows(tagged: DataFrame, name: str) -> DataFrame:
    """Rejected rows as (tabela, chave, motivos, linha JSON as received)."""
    return R.rejected(tagged).select(F.lit(name).alias("tabela"), key_text(name).alias("chave"),
                                     R.REASONS, F.col(ROW_JSON).alias("linha"))


def fill_calendar_labels(calendario: DataFrame, overwrite: bool = False,
                         lang: str = "pt_BR") -> DataFrame:
    """Label every day; keep stored labels unless ``overwrite``."""
    label = day_label("data", lang)
    return calendario.withColumn(
        "descricao", label if overwrite else F.coalesce(F.col("descricao"), label))


LOG_SCHEMA = T.StructType([
    T.StructField("tabela", T.StringType()), T.StructField("data_ingestao", T.TimestampNTZType()),
    T.StructField("usuario", T.StringType()), T.StructField("qtd_registros", T.LongType()),
])


def received_table(spark: SparkSession, t: Tables, name: str) -> DataFrame | None:
    """A raw table with the columns it really has, so that absent ones can get their defaults.

    Reads ``<name>.parquet``, else ``<name>.csv``, of the source folder; None if neither exists.
    """
    if t.has(name) or t.folder is None:
        return t.get(name)
    base = f"{t.folder.rstrip('/')}/{name}"
    for read, path in ((spark.read.parquet, f"{base}.parquet"), (lambda p: read_csv(spark, p), f"{base}.csv")):
        try:
            return read(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
    return None


@removes_intermediate_tables
def load_trusted(spark: SparkSession, t: Tables, dst: str, at: dt.datetime | None = None,
                 user: str | None = None, tables: list[str] | None = None) -> DataFrame:
    """Load the raw tables into ``dst``: ``trusted/<table>``,
    ``quarantine/<table>`` and an appended ``log_ingestao``.

    Returns one row per table: tabela, lidas, aceitas, rejeitadas,
    descartadas (lidas = the sum of the other three). A table without a file
    is skipped with a warning. Each table is a
    separate Spark job; only the per-table counts reach the driver.
    """
    shared_folder(spark)  # checkpoints need the shared folder registered
    at = at or dt.datetime.now().replace(microsecond=0)
    user = user or getpass.getuser()
    names = [n for n in EXPECTED_FILES if n in (LOAD_ORDER if tables is None else tables)]
    tagged: dict[str, DataFrame] = {}
    metrics, log_rows = [], []
    for name in names:
        received = received_table(spark, t, name)
        if received is None:
            warnings.warn(f"no file for table {name}; it is skipped", stacklevel=3)
            continue
        table = tag_table(received, name, tagged, at)
        if name not in FACT_TABLES:
            table = stored(table, f"tagged-{name}")
        tagged[name] = table
        good = R.accepted(table).drop(ROW_JSON)
        if name == "calendario":
            good = fill_calendar_labels(good)
        write_table(good, f"{dst}/trusted/{name}", name)
        bad = quarantine_rows(table, name)
        bad.write.mode("overwrite").parquet(f"{dst}/quarantine/{name}")
        # Parquet files know their row counts, so counting reads no column.
        read = received.count()
        accepted_n = spark.read.schema(good.schema).parquet(f"{dst}/trusted/{name}").count()
        rejected_n = spark.read.schema(bad.schema).parquet(f"{dst}/quarantine/{name}").count()
        metrics.append((name, read, accepted_n, rejected_n, read - accepted_n - rejected_n))
        log_rows.append((f"trusted.{name}", at, user, accepted_n))
    spark.createDataFrame(log_rows, LOG_SCHEMA).write.mode("append").parquet(f"{dst}/log_ingestao")
    schema = "tabela string, lidas bigint, aceitas bigint, rejeitadas bigint, descartadas bigint"
    return spark.createDataFrame(metrics, schema)


# Tables that later extracts add to, and what orders the versions of a row (None: rows never change).
GROWING = {"pedido": "atualizado_em", "pedido_item": None}


def write_table(good: DataFrame, path: str, name: str) -> None:
    """Store a table's accepted rows; rows that later versions may replace lie in parts by key."""
    if GROWING.get(name):
        write_parts(good, path, *KEYS[name])
    else:
        good.write.mode("overwrite").parquet(path)


@removes_intermediate_tables
def append_extract(spark: SparkSession, t: Tables, layer: str, at: dt.datetime | None = None,
                   user: str | None = None) -> DataFrame:
    """Add a later extract of orders and lines to the trusted layer ``layer``.

    The load's rules judge the extract, but parents are looked up among all
    stored rows, and a stored key is no duplicate. New lines are appended. A later
    version of an order replaces the stored one, and only the parts of the table that
    hold new or changed orders are rewritten. Adding an extract again, after a crash
    too, changes no stored row.

    Returns one row per table: tabela, lidas, novas, atualizadas (replaced),
    rejeitadas, descartadas (repeated or older rows), armazenadas (rows stored now).
    """
    shared_folder(spark)
    at = at or dt.datetime.now().replace(microsecond=0)
    user = user or getpass.getuser()
    metrics, log_rows = [], []
    no_reasons = F.array().cast("array<string>")
    for name, version in GROWING.items():
        received = received_table(spark, t, name)
        if received is None:
            warnings.warn(f"no file for table {name}; it is skipped", stacklevel=3)
            continue
        parents = {p: spark.read.schema(trusted_schema(p)).parquet(f"{layer}/trusted/{p}").withColumn(R.REASONS, no_reasons)
                   for _, p, _ in REFERENCES[name]}
        table = tag_table(received, name, parents, at)
        bad = stored(quarantine_rows(table, name), f"rejected-{name}")
        good = stored(R.accepted(table).drop(ROW_JSON), f"accepted-{name}")
        path, key = f"{layer}/trusted/{name}", KEYS[name]
        held = (spark.read.schema(good.schema).parquet(path).join(good.select(*key), key, "left_semi")
                .groupBy(*key).agg(F.max(version or key[0]).alias("_held")))
        newer = F.col(version) > F.col("_held") if version else F.lit(False)
        changes = stored(good.join(held, key, "left").withColumn("_new", F.col("_held").isNull())
                         .where(F.col("_new") | newer).select(*good.columns, "_new"), f"changes-{name}")
        added, changed, rejected_n = changes.where("_new").count(), changes.where("NOT _new").count(), bad.count()
        if version:
            merge_into_parts(changes.drop("_new"), path, *key)
        else:
            changes.drop("_new").write.mode("append").parquet(path)
        bad.write.mode("append").parquet(f"{layer}/quarantine/{name}")
        read = received.count()
        metrics.append((name, read, added, changed, rejected_n, read - added - changed - rejected_n,
                        spark.read.schema(good.schema).parquet(path).count()))
        log_rows.append((f"trusted.{name}", at, user, added + changed))
    spark.createDataFrame(log_rows, LOG_SCHEMA).write.mode("append").parquet(f"{layer}/log_ingestao")
    return spark.createDataFrame(metrics, "tabela string, lidas bigint, novas bigint, atualizadas bigint, "
                                          "rejeitadas bigint, descartadas bigint, armazenadas bigint")


def add_lines_without_ids(lines: DataFrame, path: str) -> DataFrame:
    """Give order lines without an id one above all ids stored at ``path``, append them there and return them.

    Lines that look alike stay separate lines; lines that have an id keep it.
    """
    spark = lines.sparkSession
    keyed = stored(assign_keys(lines, "id", spark.read.schema(lines.schema).parquet(path)), "keyed-lines")
    keyed.write.mode("append").parquet(path)
    return keyed


def load_extracts(spark: SparkSession, t: Tables, dst: str, at: dt.datetime | None = None,
                  user: str | None = None) -> DataFrame:
    """Load a delivery of extracts and report on every expected file.

    Returns tabela, situacao ('carregado', or 'ausente' for a missing file) and the
    counts of :func:`load_trusted`, 0 for a missing file.
    """
    loaded = load_trusted(spark, t, dst, at, user, EXPECTED_FILES)
    expected = spark.createDataFrame([(n,) for n in EXPECTED_FILES], "tabela string")
    counts = [c for c in loaded.columns if c != "tabela"]
    return expected.join(loaded, "tabela", "left").select(
        "tabela", F.when(F.col("lidas").isNull(), "ausente").otherwise("carregado").alias("situacao"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))


def read_quarantine(spark: SparkSession, dst: str, tables: list[str] | None = None) -> DataFrame:
    """All quarantined rows written by :func:`load_trusted` under ``dst``."""
    names = [n for n in LOAD_ORDER if tables is None or n in tables]
    parts = [spark.read.parquet(f"{dst}/quarantine/{n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_metrics(outcome: DataFrame) -> DataFrame:
    """Accepted, rejected and percentage rejected per table of a load."""
    return outcome.select("tabela", "aceitas", "rejeitadas",
                          F.when((F.col("aceitas") + F.col("rejeitadas")) > 0,
                                 percent(F.col("rejeitadas"),
                                         F.col("aceitas") + F.col("rejeitadas")))
                          .alias("pct_rejeitadas"))


# Reference SQL (DuckDB, over the raw tables) for the calendar labels.
LABEL_CALENDAR_DAYS_SQL = """
SELECT data, COALESCE(descricao,
       ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado',
        'Domingo'][isodow(data)] || ', ' || strftime(data, '%d') || ' ' ||
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(data)] || ' ' || strftime(data, '%Y')) AS descricao
FROM calendario"""


def _why(*rules: tuple[str, str]) -> str:
    """DuckDB list of the codes whose condition holds."""
    items = ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for cond, code in rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def load_rules_sql(orders: str = "pedido", lines: str = "pedido_item") -> str:
    """DuckDB CTEs: every collapsed raw row of each table with ``why``, the
    list of rules it breaks, following the load's rules and cascade."""
    def dup(key):
        return f"COUNT(*) OVER (PARTITION BY {key}) > 1"

    accepted = {
        "m": "SELECT id FROM m WHERE len(why) = 0",
        "c": "SELECT id_categoria FROM c WHERE len(why) = 0",
        "p": "SELECT id FROM p WHERE len(why) = 0",
        "k": "SELECT sha256(CAST(cliente_id AS VARCHAR)) FROM k WHERE len(why) = 0",
        "d": "SELECT data FROM d WHERE len(why) = 0",
        "o": "SELECT id FROM o WHERE len(why) = 0",
    }
    return f"""
m0 AS (SELECT *, {dup('id')} AS dup FROM (SELECT DISTINCT * FROM marca)),
m AS (SELECT *, {_why(('nome IS NULL', 'not_null:nome'), ('length(nome) > 100', 'length:nome'),
                      ('dup', 'duplicate_key'))} AS why FROM m0),
c0 AS (SELECT *, {dup('id_categoria')} AS dup FROM (SELECT DISTINCT * FROM categoria)),
c1 AS (SELECT *, {_why(('nome IS NULL', 'not_null:nome'), ('nivel IS NULL', 'not_null:nivel'),
                       ('length(nome) > 100', 'length:nome'),
                       ('length(caminho_completo) > 500', 'length:caminho_completo'),
                       ('nivel IS NOT NULL AND NOT nivel BETWEEN 1 AND 3', 'range:nivel'),
                       ('dup', 'duplicate_key'))} AS own FROM c0),
walk AS (
  SELECT id_categoria AS start, id_categoria AS node, id_categoria_pai AS parent,
         [id_categoria] AS seen FROM c1
  UNION ALL
  SELECT w.start, p.id_categoria, p.id_categoria_pai, list_append(w.seen, p.id_categoria)
  FROM walk w JOIN c1 p ON p.id_categoria = w.parent
  WHERE NOT list_contains(w.seen, p.id_categoria)),
c_bad AS (SELECT DISTINCT w.start FROM walk w
          WHERE (w.parent IS NOT NULL AND w.parent NOT IN (SELECT id_categoria FROM c1))
             OR w.node IN (SELECT id_categoria FROM c1 WHERE len(own) > 0)),
c_ok AS (SELECT id_categoria FROM c1 WHERE id_categoria NOT IN (SELECT start FROM c_bad)),
c AS (SELECT *, list_concat(own, {_why(('id_categoria_pai IS NOT NULL AND id_categoria_pai NOT IN '
                                        '(SELECT id_categoria FROM c_ok)', 'foreign_key:categoria'))}) AS why
      FROM c1),
p0 AS (SELECT *, {dup('id')} AS dup FROM (SELECT DISTINCT * FROM produto)),
p AS (SELECT *, {_why(('nome IS NULL', 'not_null:nome'), ('id_marca IS NULL', 'not_null:id_marca'),
                      ('length(nome) > 255', 'length:nome'), ('dup', 'duplicate_key'),
                      (f"id_marca IS NOT NULL AND id_marca NOT IN ({accepted['m']})", 'foreign_key:marca'),
                      (f"id_categoria IS NOT NULL AND id_categoria NOT IN ({accepted['c']})",
                       'foreign_key:categoria'))} AS why FROM p0),
k0 AS (SELECT *, {dup('cliente_id')} AS dup FROM (SELECT DISTINCT * FROM cliente_pii)),
k AS (SELECT *, {_why(('length(nome_full) > 255', 'length:nome_full'), ('length(cpf) > 11', 'length:cpf'),
                      ('length(email) > 255', 'length:email'), ('length(telefone) > 50', 'length:telefone'),
                      ('dup', 'duplicate_key'))} AS why FROM k0),
d0 AS (SELECT *, {dup('data')} AS dup FROM (SELECT DISTINCT * FROM calendario)),
d AS (SELECT *, {_why(('length(descricao) > 50', 'length:descricao'), ('dup', 'duplicate_key'))} AS why FROM d0),
o0 AS (SELECT *, {dup('id')} AS dup FROM (SELECT * FROM (SELECT DISTINCT * FROM {orders})
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY atualizado_em DESC) = 1)),
o AS (SELECT *, {_why(('data IS NULL', 'not_null:data'),
                      ('length(sgl_uf_entrega) > 2', 'length:sgl_uf_entrega'),
                      ('length(status) > 50', 'length:status'),
                      ('length(cliente_id_hash) > 64', 'length:cliente_id_hash'),
                      ("sgl_uf_entrega IS NOT NULL AND NOT regexp_full_match(sgl_uf_entrega, '[A-Z]{2}')",
                       'pattern:sgl_uf_entrega'),
                      ('dup', 'duplicate_key'),
                      (f"data IS NOT NULL AND data NOT IN ({accepted['d']})", 'foreign_key:calendario'),
                      (f"cliente_id_hash IS NOT NULL AND cliente_id_hash NOT IN ({accepted['k']})",
                       'foreign_key:cliente_pii'))} AS why FROM o0),
i0 AS (SELECT *, {dup('id')} AS dup FROM (SELECT DISTINCT * FROM {lines})),
i AS (SELECT *, {_why(('id_pedido IS NULL', 'not_null:id_pedido'),
                      ('id_produto IS NULL', 'not_null:id_produto'),
                      ('length(flg_cancelado) > 1', 'length:flg_cancelado'), ('dup', 'duplicate_key'),
                      (f"id_pedido IS NOT NULL AND id_pedido NOT IN ({accepted['o']})", 'foreign_key:pedido'),
                      (f"id_produto IS NOT NULL AND id_produto NOT IN ({accepted['p']})",
                       'foreign_key:produto'))} AS why FROM i0),
t0 AS (SELECT *, {dup('ano, mes, id_marca')} AS dup FROM (SELECT DISTINCT * FROM meta)),
t AS (SELECT *, {_why(('ano IS NULL', 'not_null:ano'), ('mes IS NULL', 'not_null:mes'),
                      ('id_marca IS NULL', 'not_null:id_marca'), ('dup', 'duplicate_key'),
                      (f"id_marca IS NOT NULL AND id_marca NOT IN ({accepted['m']})", 'foreign_key:marca'))}
      AS why FROM t0)"""


# Table name to the CTE that holds its tagged rows.
_CTE = {"marca": "m", "categoria": "c", "produto": "p", "cliente_pii": "k", "calendario": "d",
        "pedido": "o", "pedido_item": "i", "meta": "t"}


def _load_outcome_sql() -> str:
    """DuckDB statement of the load's per-table outcome over the raw tables."""
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS tabela, (SELECT COUNT(*) FROM {name}) AS lidas, "
        f"COUNT(*) FILTER (WHERE len(why) = 0) AS a, COUNT(*) FILTER (WHERE len(why) > 0) AS r, "
        f"COUNT(*) AS kept FROM {cte}" for name, cte in _CTE.items())
    return f"WITH RECURSIVE {load_rules_sql()},\noutcome AS ({counts})"


def _quarantine_sql() -> str:
    """DuckDB statement of every quarantined row with its reasons."""
    from quitanda.sources.tables import SCHEMAS
    parts = []
    for name, cte in _CTE.items():
        cols = [f.name for f in SCHEMAS[name].fields]
        row = "to_json(struct_pack(" + ", ".join(f"{c} := CAST({c} AS VARCHAR)" for c in cols) + "))"
        keys = KEYS[name]
        key = (f"CAST({keys[0]} AS VARCHAR)" if len(keys) == 1 else
               " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys))
        parts.append(f"SELECT '{name}' AS tabela, {key} AS chave, list_sort(list_distinct(why)) AS motivos, "
                     f"CAST({row} AS VARCHAR) AS linha FROM {cte} WHERE len(why) > 0")
    return f"WITH RECURSIVE {load_rules_sql()}\n" + " UNION ALL ".join(parts)


QUARANTINE_INVALID_ROWS_SQL = _quarantine_sql()


LOAD_TRUSTED_LAYER_SQL = _load_outcome_sql() + """
SELECT tabela, CAST(lidas AS BIGINT) AS lidas, CAST(a AS BIGINT) AS aceitas,
       CAST(r AS BIGINT) AS rejeitadas, CAST(lidas - kept AS BIGINT) AS descartadas FROM outcome"""

LOAD_METRICS_SQL = _load_outcome_sql() + f"""
SELECT tabela, CAST(a AS BIGINT) AS aceitas, CAST(r AS BIGINT) AS rejeitadas,
       CASE WHEN a + r > 0 THEN {_q.percent('r', 'a + r')} END AS pct_rejeitadas FROM outcome"""
