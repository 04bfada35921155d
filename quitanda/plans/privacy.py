"""Remove personal data: of customers who stay away, and of people who ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.operators.materialize import removes_intermediate_tables, stored
from quitanda.plans.identities import resolve_customer_identities
from quitanda.plans.loading import customer_hash, write_table
from quitanda.sources.conform import trusted_schema
from quitanda.sources.tables import PERSONAL_COLUMNS

PSEUDONYMS = "pseudonyms"


def purge_inactive_customers(customers: DataFrame, orders: DataFrame, cutoff: str) -> DataFrame:
    """Blank the personal data of customers without a sign of life since ``cutoff``, and mark them ``inativo``.

    A new account or an order of any status and version counts as a sign. Only the
    distinct customers of recent orders are looked up, so a customer with very many
    orders weighs no more than any other. Purging the result again changes nothing.
    """
    recent = orders.filter(F.col("data") >= F.lit(cutoff).cast("date")).select(F.col("cliente_id_hash").alias("_active")).distinct()
    away = F.col("_active").isNull() & (F.col("criado_em") < F.lit(cutoff).cast("timestamp_ntz"))
    personal = PERSONAL_COLUMNS["cliente_pii"]
    kept = [F.when(~F.col("inativo"), F.col(c)).alias(c) if c in personal else F.col(c) for c in trusted_schema("cliente_pii").names]
    return (customers.drop("inativo").join(recent, customer_hash() == F.col("_active"), "left")
            .withColumn("inativo", F.coalesce(away, F.lit(False))).select(*kept, "inativo"))


def _read(spark: SparkSession, layer: str, name: str) -> tuple[DataFrame, DataFrame]:
    """A table's accepted rows, and its rejected ones as kept in quarantine."""
    return (spark.read.parquet(f"{layer}/trusted/{name}").select(*trusted_schema(name).names),
            spark.read.parquet(f"{layer}/quarantine/{name}"))


def accounts_to_erase(customers: DataFrame, rejected: DataFrame, requests: DataFrame) -> DataFrame:
    """(cliente_id, _erased: its hash) of every account of the people behind ``requests``.

    Rejected rows count too: an account may hang together with another only through
    them. An account that was asked for is listed even if its row is gone, so that an
    erasure can be repeated after orders arrived late.
    """
    received = rejected.select(F.from_json("linha", "cliente_id string, cpf string, email string").alias("r")).select(
        F.col("r.cliente_id").try_cast("bigint").alias("cliente_id"), "r.cpf", "r.email")
    every = customers.select("cliente_id", "cpf", "email").unionByName(received).filter(F.col("cliente_id").isNotNull())
    people = stored(resolve_customer_identities(every), "people")
    asked = requests.select("cliente_id").filter(F.col("cliente_id").isNotNull())
    persons = people.join(asked, "cliente_id", "left_semi").select("id_pessoa").distinct()
    accounts = people.join(persons, "id_pessoa", "left_semi").select("cliente_id").union(asked).distinct()
    return stored(accounts.select("cliente_id", customer_hash().alias("_erased")), "erased-accounts")


@removes_intermediate_tables
def erase_customers(spark: SparkSession, layer: str, requests: DataFrame, dst: str) -> None:
    """Write the customers, orders and pseudonyms of ``layer`` to ``dst`` without the people in ``requests`` (cliente_id).

    All accounts of a person go, from accepted and quarantined rows. Their orders stay
    and lose the customer's hash, also in the quarantined row as received. No other table
    leads to a customer. The tables of ``layer`` stay as they are: remove them once
    readers have moved to the new ones.
    """
    customers, bad_customers = _read(spark, layer, "cliente_pii")
    orders, bad_orders = _read(spark, layer, "pedido")
    erased = accounts_to_erase(customers, bad_customers, requests)
    hashes, known = erased.select("_erased"), F.col("_erased").isNull()

    write_table(customers.join(erased, "cliente_id", "left_anti"), f"{dst}/trusted/cliente_pii", "cliente_pii")
    gone = erased.select(F.col("cliente_id").cast("string").alias("chave"))
    bad_customers.join(gone, "chave", "left_anti").select(bad_customers.columns).write.parquet(f"{dst}/quarantine/cliente_pii")

    anonymous = (orders.join(hashes, F.col("cliente_id_hash") == F.col("_erased"), "left")
                 .withColumn("cliente_id_hash", F.when(known, F.col("cliente_id_hash"))).select(orders.columns))
    write_table(anonymous, f"{dst}/trusted/pedido", "pedido")
    without = F.replace("linha", F.concat(F.lit('"'), "_erased", F.lit('"')), F.lit("null"))
    (bad_orders.join(hashes, F.get_json_object("linha", "$.cliente_id_hash") == F.col("_erased"), "left")
     .withColumn("linha", F.when(known, F.col("linha")).otherwise(without)).select(bad_orders.columns)
     .write.parquet(f"{dst}/quarantine/pedido"))

    pseudonyms = spark.read.parquet(f"{layer}/{PSEUDONYMS}")
    pseudonyms.join(erased, "cliente_id", "left_anti").select(pseudonyms.columns).write.parquet(f"{dst}/{PSEUDONYMS}")


def customers_and_orders_held(spark: SparkSession, layer: str) -> DataFrame:
    """Every customer and order in ``layer``, accepted or not, with the customer hash it leads to."""
    customers, bad_customers = _read(spark, layer, "cliente_pii")
    orders, bad_orders = _read(spark, layer, "pedido")
    held = F.get_json_object("linha", "$.cliente_id_hash")

    def rows(df: DataFrame, table: str, key: str, state: str, hashed: F.Column) -> DataFrame:
        return df.select(F.lit(table).alias("tabela"), F.col(key).cast("bigint").alias("chave"),
                         F.lit(state).alias("situacao"), hashed.alias("cliente_id_hash"))

    return (rows(customers, "cliente_pii", "cliente_id", "aceita", customer_hash())
            .union(rows(bad_customers, "cliente_pii", "chave", "rejeitada", customer_hash("chave")))
            .union(rows(orders, "pedido", "id", "aceita", F.col("cliente_id_hash")))
            .union(rows(bad_orders, "pedido", "chave", "rejeitada", held)))


# Reference SQL (DuckDB, over the raw tables).
PURGE_INACTIVE_CUSTOMERS_SQL = """
WITH a AS (SELECT *, criado_em < '2023-01-01' AND NOT EXISTS (
             SELECT 1 FROM pedido WHERE cliente_id_hash = sha256(CAST(cliente_id AS VARCHAR)) AND data >= '2023-01-01') AS inativo
           FROM cliente_pii)
SELECT cliente_id, CASE WHEN NOT inativo THEN nome_full END AS nome_full, CASE WHEN NOT inativo THEN cpf END AS cpf,
       CASE WHEN NOT inativo THEN email END AS email, CASE WHEN NOT inativo THEN telefone END AS telefone,
       CASE WHEN NOT inativo THEN endereco END AS endereco, criado_em, inativo FROM a"""
