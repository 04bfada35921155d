"""Find the customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.operators.components import connected_components
from quitanda.operators.materialize import stored


def identifiers(customers: DataFrame) -> DataFrame:
    """(cliente_id, identifier): each account's tax number and e-mail address in one spelling.

    A tax number counts if it has eleven digits, whatever stands between them; an
    address counts unless it is blank. Only hashes leave the customer table.
    """
    digits = F.regexp_replace("cpf", "[^0-9]", "")
    email = F.lower(F.trim("email"))
    known = F.array(F.when(F.length(digits) == 11, F.concat(F.lit("cpf:"), digits)),
                    F.when(email != "", F.concat(F.lit("email:"), email)))
    return (customers.select("cliente_id", F.explode(known).alias("_known")).filter(F.col("_known").isNotNull())
            .select("cliente_id", F.sha2("_known", 256).alias("identifier")))


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """The person behind each account: accounts linked by a shared identifier, directly or in a chain.

    Every account is linked to the smallest one with the same identifier, so an
    address that many accounts share costs one link for each, not one for each pair.
    A person is named by their smallest account. Unlinked accounts are people of their own.
    """
    held = stored(identifiers(customers), "customer-identifiers")
    first = held.groupBy("identifier").agg(F.min("cliente_id").alias("b"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    links = held.join(first, "identifier").select(F.col("cliente_id").alias("a"), "b")
    people = connected_components(links)
    named = (customers.select("cliente_id").distinct()
             .join(people.withColumnRenamed("node", "cliente_id"), "cliente_id", "left")
             .select("cliente_id", F.coalesce("root", "cliente_id").alias("id_pessoa")))
    return named.join(named.groupBy("id_pessoa").agg(F.count(F.lit(1)).alias("qtd_contas")), "id_pessoa").select(
        "cliente_id", "id_pessoa", "qtd_contas")


# Reference SQL (DuckDB, over the raw tables).
RESOLVE_CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE i AS (
  SELECT cliente_id AS c, 'c' || regexp_replace(cpf, '[^0-9]', '', 'g') AS k FROM cliente_pii
  WHERE length(regexp_replace(cpf, '[^0-9]', '', 'g')) = 11
  UNION ALL SELECT cliente_id, 'e' || lower(trim(email)) FROM cliente_pii WHERE trim(email) <> ''),
e AS (SELECT DISTINCT x.c AS a, y.c AS b FROM i x JOIN i y ON x.k = y.k AND x.c <> y.c),
w(c, r) AS (SELECT cliente_id, cliente_id FROM cliente_pii UNION SELECT e.b, w.r FROM w JOIN e ON e.a = w.c),
p AS (SELECT c, MIN(r) AS r FROM w GROUP BY 1)
SELECT c AS cliente_id, r AS id_pessoa, COUNT(*) OVER (PARTITION BY r) AS qtd_contas FROM p"""
