"""Erased people leave no trace in stored tables. All people, numbers and addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from quitanda.plans import governance, privacy
from quitanda.plans.loading import customer_hash, load_trusted
from quitanda.sources.tables import Tables
from tests.fixtures import T0, frame

DAY = dt.date(2024, 1, 15)


def hashes(spark, *ids):
    return {r.id: r.h for r in spark.createDataFrame([(i,) for i in ids], "id long").select("id", customer_hash("id").alias("h")).collect()}


def texts_in(spark, folder):
    """Every row of every table below ``folder`` as text."""
    tables = {root for root, _, files in os.walk(folder) if any(f.endswith(".parquet") for f in files)}
    return "\n".join(r[0] for table in tables for r in spark.read.parquet(table).select(F.to_json(F.struct("*"))).collect())


def test_erasure_follows_a_person_through_all_tables(spark, tmp_path):
    h = hashes(spark, 1, 2, 3, 4, 99)
    # 1 and 2 share a tax number, 2 and 3 an address; 2 is rejected for the punctuation in its number.
    people = frame(spark, "cliente_pii", [
        (1, "Ana Um", "11122233344", None, None, None, T0), (2, "Ana Dois", "111.222.333-44", "Ana@x.test", None, None, T0),
        (3, "Ana Tres", None, " ana@x.test", None, None, T0), (4, "Rui", "99988877766", "rui@x.test", None, None, T0)])

    def order(i, who, state="SP"):
        return (i, DAY, "FINALIZADO", state, D("10.00"), who, None, 1, None, D("0"), D("0"), T0, T0)

    orders = frame(spark, "pedido", [order(10, h[1]), order(11, h[2]), order(12, h[3], "S1"), order(13, h[4]), order(14, None), order(15, h[4], "S1")])
    t = Tables(spark, None, cliente_pii=people, pedido=orders, calendario=frame(spark, "calendario", [(DAY, 2024, 1, 15, None)]))
    first, second, third = (str(tmp_path / n) for n in "abc")
    load_trusted(spark, t, first, T0, "tester", ["cliente_pii", "calendario", "pedido"])
    governance.pseudonymize(people).write.parquet(f"{first}/{privacy.PSEUDONYMS}")
    asked = spark.createDataFrame([(3,), (None,)], "cliente_id long")
    privacy.erase_customers(spark, first, asked, second)

    held = {(r.tabela, r.chave): (r.situacao, r.cliente_id_hash) for r in privacy.customers_and_orders_held(spark, second).collect()}
    assert held == {("cliente_pii", 4): ("aceita", h[4]), ("pedido", 10): ("aceita", None), ("pedido", 11): ("rejeitada", None),
                    ("pedido", 12): ("rejeitada", None), ("pedido", 13): ("aceita", h[4]), ("pedido", 14): ("aceita", None),
                    ("pedido", 15): ("rejeitada", h[4])}
    before, after = texts_in(spark, first), texts_in(spark, second)
    for trace in (h[1], h[2], h[3], "Ana", "x.test"):
        assert trace in before and (trace == "x.test" or trace not in after)
    privacy.erase_customers(spark, second, asked, third)
    assert sorted(texts_in(spark, third).split("\n")) == sorted(after.split("\n"))


def test_purge_keeps_active_customers_and_is_repeatable(spark):
    h = hashes(spark, 1, 2, 3)
    old, new = dt.datetime(2021, 5, 1), dt.datetime(2023, 1, 1)
    people = frame(spark, "cliente_pii", [(i, f"P{i}", " 1 ", None, "2", "{}", at) for i, at in ((1, old), (2, old), (3, new), (4, old))])
    orders = frame(spark, "pedido", [(i, day, "CANCELADO", "SP", D("1"), who, None, 1, None, D("0"), D("0"), T0, T0) for i, who, day in (
        (1, h[1], dt.date(2023, 1, 1)), (2, h[1], dt.date(2021, 6, 1)), (3, h[2], dt.date(2022, 12, 31)), (4, None, DAY))])
    once = privacy.purge_inactive_customers(people, orders, "2023-01-01")
    rows = {r.cliente_id: (r.nome_full, r.cpf, r.criado_em, r.inativo) for r in once.collect()}
    assert rows == {1: ("P1", " 1 ", old, False), 2: (None, None, old, True), 3: ("P3", " 1 ", new, False), 4: (None, None, old, True)}
    again = privacy.purge_inactive_customers(once, orders, "2023-01-01")
    assert sorted(again.collect()) == sorted(once.collect())
