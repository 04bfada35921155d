"""Tiny hand-built retail tables for golden and planted-fault tests.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from quitanda.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2024, 1, 1, 8, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def golden_tables(spark) -> Tables:
    """Three brands (one without sales), three products, five orders over
    two months, ties in January and a month gap in February."""
    marca = frame(spark, "marca", [(1, "Alfa", T0, T0), (2, "Beta", T0, T0), (3, "Gama", T0, T0)])
    produto = frame(spark, "produto", [
        (10, 1, "Shoe", None, 1, "Footwear", T0, T0),
        (11, 1, "Sock", None, None, None, T0, T0),
        (20, 2, "Ball", None, 2, "Gear", T0, T0)])
    geografia = frame(spark, "geografia", [
        (1, "Sao Paulo", "SP", "Sudeste", None, None, None),
        (2, "Rio", "RJ", "Sudeste", None, None, None)])
    days = [dt.date(2024, 1, 15), dt.date(2024, 1, 20), dt.date(2024, 1, 25), dt.date(2024, 3, 5),
            dt.date(2024, 3, 9)]
    calendario = frame(spark, "calendario", [(d, d.year, d.month, d.day, None) for d in days])
    pedido = frame(spark, "pedido", [
        (100, days[0], "FINALIZADO", "SP", D("250.00"), "h1", 1, 1, None, D("0"), D("0"), T0, T0),
        (101, days[1], "CANCELADO", "RJ", D("100.00"), "h1", 2, 1, None, D("0"), D("0"), T0, T0),
        (102, days[2], "FINALIZADO", None, D("40.00"), "h1", None, 1, None, D("0"), D("0"), T0, T0),
        (103, days[3], "FINALIZADO", "SP", D("330.00"), "h1", 1, 1, None, D("0"), D("0"), T0, T0),
        (104, days[4], "FINALIZADO", "RJ", D("90.00"), "h1", 2, 1, None, D("0"), D("0"), T0, T0)])
    pedido_item = frame(spark, "pedido_item", [
        (1, 100, 10, "N", 2, D("100.00")), (2, 100, 20, "N", 2, D("25.00")),
        (3, 100, 11, "S", 1, D("10.00")), (4, 101, 10, "N", 1, D("100.00")),
        (5, 103, 10, "N", 3, D("110.00")), (6, 104, 10, "N", 1, D("90.00"))])
    meta = frame(spark, "meta", [(2024, 1, None, 1, D("1000.00")), (2024, 1, None, 2, D("0.00"))])
    return Tables(spark, None, marca=marca, produto=produto, geografia=geografia,
                  calendario=calendario, pedido=pedido, pedido_item=pedido_item, meta=meta)
