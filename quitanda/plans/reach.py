"""Distinct customers over long periods, from small summaries that are stored once per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.operators.materialize import stored
from quitanda.operators.versions import current_orders, month_start

FEW = 100  # up to so many customers of a month and state are kept one by one
SKETCH_BITS = 14  # about 1% error
MONTHS = 12


def store_customer_summaries(pedido: DataFrame, path: str, few: int = FEW) -> None:
    """Write one row per month and delivery state: a sketch of its customers, and their hashes if they are few."""
    seen = stored(current_orders(pedido).filter(F.col("cliente_id_hash").isNotNull()).select(
        month_start("data").alias("mes_ano"), "sgl_uf_entrega", F.xxhash64("cliente_id_hash").alias("_customer")).distinct(), "month-customers")
    sizes = seen.groupBy("mes_ano", "sgl_uf_entrega").agg(
        F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("_customer", SKETCH_BITS).alias("resumo"))
    small = sizes.filter(F.col("_n") <= few).select(F.col("mes_ano").alias("_m"), F.col("sgl_uf_entrega").alias("_s"))
    same = (F.col("mes_ano") == F.col("_m")) & F.col("sgl_uf_entrega").eqNullSafe(F.col("_s"))
    listed = (seen.join(small, same).groupBy("_m", "_s").agg(F.collect_list("_customer").alias("clientes")))
    sizes.join(listed, same, "left").select("mes_ano", "sgl_uf_entrega", "resumo", "clientes").write.parquet(path)


def _customers() -> Column:
    """Customers of a group of summaries: exact if each lists its own, else estimated."""
    listed = F.size(F.array_distinct(F.flatten(F.collect_list("clientes"))))
    return F.when(F.count("clientes") == F.count(F.lit(1)), listed).otherwise(
        F.hll_sketch_estimate(F.hll_union_agg("resumo"))).cast("double")


def customers_trailing_year(spark: SparkSession, path: str, months: int = MONTHS) -> DataFrame:
    """Distinct customers of each month and the ``months`` - 1 before it, per state and nationwide.

    Reads only the summaries at ``path``. Each is counted into the months whose window it
    belongs to, so a customer of several months or states counts once.
    """
    summaries = spark.read.parquet(path)
    known = summaries.select("mes_ano").distinct()
    windows = (summaries.withColumn("mes_ano", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("mes_ano", i)))).join(F.broadcast(known), "mes_ano"))
    nation = windows.groupBy("mes_ano").agg(_customers().alias("clientes_12m_brasil"))
    return windows.groupBy("mes_ano", "sgl_uf_entrega").agg(_customers().alias("clientes_12m")).join(nation, "mes_ano").select(
        "mes_ano", "sgl_uf_entrega", "clientes_12m", "clientes_12m_brasil")
