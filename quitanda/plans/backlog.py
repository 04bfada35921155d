"""Orders that stay in one status for long, counted for every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quitanda.operators.materialize import stored
from quitanda.plans.dimensions import STATUS_HISTORY_SQL, status_history

WAIT_DAYS = 7


def status_backlog(events: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Orders per day and status that at midnight had been in it for more than ``wait_days`` days.

    Each stay in a status adds one on the first such day and takes one away on the day
    after the last. These changes are summed per day and status, and a running sum
    gives the count. So no row is made for each order and day. A stay without end
    counts up to the day of the latest event.
    """
    begin, end = F.col("data_mudanca"), F.lead("data_mudanca").over(Window.partitionBy("id_pedido").orderBy("data_mudanca", "id"))
    stays = status_history(events).select(F.col("status_novo").alias("status"), begin.alias("_begin"), end.alias("_end"))
    last = events.agg(F.date_add(F.to_date(F.max("ts_evento")), 1).alias("_last"))
    # A stay that ends at midnight does not count on that day any more.
    days = stays.crossJoin(F.broadcast(last)).select(
        "status", F.date_add(F.to_date("_begin"), wait_days + 1).alias("_from"),
        F.least("_last", F.date_add(F.to_date(F.col("_end") - F.expr("INTERVAL 1 MICROSECOND")), 1)).alias("_to"))
    steps = F.explode(F.array(F.struct(F.col("_from").alias("dia"), F.lit(1).alias("step")),
                              F.struct(F.col("_to").alias("dia"), F.lit(-1).alias("step")))).alias("s")
    daily = stored(days.filter("_from < _to").select("status", steps).groupBy("status", "s.dia").agg(F.sum("s.step").alias("step")), "status-steps")
    order = Window.partitionBy("status").orderBy("dia")
    level = daily.select("status", "dia", F.sum("step").over(order).alias("qtd_pedidos"), F.lead("dia").over(order).alias("_next"))
    return level.filter("qtd_pedidos > 0").select(
        F.explode(F.sequence("dia", F.date_sub("_next", 1))).alias("dia"), "status", "qtd_pedidos")


# Reference SQL (DuckDB, over the raw tables).
STATUS_BACKLOG_SQL = f"""
WITH s AS (SELECT status_novo AS status, data_mudanca AS b,
                  lead(data_mudanca) OVER (PARTITION BY id_pedido ORDER BY data_mudanca, id) AS e FROM ({STATUS_HISTORY_SQL})),
d AS (SELECT unnest(generate_series(MIN(ts_evento)::DATE, MAX(ts_evento)::DATE, INTERVAL 1 DAY)) AS dia FROM pedido_status_evento)
SELECT dia::DATE AS dia, status, COUNT(*) AS qtd_pedidos
FROM d JOIN s ON s.b < dia - INTERVAL {WAIT_DAYS} DAY AND (s.e IS NULL OR s.e > dia) GROUP BY ALL"""
