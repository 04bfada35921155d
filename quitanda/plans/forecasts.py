"""Look ahead: brand sales of the coming year, and customers about to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.functions.money import money
from quitanda.operators.materialize import stored
from quitanda.operators.versions import current_orders, month_start
from quitanda.plans.dimensions import finalised_line_sales
from quitanda.sources.tables import Tables

HALF_LIFE = 24  # months after which a brand's sales weigh half as much in its share
GROWTH = (0.5, 2.0)  # bounds of the yearly growth that is carried forward

HORIZON = 90  # days ahead for which purchases are predicted
REHEARSALS = 4  # earlier periods of that length from which the rates are learnt
PRIOR = 10  # customers' worth of the overall rate in each group's rate


def monthly_brand_sales(t: Tables) -> DataFrame:
    """(id_marca, mes_ano, valor): finalised sales per brand and month."""
    products = t.produto.select(F.col("id").alias("id_produto"), "id_marca")
    by_product = (finalised_line_sales(t).groupBy("id_produto", month_start("data").alias("mes_ano"))
                  .agg(F.coalesce(F.sum("valor"), F.lit(0)).alias("valor")))
    return by_product.join(products, "id_produto").groupBy("id_marca", "mes_ano").agg(F.sum("valor").alias("valor"))


def forecast_year(sales: DataFrame, group: str, first: str) -> DataFrame:
    """Forecast ``valor`` of each ``group`` for the twelve months from ``first`` on, from the months before it.

    All groups together are forecast by last year's growth and the seasons of all whole
    years. Each group gets its share of that, in which recent months weigh more. So a
    group with few sales borrows its seasons from all others. Returns (group, mes_ano, previsto: double).
    """
    start = F.lit(first).cast("date")
    past = sales.filter(F.col("mes_ano") < start).select(
        group, F.col("valor").cast("double").alias("_v"), (F.months_between(start, "mes_ano") - 1).cast("int").alias("_ago"))
    weighted = F.sum(F.col("_v") * F.pow(F.lit(0.5), F.col("_ago") / HALF_LIFE))
    months = past.groupBy("_ago").agg(F.sum("_v").alias("_v"))
    years = months.agg(F.greatest(F.lit(1), F.floor((F.max("_ago") + 1) / 12)).alias("_years"), weighted.alias("_all"))
    whole = months.join(F.broadcast(years), F.col("_ago") < F.col("_years") * 12)

    def of_year(n: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.floor(F.col("_ago") / 12) == n, F.col("_v"))), F.lit(0.0))

    totals = whole.agg(F.sum("_v").alias("_sum"), of_year(0).alias("_last"), of_year(1).alias("_former"))
    growth = F.when(F.col("_former") > 0, F.greatest(F.lit(GROWTH[0]), F.least(F.lit(GROWTH[1]), F.col("_last") / F.col("_former")))).otherwise(1.0)
    season = (whole.groupBy((11 - F.col("_ago") % 12).alias("_ahead")).agg(F.sum("_v").alias("_season"))
              .crossJoin(F.broadcast(totals)).filter("_sum > 0")
              .select(F.add_months(start, F.col("_ahead")).alias("mes_ano"),
                      (F.col("_season") / F.col("_sum") * F.col("_last") * growth).alias("_total")))
    shares = (past.groupBy(group).agg(weighted.alias("_own")).crossJoin(F.broadcast(years)).filter("_all > 0")
              .select(group, (F.col("_own") / F.col("_all")).alias("_share")))
    # The seasons are twelve rows at most.
    return shares.crossJoin(F.broadcast(season)).select(
        group, "mes_ano", F.greatest(F.lit(0.0), F.col("_share") * F.col("_total")).alias("previsto"))


def brand_sales_forecast(t: Tables, first: str) -> DataFrame:
    """Forecast and actual sales of every brand in the twelve months from ``first`` on."""
    sales = stored(monthly_brand_sales(t), "brand-months").withColumnRenamed("id_marca", "_brand")
    expected = forecast_year(sales, "_brand", first)
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda n: F.add_months(F.lit(first).cast("date"), n)))
    grid = t.marca.select(F.col("id").alias("id_marca"), ahead.alias("mes_ano"))
    for part in (expected, sales):
        part = part.withColumnRenamed("mes_ano", "_month")
        grid = grid.join(part, (F.col("id_marca") == F.col("_brand")) & (F.col("mes_ano") == F.col("_month")), "left").drop("_brand", "_month")
    return grid.select("id_marca", "mes_ano", money(F.coalesce("previsto", F.lit(0.0))).alias("vlr_previsto"),
                       money(F.coalesce("valor", F.lit(0))).alias("vlr_realizado"))


def customer_purchase_propensity(pedido: DataFrame, as_of: str) -> DataFrame:
    """How likely each known customer is to buy within 90 days from ``as_of`` on, and whether they did.

    Customers are grouped by how often they bought in the last 90 days, in the rest of the
    year and before. A group's rate is how often such customers bought in the next 90 days
    when the same question is asked at four earlier dates. One pass over the orders counts for all dates.
    """
    orders = current_orders(pedido).filter((F.col("status") == "FINALIZADO") & F.col("cliente_id_hash").isNotNull())
    ago = F.datediff(F.lit(as_of).cast("date"), "data")

    def orders_between(low: int, high: int | None, asked: int) -> F.Column:
        since = ago - asked * HORIZON
        return F.count_if((since >= low) if high is None else since.between(low, high))

    asked = F.array(*[F.struct(F.lit(n).alias("_asked"), F.least(F.lit(5), orders_between(1, 90, n)).alias("_recent"),
                               F.least(F.lit(8), orders_between(91, 365, n)).alias("_year"),
                               F.ceil(F.least(F.lit(8), orders_between(366, None, n)) / 2).alias("_older"),
                               (orders_between(1 - HORIZON, 0, n) > 0).alias("comprou")) for n in range(REHEARSALS + 1)])
    habits = ["_recent", "_year", "_older"]
    customers = stored(orders.groupBy("cliente_id_hash").agg(asked.alias("_all")).select("cliente_id_hash", F.inline("_all"))
                       .filter("_recent + _year + _older > 0"), "customer-habits")
    learnt, bought = customers.filter("_asked > 0"), F.count_if("comprou")
    overall = learnt.agg(((bought + 1) / (F.count(F.lit(1)) + 2)).alias("_overall"))
    # Capped counts leave at most 270 groups.
    rates = learnt.groupBy(*habits).agg(bought.alias("_bought"), F.count(F.lit(1)).alias("_n"))
    return (customers.filter("_asked = 0").join(F.broadcast(rates), habits, "left").crossJoin(F.broadcast(overall)).select(
        "cliente_id_hash", ((F.coalesce("_bought", F.lit(0)) + PRIOR * F.col("_overall")) / (F.coalesce("_n", F.lit(0)) + PRIOR))
        .alias("prob_compra"), "comprou"))
