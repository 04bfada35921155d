"""Collapse re-sent and repeated rows into the rows a job should count.

Orders are re-sent with a newer ``atualizado_em``; the current order is the
id's latest version. Order lines and events may repeat exactly; a repeat
counts once. Both are one shuffle on the key, which later joins on that
key reuse instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | list[str], version: str = "atualizado_em",
                   ascending: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (least if ``ascending``).

    Rows that tie on key and version must be copies of one another, so any
    of them is the answer. The window partitions by key only, so a key's
    versions meet in one task and nothing else does.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = F.col(version).asc_nulls_last() if ascending else F.col(version).desc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_orders(pedido: DataFrame) -> DataFrame:
    """Each order id's latest ``atualizado_em`` version."""
    return latest_version(pedido, "id")


def distinct_lines(pedido_item: DataFrame, *columns: str) -> DataFrame:
    """Order lines with exact repeats counted once, clustered by ``id_pedido``.

    Lines sharing an id are copies, so a line's repeats all carry the same
    ``id_pedido``. Hash-partitioning on ``id_pedido`` first lets the
    de-duplication and the following join to orders use one shuffle of
    the largest table instead of two. With ``columns`` only ``id``,
    ``id_pedido`` and those columns are kept (and read): because a line id
    determines the whole row, the distinct projection equals the projection
    of the distinct rows.
    """
    if columns:
        keep = ["id", "id_pedido"] + [c for c in columns if c not in ("id", "id_pedido")]
        pedido_item = pedido_item.select(*keep)
    return pedido_item.repartition("id_pedido").distinct()


def live(flag: Column | str = "flg_cancelado") -> Column:
    """A live line has the cancel flag exactly 'N'."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return col == F.lit("N")


def month_start(date_col: str | Column) -> Column:
    """First day of the date's month, as a date."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(col, "month")
