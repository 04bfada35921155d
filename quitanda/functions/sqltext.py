"""Building blocks for the reference SQL (DuckDB dialect) that tests compare
the Spark plans against.

Each query's reference SQL is a module-level constant beside the query's
code; these helpers keep the shared pieces (current orders, distinct lines,
exact rounding) written once.
"""

from __future__ import annotations

# Current orders (latest atualizado_em per id) and distinct order lines.
CURRENT_ORDERS = (
    "o AS (SELECT * FROM pedido "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY atualizado_em DESC) = 1)")
DISTINCT_LINES = "l AS (SELECT DISTINCT * FROM pedido_item)"
PRELUDE = f"WITH {CURRENT_ORDERS}, {DISTINCT_LINES}"


def month(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS DATE)"


def round_ratio(num: str, den: str, factor: int = 1, digits: int = 2) -> str:
    """round(factor * num / den, 2) half away from zero, in exact integer
    arithmetic; inputs have at most ``digits`` fractional digits."""
    n = f"CAST(({num}) * {10 ** digits} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** digits} AS HUGEINT)"
    h = f"((200 * {factor} * abs({n}) + abs({d})) // (2 * abs({d})))"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    return (f"(CASE WHEN {d} <> 0 THEN CAST(CAST({sign} * {h} AS DECIMAL(38,0)) "
            f"* CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) END)")


def percent(part: str, whole: str) -> str:
    return round_ratio(part, whole, 100)


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(20,2))"
