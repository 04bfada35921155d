"""Trailing customers from stored summaries: exact for small groups, within 5% for all."""

from __future__ import annotations

import os
import tempfile

import pytest

from quitanda.plans import reach
from quitanda.sources.tables import Tables
from tests.conftest import duck

EXACT = """
WITH o AS (SELECT DISTINCT date_trunc('month', data)::DATE AS m, sgl_uf_entrega AS s, cliente_id_hash AS c
           FROM (SELECT * FROM pedido QUALIFY row_number() OVER (PARTITION BY id ORDER BY atualizado_em DESC) = 1)
           WHERE cliente_id_hash IS NOT NULL),
w AS (SELECT k.m, o.s, o.c FROM (SELECT DISTINCT m FROM o) k JOIN o ON o.m BETWEEN k.m - INTERVAL 11 MONTH AND k.m),
n AS (SELECT m, COUNT(DISTINCT c) AS n FROM w GROUP BY 1)
SELECT m, s, COUNT(DISTINCT c), any_value(n) FROM w JOIN n USING (m) GROUP BY 1, 2"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windows_come_from_summaries(spark, data_root, folder):
    folder, path = os.path.join(data_root, folder), f"{tempfile.mkdtemp(prefix='reach-')}/summaries"
    reach.store_customer_summaries(Tables(spark, folder).pedido, path)
    found = reach.customers_trailing_year(spark, path)
    assert "pedido" not in found._jdf.queryExecution().toString()
    got = {(r[0], r[1]): r[2:] for r in found.collect()}
    exact = {(m, s): n for m, s, *n in duck(folder).execute(EXACT).fetchall()}
    assert got.keys() == exact.keys()
    for key, numbers in exact.items():
        for estimate, truth in zip(got[key], numbers, strict=True):
            assert estimate == truth if truth < 100 else abs(estimate - truth) <= 0.05 * truth
