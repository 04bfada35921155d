"""The trusted load: nothing is lost, bad rows are quarantined with their
reasons, rejections cascade, and CSV extracts keep every value."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from quitanda.operators.parts import merge_into_parts, write_parts
from quitanda.plans import loading, quality
from quitanda.sources.conform import conform, read_csv
from quitanda.sources.tables import Tables
from tests.fixtures import T0, frame, golden_tables

AT = dt.datetime(2024, 6, 1, 12, 0)


def test_counts_add_up_and_quarantine_matches(spark, odd_dir):
    dst = tempfile.mkdtemp(prefix="load-")
    outcome = loading.load_trusted(spark, Tables(spark, odd_dir), dst, AT, "tester")
    quarantine = loading.read_quarantine(spark, dst)
    per_table = {r.tabela: r.n for r in quarantine.groupBy("tabela").agg(F.count("*").alias("n")).collect()}
    for row in outcome.collect():
        assert row.lidas == row.aceitas + row.rejeitadas + row.descartadas
        assert per_table.get(row.tabela, 0) == row.rejeitadas
        assert spark.read.parquet(f"{dst}/trusted/{row.tabela}").count() == row.aceitas
    log = spark.read.parquet(f"{dst}/log_ingestao").collect()
    assert {r.tabela for r in log} == {f"trusted.{n}" for n in loading.LOAD_ORDER}
    assert all(r.usuario == "tester" and r.data_ingestao == AT for r in log)


def _with_parents(spark):
    t = golden_tables(spark)
    categoria = frame(spark, "categoria", [
        (1, "Footwear", None, 1, None, True, T0, T0), (2, "Gear", None, 1, None, True, T0, T0),
        (3, "Deep", 2, 4, None, True, T0, T0), (4, "Under deep", 3, 3, None, True, T0, T0)])
    clientes = frame(spark, "cliente_pii", [(1, "Made-up Person", None, None, None, None, T0)])
    hash1 = spark.range(1).select(F.sha2(F.lit("1"), 256)).first()[0]
    pedido = t.pedido.withColumn("cliente_id_hash", F.lit(hash1))
    return t.replace(categoria=categoria, cliente_pii=clientes, pedido=pedido)


def test_planted_faults_are_quarantined_with_reasons(spark):
    t = _with_parents(spark)
    lines = t.pedido_item.unionByName(frame(spark, "pedido_item", [(99, 999, 10, "N", 1, D("1.00"))]))
    products = t.produto.unionByName(frame(spark, "produto", [
        (12, None, "Cap", None, None, None, T0, T0), (13, 1, "Hat", None, 4, None, T0, T0)]))
    orders = t.pedido.unionByName(t.pedido.filter("id = 100").withColumn("sgl_uf_entrega", F.lit("sp"))
                                  .withColumn("id", F.lit(105).cast("bigint")))
    meta = t.meta.unionByName(t.meta.filter("id_marca = 1").withColumn("vlr_meta", F.lit(D("5"))))
    bad = t.replace(pedido_item=lines, produto=products, pedido=orders, meta=meta)
    dst = tempfile.mkdtemp(prefix="load-")
    loading.load_trusted(spark, bad, dst, AT, "tester")
    rows = loading.read_quarantine(spark, dst).collect()
    reasons = {(r.tabela, r.chave): list(r.motivos) for r in rows}
    assert reasons[("pedido_item", "99")] == ["foreign_key:pedido"]
    assert reasons[("produto", "12")] == ["not_null:id_marca"]
    assert reasons[("categoria", "3")] == ["range:nivel"]
    assert reasons[("categoria", "4")] == ["foreign_key:categoria"]
    assert reasons[("produto", "13")] == ["foreign_key:categoria"]
    assert reasons[("pedido", "105")] == ["pattern:sgl_uf_entrega"]
    assert reasons[("meta", "2024|1|1")] == ["duplicate_key"]
    assert len(rows) == 8 and sum(r.tabela == "meta" for r in rows) == 2


def test_csv_round_trip_keeps_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "cliente_pii.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up customer rows; headers reordered against the schema.
        fh.write('cpf,cliente_id,nome_full,email,telefone,endereco,criado_em\n')
        fh.write('01234567890,7,"Ana ""Aninha"" Souza",ana@example.com,,"{""uf"": ""SP""}",2024-01-02 03:04:05\n')
    df = conform(read_csv(spark, path), "cliente_pii", AT)
    row = df.first()
    assert (row.cliente_id, row.cpf, row.nome_full, row.telefone, row.endereco) == \
        (7, "01234567890", 'Ana "Aninha" Souza', None, '{"uf": "SP"}')
    assert row.criado_em == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_absent_columns_take_defaults_and_blank_cells_stay_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    no_flag = os.path.join(folder, "a.csv")
    with open(no_flag, "w") as fh:
        fh.write("id,id_pedido,id_produto,qtd_produto,vlr_unitario\n1,2,3,4,5.50\n")
    blank = os.path.join(folder, "b.csv")
    with open(blank, "w") as fh:
        fh.write("id,id_pedido,id_produto,flg_cancelado,qtd_produto,vlr_unitario\n1,2,3,,4,5.50\n")
    assert conform(read_csv(spark, no_flag), "pedido_item", AT).first().flg_cancelado == "N"
    assert conform(read_csv(spark, blank), "pedido_item", AT).first().flg_cancelado is None
    meta = spark.createDataFrame([(2024, 1, 1, D("10.00"))], "ano int, mes int, id_marca long, vlr_meta decimal(12,2)")
    conformed = conform(meta, "meta", AT).first()
    assert conformed.valor == D("10.00") and conformed.criado_em == AT


def test_labels_fill_only_missing_unless_overwritten(spark):
    cal = frame(spark, "calendario", [(dt.date(2024, 1, 1), 2024, 1, 1, None),
                                      (dt.date(2024, 3, 2), 2024, 3, 2, "kept as stored")])
    filled = {r.data: r.descricao for r in loading.fill_calendar_labels(cal).collect()}
    assert filled[dt.date(2024, 1, 1)] == "Segunda-feira, 01 Janeiro 2024"
    assert filled[dt.date(2024, 3, 2)] == "kept as stored"
    redone = {r.data: r.descricao for r in loading.fill_calendar_labels(cal, overwrite=True).collect()}
    assert redone[dt.date(2024, 3, 2)] == "Sábado, 02 Março 2024"


def _delivery(t, folder, **changed):
    for name in loading.LOAD_ORDER:
        frame_ = changed.get(name, t.get(name))
        if frame_ is not None:
            frame_.write.parquet(f"{folder}/{name}.parquet")


def test_load_fills_columns_that_files_lack(spark):
    folder, dst = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="load-")
    t = _with_parents(spark)
    _delivery(t, folder, pedido_item=t.pedido_item.drop("flg_cancelado"), pedido=t.pedido.drop("status"),
              meta=t.meta.withColumnRenamed("vlr_meta", "valor"),
              produto=t.produto.withColumnRenamed("id_marca", "idMarca"))
    loading.load_trusted(spark, Tables(spark, folder), dst, AT, "tester")

    def stored(name, column):
        return {r[0] for r in spark.read.parquet(f"{dst}/trusted/{name}").select(column).collect()}
    assert stored("pedido_item", "flg_cancelado") == {"N"}
    assert stored("pedido", "status") == {"FINALIZADO"}
    assert stored("meta", "valor") == {D("1000.00"), D("0.00")}
    assert stored("produto", "id_marca") == {1, 2}


def test_orders_without_times_and_numbers_written_differently_load(spark):
    folder, dst = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="load-")
    t = _with_parents(spark)
    orders = t.pedido.dropDuplicates(["id"]).drop("atualizado_em", "criado_em")
    lines = t.pedido_item.select(*(F.col(c).cast("string").alias(c) for c in t.pedido_item.columns))
    _delivery(t, folder, pedido=orders, pedido_item=lines.unionByName(lines.withColumn("id", F.concat(F.lit("0"), "id"))))
    counts = {r.tabela: r for r in loading.load_trusted(spark, Tables(spark, folder), dst, AT, "tester").collect()}
    assert counts["pedido"].aceitas > 0 and counts["pedido"].descartadas == 0
    assert {r[0] for r in spark.read.parquet(f"{dst}/trusted/pedido").select("atualizado_em").collect()} == {AT}
    plain = tempfile.mkdtemp(prefix="load-")
    once = {r.tabela: r for r in loading.load_trusted(spark, t, plain, AT, "tester").collect()}
    assert counts["pedido_item"].aceitas == once["pedido_item"].aceitas > 0


def test_merge_rewrites_only_the_parts_it_touches(spark):
    path = f"{tempfile.mkdtemp(prefix='parts-')}/orders"
    table = spark.range(40).selectExpr("id", "'old' AS status")
    write_parts(table, path, "id", 10)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/*.parquet")}
    merge_into_parts(spark.createDataFrame([(13, "new"), (40, "new")], "id long, status string"), path, "id", 10)
    after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/*.parquet")}
    same = {f for f in before if after.get(f) == before[f]}
    assert {os.path.basename(os.path.dirname(f)) for f in same} == {"faixa=0", "faixa=2", "faixa=3"}
    rows = {r.id: r.status for r in spark.read.parquet(path).collect()}
    assert rows == {i: "new" if i in (13, 40) else "old" for i in range(41)} and spark.read.parquet(path).count() == 41


def test_missing_file_is_reported_and_skipped(spark):
    folder, dst = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="load-")
    t = _with_parents(spark)
    for name in loading.LOAD_ORDER:
        if name != "meta":
            t.get(name).write.options(header=True, escape='"').csv(f"{folder}/{name}.csv")
    with pytest.warns(UserWarning, match="no file for table meta"):
        rows = {r.tabela: r for r in loading.load_extracts(spark, Tables(spark, folder), dst, AT, "tester").collect()}
    assert {n for n, r in rows.items() if r.situacao == "ausente"} == {"meta", "geografia"}
    assert rows["meta"].lidas == 0 and rows["marca"].aceitas == 3


def test_long_values_are_quarantined(spark):
    t = _with_parents(spark)
    # Made-up customers; the second one's number has marks and is too long.
    clients = frame(spark, "cliente_pii", [(1, "A", "01234567890", None, None, None, T0),
                                           (2, "B", "012.345.678-90", None, None, None, T0)])
    dst = tempfile.mkdtemp(prefix="load-")
    loading.load_trusted(spark, t.replace(cliente_pii=clients), dst, AT, "tester", ["cliente_pii"])
    assert [(r.chave, list(r.motivos)) for r in loading.read_quarantine(spark, dst, ["cliente_pii"]).collect()] == [
        ("2", ["length:cpf"])]


def test_load_reads_the_lines_once_and_writes_json_for_rejected_rows_only(spark, small_dir):
    t = Tables(spark, small_dir)
    parents = {n: loading.tag_table(t.get(n), n, {}, AT) for n in ("produto", "pedido")}
    table = loading.tag_table(t.pedido_item, "pedido_item", parents, AT)
    assert "pedido_item.parquet" not in table._jdf.queryExecution().executedPlan().toString()
    rows = table.groupBy(F.size("motivos") > 0, F.col(loading.ROW_JSON).isNotNull()).count().collect()
    assert {(r[0], r[1]) for r in rows} <= {(True, True), (False, False)}


def test_later_extract_is_appended_once(spark):
    t = _with_parents(spark)
    dst = tempfile.mkdtemp(prefix="load-")
    loading.load_trusted(spark, t, dst, AT, "tester")
    later = dt.datetime(2024, 4, 1)
    base = t.pedido.filter("id IN (100, 101)")
    orders = (base.filter("id = 100").withColumns({"atualizado_em": F.lit("2024-04-01").cast("timestamp_ntz"),
                                                   "status": F.lit("CANCELADO")})
              .unionByName(base.filter("id = 101"))  # stored already
              .unionByName(base.filter("id = 101").withColumn("id", F.lit(200).cast("bigint")))
              .unionByName(base.filter("id = 101").withColumns({"id": F.lit(201).cast("bigint"), "sgl_uf_entrega": F.lit("x1")})))
    lines = frame(spark, "pedido_item", [
        (1, 100, 10, "N", 2, D("100.00")), (50, 103, 10, "N", 1, D("1.00")), (51, 200, 10, "N", 1, D("1.00")),
        (51, 200, 10, "N", 1, D("1.00")), (52, 201, 10, "N", 1, D("1.00"))])
    extract = t.replace(pedido=orders, pedido_item=lines)
    counts = {r.tabela: tuple(r)[1:] for r in loading.append_extract(spark, extract, dst, AT, "tester").collect()}
    assert counts == {"pedido": (4, 1, 1, 1, 1, 6), "pedido_item": (5, 2, 0, 1, 2, 8)}
    stored = spark.read.parquet(f"{dst}/trusted/pedido")
    assert not quality.check_unique_keys(t.replace(pedido=stored)).filter("target = 'pedido.id' AND observed > 0").count()
    current = {r.id: r for r in stored.collect()}
    assert stored.count() == len(current) == 6 and (current[100].status, current[100].atualizado_em) == ("CANCELADO", later)
    again = {r.tabela: tuple(r)[1:] for r in loading.append_extract(spark, extract, dst, AT, "tester").collect()}
    assert again == {"pedido": (4, 0, 0, 1, 3, 6), "pedido_item": (5, 0, 0, 1, 4, 8)}


def test_lines_without_ids_get_new_ones(spark):
    path = f"{tempfile.mkdtemp(prefix='lines-')}/pedido_item"
    frame(spark, "pedido_item", [(7, 1, 1, "N", 1, D("1.00"))]).write.parquet(path)
    twins = frame(spark, "pedido_item", [(None, 2, 1, "N", 1, D("1.00"))] * 3)
    new = [r.id for r in loading.add_lines_without_ids(twins, path).collect()]
    assert len(set(new)) == 3 and min(new) > 7 and spark.read.parquet(path).count() == 4
