"""The unit-cost cascade, step by step, on made-up cost tables."""

from marginflow.operators import broadcast
from marginflow.operators.cost_tables import build_cost_tables
from marginflow.operators.costing import attach_costs, cost_lookups

from helpers import kit_lines, ledger, overrides, promo_row, promo_sheet

CASES = [
    # code, category, day, prime, unit cost, source
    ("brindesite-1", "Regular", 5, False, 0.0, "BRINDE"),
    ("c1", "Regular", 5, False, 4.0, "CT_CONFIRMADO"),
    ("C1", "Regular", 6, True, 7.0, "CT_PRIME"),
    ("C2", "Regular", 7, True, 90.0, "CT_PRIME"),
    ("C2", "Regular", 20, False, 90.0, "CT_CONFIRMADO"),
    ("k1", "Atacado", 9, False, 50.0, "PROMOMOS"),
    ("K1", "Kit/Duplinha", 11, False, 60.0, "CUSTO_KITS"),
    ("k1", "Kit/Duplinha", 11, False, 0.0, "SEM_CUSTO"),
    ("K1", "Regular", 9, False, 70.0, "ESTOQUE"),
    ("K0", "Atacado", 1, False, 0.0, "CUSTO_KITS"),
]


def test_cascade(spark):
    costs = build_cost_tables(
        ledger(spark, [("K1", "FATURAMENTO", "70,00", "1", "0", "B"), ("K0", "FATURAMENTO", "15,00", "1", "0", "B")]),
        kit_lines(spark, ["Código|Almoxarifado|Custo unit. líquido", 'K1|FATURAMENTO|"60,00"', "K0|FATURAMENTO|0"]),
        promo_sheet(spark, [promo_row("Código", "", ""), promo_row("K1", "8 a 10", "50"), promo_row("K1", "9", "40")]),
        overrides(spark, [("C1", "5", 4), ("C1", "forever", 7), ("C2", "6-7 Prime", 90), ("C2", "forever", 75)]),
    )
    lines = spark.createDataFrame([(i, c, cat, d, p) for i, (c, cat, d, p, _, _) in enumerate(CASES)],
                                  "seq int, sku string, category string, day int, is_prime boolean")
    got = attach_costs(lines, cost_lookups(costs)).orderBy("seq").collect()
    assert len(got) == len(CASES)
    assert [(float(r["unit_cost"]), r["cost_source"]) for r in got] == [(c, s) for *_, c, s in CASES]


def test_kit_file_dirty_header(spark):
    # Made-up kit file: byte-order mark and NUL in the header, quoted amounts, a repeated code.
    lines = kit_lines(spark, ["﻿Código\x00,Almoxarifado ,Custo unit. líquido",
                              'KIT-1 ,FATURAMENTO,"60,00"', "", 'KIT-2,AVARIA,"5,00"', 'KIT-1,FATURAMENTO,"61,50"'])
    costs = build_cost_tables(ledger(spark, []), lines, promo_sheet(spark, []), overrides(spark, []))
    assert {r["sku"]: float(r["unit_cost"]) for r in costs.kits.collect()} == {"KIT-1": 61.5}


def test_large_files_are_measured_before_a_join_shuffles(spark, tmp_path):
    spark.range(300_000).selectExpr("CAST(id AS string) AS code", "id AS cost").write.parquet(f"{tmp_path}/codes")
    codes = spark.read.parquet(f"{tmp_path}/codes")
    size = broadcast.measured_bytes(codes)
    assert 300_000 * 96 < size < 300_000 * 110
    assert broadcast.estimated_bytes(codes) * broadcast.MEMORY_PER_FILE_BYTE > size

    def is_broadcast(most: int) -> bool:
        plan = codes.alias("a").join(broadcast.bounded_broadcast(codes, most).alias("b"), "code")
        return "ResolvedHint" in plan._jdf.queryExecution().analyzed().toString()

    assert is_broadcast(size) and not is_broadcast(size - 1)
