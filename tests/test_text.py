"""Name and message normalization, namesakes and message search."""

from __future__ import annotations

from pixledger.functions.text import normalize_text, normalized_col
from pixledger.plans import activity
from tests.golden import golden_sources


def test_normalization_laws():
    assert normalize_text("Café  Sol ") == normalize_text("CAFE SOL") == "cafe sol"
    assert normalize_text("\tAçougue Boa   Vista\n") == "acougue boa vista"
    assert normalize_text("Pão 🍞 & Cia!") == "pao 🍞 & cia!"
    keycap = "1" + chr(0xFE0F) + chr(0x20E3)  # an emoji of three characters, the first a digit
    assert normalize_text(keycap) == keycap
    assert normalize_text("   ") == ""
    assert normalize_text(None) is None


def test_column_and_function_agree(spark):
    texts = [None, "", " ", "  A  b ", "É  b", *(f" X{chr(c)}{chr(c)}y{chr(c)}" for c in range(1, 256))]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", normalized_col("t").alias("n")).collect()
    assert [r for r in rows if r.n != normalize_text(r.t)] == []


def test_namesake_groups(spark):
    merchants = [(1, "Café  Sol ", "ATIVO"), (2, "CAFE SOL", "ATIVO"), (3, "Cafe Sol", "ATIVO"),
                 (4, "Cafe Sol", "INATIVO"), (5, "Outra", "ATIVO"), (6, None, "ATIVO"), (7, None, None)]
    src = golden_sources(spark, merchants=merchants)
    got = [tuple(r) for r in activity.namesake_groups(src).collect()]
    assert got == [("cafe sol", 4, [1, 2, 3, 4], ["CAFE SOL", "Cafe Sol", "Café  Sol "], True)]


def test_message_search_ignores_case_accents_and_spacing(spark):
    charges = [(1, "2024-03-01 00:00:00", None, "ATIVA", "1.00", "0.01", "0.99")] * 5
    src = golden_sources(spark, charges=charges)
    # Made-up payer messages for the test.
    messages = ["Referente ao PEDIDO 123", "  pédido   urgente ", "sem relação", None, "pedi do"]
    from pyspark.sql import functions as F
    charges_df = src.charges.withColumn(
        "payer_message", F.element_at(F.array(*[F.lit(m) for m in messages]), (F.col("charge_id") - 999).cast("int")))
    src = src.replace(charges=charges_df)
    hits = sorted(r.charge_id for r in activity.message_search(src, "Pedido").collect())
    assert hits == [1000, 1001]
    assert sorted(r.charge_id for r in activity.message_search(src, "  PÉDIDO ").collect()) == hits
    assert activity.message_search(src, "   ").count() == 0
