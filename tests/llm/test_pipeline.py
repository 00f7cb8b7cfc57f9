"""The stages of the corpus pipeline together."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from opswatch.llm import packing
from opswatch.llm.common import documents, with_stored_order


def test_stored_order_is_that_of_writing(spark):
    folder = tempfile.mkdtemp(prefix="opswatch-order-")
    spark.range(1_000).select((999 - F.col("id")).alias("id"), F.lit(1).alias("row")).orderBy("id").write.mode("overwrite").parquet(folder)
    found = with_stored_order(spark.read.parquet(folder), "position").collect()
    assert len(found) == 1_000 and all(r["id"] == r["position"] for r in found)


def test_sequences_follow_the_training_order(spark, sf0001, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 20)
    folder = tempfile.mkdtemp(prefix="opswatch-mixed-")
    corpus_pipeline.mix_sources(spark, documents(spark, sf0001), sf0001).write.mode("overwrite").parquet(folder)
    mixed = spark.read.parquet(folder)
    place = {}
    for r in with_stored_order(mixed, "position").collect():
        place.setdefault(r["doc_id"], []).append(r["position"])
    once = [(place[r["doc_id"]][0], r["sequence"]) for r in corpus_pipeline.pack_sequences(spark, mixed, sf0001).collect() if len(place[r["doc_id"]]) == 1 and r["sequence"] is not None]
    assert len(once) > 50 and all(sequence >> 32 == position // 20 for position, sequence in once)


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001).toPandas()
    known = {r["doc_id"] for r in documents(spark, sf0001).collect()}
    assert set(packed["doc_id"]) <= known and len(set(packed["doc_id"])) > len(known) / 2
    assert packed.groupby("sequence")["size"].sum().max() <= packing.CAPACITY


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline_takes_odd_rows(spark, rows):
    # Made-up documents: nulls, empty and long texts, repeats, and clashing columns.
    prose = "the quiet house stands near old water and people walk home under green trees"
    docs = [(1, prose, "en", "a", 1, 0), (1, prose, "en", "a", 1, 0), (2, None, None, None, None, 0), (3, "", "en", "a", 0, 0), (None, prose + " now", "en", "b", 1, 0), (4, " ".join(f"{prose} {i}" for i in range(3_000)), "en", "b", 1, 0)]
    folder = tempfile.mkdtemp(prefix="opswatch-odd-")
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, position int")
    (table if rows == "odd" else table.limit(0)).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert found <= {1, 4, None} and (4 in found) == (rows == "odd")
