"""Hard negatives, whitening and licence scans against brute force and cases with a known result."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from opswatch.llm import hard_negatives, licenses, vector_search, whitening
from opswatch.llm.common import documents


def negatives_by_brute_force(ids, labels, whole, every):
    found = set()
    for i in np.flatnonzero(ids % every == 0):
        score = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            near = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            found |= {(int(ids[i]), int(ids[p]), rank, int(ids[j]), int(score[p]), int(score[j])) for rank, j in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("rows_per_block", [8_192, 300])
def test_hard_negatives_match_all_pairs(spark, sf001, monkeypatch, rows_per_block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", rows_per_block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", max(rows_per_block // 60, 7))
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").withColumn("label", F.col("vec_id") % 3)
    rows = vector_search.whole_numbers(vectors, keep=["label"]).toPandas()
    expected = negatives_by_brute_force(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.int64), 20)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 50


def test_table_scores_are_inner_products():
    draw = np.random.default_rng(1)
    for low, high in [(-3, 4), (0, 2), (-(2**20), 2**20), (-1, 0)]:
        rows, anchors = draw.integers(low, high, (70, 13)), draw.integers(low, high, (5, 13))
        assert (hard_negatives.scores(hard_negatives.bit_planes(rows), anchors) == rows @ anchors.T).all()


def test_hard_negatives_of_odd_rows(spark):
    # Scores with vector 0 are 65536 times the first component; 5 and 6 tie, 7 repeats, and the rest is unusable.
    rows = [(0, [1.0, 0.0], "a", 1), (1, [1.0, 1.0], "a", 1), (2, [0.96, 0.0], "b", 1), (3, [0.9, 0.0], None, 1), (4, [0.9, None], "b", 1), (5, [0.75, 0.0], "b", 1), (6, [0.75, 9.0], "c", 1)]
    rows += [(7, [0.5, 0.0], "b", 1), (7, [0.5, 0.0], "b", 1), (8, [0.4, 0.0], "b", 1), (None, [0.9, 0.0], "b", 1), (9, None, "b", 1), (10, [], "b", 1), (11, [0.9], "b", 1), (12, [0.9, float("nan")], "b", 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string, block int")
    found = [tuple(r) for r in hard_negatives.mine(vectors, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 5, 65536, 49152), (0, 1, 2, 6, 65536, 49152), (0, 1, 3, 7, 65536, 32768)]
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") == 0).collect() == []


def test_whitening_matches_numpy(spark, sf001):
    shifted = F.transform("vector", lambda x: x + 1_000_000)
    whole = vector_search.whole_numbers(spark.read.parquet(f"{sf001}/embeddings.parquet"), scale=64).withColumn("vector", shifted)
    rows = whole.orderBy("vec_id").toPandas()
    x = np.stack(rows["vector"].to_numpy()).astype(np.int64)
    n, centred = len(x), x - x.mean(axis=0)
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, :-33:-1] / np.sqrt(variance[:-33:-1])
    found = whitening.whiten(whole).orderBy("vec_id", "component").toPandas()
    assert np.abs(np.abs(found["whitened"].to_numpy().reshape(n, 32)) - np.abs(expected)).max() < 1e-6
    assert found["deviation"].tolist() == np.repeat(((n * x - x.sum(axis=0)) ** 2).sum(axis=1), 32).tolist()
    assert np.allclose(found["explained"][:32], variance[:-33:-1] / variance.sum()) and found["identity_error"].max() < 1e-9


def test_whitening_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 8)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    draw = np.random.default_rng(2).integers(-100, 100, (150, 3))
    found = whitening.whiten(spark.createDataFrame([(i, row) for i, row in enumerate(draw.tolist())], "vec_id long, vector array<long>")).toPandas()
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == (150, 3) and np.allclose(np.cov(table.T, bias=True), np.eye(3)) and found["identity_error"].max() < 1e-9


def test_whitening_of_odd_rows(spark):
    # The second dimension never varies; one row is repeated and one vector has another length.
    rows = [(1, [0, 5], 0), (2, [2, 5], 0), (2, [2, 5], 0), (None, [0, 5], 0), (3, None, 0), (4, [], 0), (5, [1, None], 0), (6, [7], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, index int")
    found = {(r["vec_id"], r["component"]): r for r in whitening.whiten(vectors).collect()}
    assert set(found) == {(i, c) for i in (1, 2, None) for c in (1, 2)} | {(6, 1)}
    assert abs(found[1, 1]["whitened"]) == pytest.approx(1) and found[1, 2]["whitened"] is None and found[6, 1]["whitened"] is None
    assert found[1, 1]["n"] == 4 and found[1, 1]["deviation"] == 16 and found[1, 1]["explained"] == pytest.approx(1)
    assert whitening.whiten(vectors.limit(0)).collect() == []


def test_base_licence_counts_match_brute_force(spark, sf001):
    docs = documents(spark, sf001)
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        places = [(i, label) for phrase, label in licenses.BASE.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        first, last = min(places, default=(None,))[0], max(places, default=(None,))[0]
        assert tuple(found[doc_id])[1:6] == (len(words), len(places), first, last, ",".join(sorted({label for _, label in places})))
    assert len(found) == docs.count()


def test_licence_expressions():
    assert licenses.evaluate(" MIT OR GPL-3.0-only AND Apache-2.0") == ({"mit", "gpl", "apache"}, licenses.NOTICE)
    assert licenses.evaluate("(MIT OR GPL-3.0-only) AND MPL-2.0") == ({"mit", "gpl", "mpl"}, licenses.WEAK)
    assert licenses.evaluate("GPL-2.0-or-later WITH Classpath-exception-2.0 AND ISC") == ({"gpl", "isc"}, licenses.WEAK)
    assert licenses.evaluate("MIT */ and more (") == ({"mit"}, licenses.NOTICE)
    assert licenses.evaluate("CC-BY-NC-4.0 or") == ({"cc-by-nc"}, licenses.RESTRICTED)
    assert licenses.evaluate("LicenseRef-own") == ({"other"}, licenses.RESTRICTED)
    assert licenses.evaluate("(MIT") is None and licenses.evaluate("") is None and licenses.evaluate("or MIT") is None
    assert licenses.evaluate("(" * 5_000 + "MIT" + ")" * 5_000) == ({"mit"}, licenses.NOTICE)


def test_licences_of_odd_texts(spark):
    # Made-up texts around licence notices.
    texts = [None, "", "The MIT\n  license, the mit-license", "GNU Lesser General Public License", "é SPDX-License-Identifier: Apache-2.0 OR MIT\nmore", "an SPDX license identifier is short", "Licensed under CC BY-NC 4.0.", "admit license", "x " * 200_000 + "Apache License"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    rows = [tuple(r)[1:] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    nothing = (0, None, None, "", "", 0.0)
    assert rows[:2] == [(0, *nothing)] * 2 and rows[5] == (6, *nothing) and rows[7] == (2, *nothing)
    assert rows[2] == (6, 2, 1, 4, "mit", "mit", 0.25)
    assert rows[3] == (5, 1, 2, 2, "gpl", "gpl,lgpl", 0.5)
    assert rows[4] == (10, 0, None, None, "", "apache,mit", 0.25)
    assert rows[6] == (7, 0, None, None, "", "cc-by-nc", 1.0)
    assert rows[8] == (200_002, 1, 200_000, 200_000, "apache", "apache", 0.25)
    assert licenses.scan_licenses(docs.limit(0)).collect() == []
