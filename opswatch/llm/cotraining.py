"""Document quality by co-training: two classifiers that see different things teach each other.

One classifier sees the text, its words and word pairs as well as their
outlines, the other what is known about the page: source,
language, length and layout.  Both start from the labelled documents.  In each
round, every unlabelled document that one of them is sure about becomes a
training example for the other.  In the end labelled documents that neither has
learnt from calibrate both opinions and combine them to one score.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opswatch.llm.common import saved

ROUNDS = 2
SURE = 0.98
# At most this many labels are used, those with the least hashes, so that they can be sent to every task.
MOST_LABELS = 200_000
# Text features: shares of word shapes, words and word pairs, hashed, and statistics of the words.
SHAPES, NAMES = 48, 24
WORDS, PAIRS = 512, 512
REPEATED = re.compile(r"(.)\1+")
SHAPE_OF = {**{c: "a" for c in "abcdefghijklmnopqrstuvwxyz"}, **{c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}, **{c: "9" for c in "0123456789"}}


def shape(word: str) -> int:
    """The slot of a word's outline: runs of small letters, capitals, digits and single signs."""
    marks = "".join(SHAPE_OF.get(c) or ("a" if c.islower() else "A" if c.isupper() else c) for c in word)
    return zlib.crc32(REPEATED.sub(r"\1", marks).encode("utf-8", "replace")) % SHAPES


def codes(word: str) -> tuple[int, int]:
    """The slot of a word's outline and a hash of the word itself."""
    return shape(word), zlib.crc32(word.encode("utf-8", "replace"))


def spread(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Square roots of the shares of hashes in each slot, so that common words don't outweigh the others."""
    mixed = (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return np.sqrt(np.bincount((mixed % np.uint64(slots)).astype(np.int64), minlength=slots) / max(len(hashes), 1))


def text_features(text: str | None, known: dict[str, tuple[int, int]]) -> np.ndarray:
    words = (text or "").split()
    out = np.zeros(SHAPES + 4 + WORDS + PAIRS, np.float32)
    if words:
        found = np.array([known[w] if w in known else known.setdefault(w, codes(w)) for w in words], np.int64)
        hashes = found[:, 1].astype(np.uint64)
        out[:SHAPES] = np.bincount(found[:, 0], minlength=SHAPES) / len(words)
        out[SHAPES] = len(set(words)) / len(words)
        out[SHAPES + 1] = (hashes[1:] == hashes[:-1]).sum() / len(words)
        out[SHAPES + 2] = min(len(text) / len(words), 50) / 50
        out[SHAPES + 3] = 1 / len(words)
        out[SHAPES + 4 : SHAPES + 4 + WORDS] = spread(hashes, WORDS)
        out[SHAPES + 4 + WORDS :] = spread(hashes[:-1] * np.uint64(1_000_003) + hashes[1:], PAIRS)
    return out


def content_view(text: Column) -> Column:
    """Text features in steps of 1/127, which take a quarter of the room of floating-point numbers."""

    @F.pandas_udf("array<tinyint>")
    def features(texts: pd.Series) -> pd.Series:
        known: dict[str, tuple[int, int]] = {}
        found = []
        for text in texts:
            if len(known) > 300_000:
                known.clear()
            found.append(np.rint(text_features(text, known) * 127).astype(np.int8))
        return pd.Series(found, dtype=object)

    return features(text)


def page_view(text: Column, source: Column, lang: Column) -> Column:
    """Hashed source and language, and the page's length and layout."""
    length, lines = F.length(F.coalesce(text, F.lit(""))), F.size(F.split(F.coalesce(text, F.lit("")), "\n"))
    slot = lambda column, salt: F.pmod(F.xxhash64(F.coalesce(column.cast("string"), F.lit("")), F.lit(salt)), F.lit(NAMES))
    named = F.transform(F.sequence(F.lit(0), F.lit(NAMES - 1)), lambda i: ((slot(source, 1) == i).cast("int") + (slot(lang, 2) == i).cast("int")).cast("float"))
    return F.concat(named, F.array(F.log1p(length), F.log1p(lines), F.log1p(length / lines)).cast("array<float>"))


def fit(examples: DataFrame, features: str) -> LogisticRegressionModel:
    learner = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001)
    return learner.fit(examples.select(array_to_vector(F.col(features).cast("array<double>")).alias("features"), F.col("label").cast("double")))


def with_chance(rows: DataFrame, model: LogisticRegressionModel, features: str, name: str) -> DataFrame:
    """Add the model's probability that a document is good."""
    scored = model.transform(rows.withColumn("features", array_to_vector(F.col(features).cast("array<double>"))))
    return scored.withColumn(name, vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def logit(chance: str) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col(chance)))
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, sure: float = SURE) -> DataFrame:
    """Score all documents (doc_id, text, source, lang) from the labels (doc_id, quality 0 or 1).

    Returns one row for each document: doc_id, content_score and page_score
    (each view's own probability that the document is good), score (both,
    calibrated and combined) and kept (a score of at least one half).  All
    documents take part; beyond MOST_LABELS labels the others count as
    unlabelled.  Null texts, sources and languages count as empty ones.  A
    document with both labels counts as good.  If the labels to learn from, or
    the quarter held back to calibrate, lack a class, every score is the share
    of good labels, or one half without labels.
    Further columns are ignored.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("label"))
    known = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(MOST_LABELS))
    # Labels join the documents before the features are made, which are never shuffled.
    texts = docs.select("doc_id", "text", "source", "lang").join(known, F.col("doc_id") == F.col("id"), "left")
    rows = saved(texts.select("doc_id", "label", content_view(F.col("text")).alias("content"), page_view(F.col("text"), F.col("source"), F.col("lang")).alias("page")))
    held = F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(4)) == 0
    labelled, calibration = rows.where(F.col("label").isNotNull() & ~held), rows.where(F.col("label").isNotNull() & held)
    classes = labelled.agg(F.count_distinct("label"), F.avg("label")).first()
    if classes[0] < 2 or calibration.agg(F.count_distinct("label")).first()[0] < 2:
        share = F.lit(0.5 if classes[1] is None else float(classes[1]))
        return rows.select("doc_id", share.alias("content_score"), share.alias("page_score"), share.alias("score"), (share >= 0.5).alias("kept"))
    content, page = fit(labelled, "content"), fit(labelled, "page")
    for _ in range(rounds):
        guessed = with_chance(with_chance(rows.where("label is null"), content, "content", "by_content"), page, "page", "by_page")
        certain = lambda p: guessed.where((F.col(p) >= sure) | (F.col(p) <= 1 - sure)).withColumn("label", (F.col(p) >= 0.5).cast("int"))
        for_content, for_page = (labelled.select("content", "page", "label").union(certain(p).select("content", "page", "label")) for p in ("by_page", "by_content"))
        content, page = fit(for_content, "content"), fit(for_page, "page")
    score = lambda part: with_chance(with_chance(part, content, "content", "content_score"), page, "page", "page_score").withColumn("opinions", F.array(logit("content_score"), logit("page_score")))
    return with_chance(score(rows), fit(score(calibration), "opinions"), "opinions", "score").select(
        "doc_id", "content_score", "page_score", "score", (F.col("score") >= 0.5).alias("kept")
    )
