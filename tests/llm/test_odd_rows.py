"""Every operator gives a defined result for unusual rows and for no rows."""

from __future__ import annotations

import random

import pytest

from opswatch.llm import cotraining, curriculum, language, line_dedup, near_duplicates, packing, pseudonyms, quality_rules

# The corpora below are made up.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = {"en": "the house stands near water and old trees grow there while people walk home", "fr": "la maison est près de eau et les vieux arbres poussent pendant que nous marchons"}


def prose(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY[lang].split()) + draw.choice(["", "", "s", "er"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, ties, repeated rows and clashing extra columns."""
    rows = [
        (1, prose(1, 60), "en", "a", 1),
        (1, prose(1, 60), "en", "a", 1),
        (2, prose(1, 60) + " end", "en", None, None),
        (3, None, None, "b", 0),
        (4, "", "fr", "b", 0),
        (5, " \n\t \n", "fr", "b", 5),
        (6, prose(6, 30_000), "en", "a", 9),
        (7, prose(7, 50, "fr") + "\n" + prose(8, 5), "fr", "c", 9),
        (8, "x" * 50_000, None, "c", 9),
        (None, prose(9, 40), "en", "a", 9),
        *[(i, prose(i, 50, "fr"), "fr", "c", 9) for i in (20, 21, 22)],
        (10, "12345 67890 !!! ½ ²", "en", "", 9),
    ]
    clash = ["size", "line", "token", "score", "label", "row", "position", "replaced", "removed_lines", "found_values", "id", "kept"]
    return spark.createDataFrame([r + (0,) * len(clash) for r in rows], SCHEMA + "".join(f", {c} int" for c in clash))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 1, 0), (7, 1, 1), (10, 0, 0), (None, 1, None), (3, None, 0), (99, 1, 0)], "doc_id long, quality int, toxic int")


PER_ROW = {
    "language": lambda docs, labels: language.identify_languages(docs),
    "quality": lambda docs, labels: cotraining.score_quality(docs, labels),
    "rules": lambda docs, labels: quality_rules.judge(docs, labels),
    "schedule": lambda docs, labels: curriculum.schedule(docs),
    "groups": lambda docs, labels: near_duplicates.near_duplicates(docs),
    "lines": lambda docs, labels: line_dedup.without_repeated_lines(docs),
    "pseudonyms": lambda docs, labels: pseudonyms.pseudonymize(docs, "key"),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_for_each_row(name, odd_docs, no_docs, labels):
    found = PER_ROW[name](odd_docs, labels).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r["doc_id"]) for r in odd_docs.collect())
    assert PER_ROW[name](no_docs, labels).collect() == []


def test_defined_values(odd_docs, labels):
    guess = {r["doc_id"]: r for r in language.identify_languages(odd_docs).collect()}
    assert {guess[i]["lang_pred"] for i in (3, 4, 5, 10)} == {"und"} and guess[7]["lang_pred"] == "fr"
    rules = {r["doc_id"]: r for r in quality_rules.judge(odd_docs, labels).collect()}
    assert rules[3]["n_words"] == 0 and rules[3]["base_failed"] and not rules[3]["kept"]
    groups = {r["doc_id"]: r for r in near_duplicates.near_duplicates(odd_docs).collect()}
    assert groups[2]["group_id"] == 1 and groups[1]["n_copies"] == 2 and groups[1]["n_links"] == 1
    assert groups[4]["group_id"] == 4 and groups[5]["n_links"] == 0


def test_filters_keep_columns(odd_docs, no_docs):
    for keep in (language.keep_identified, near_duplicates.keep_one_of_each, curriculum.mix):
        assert keep(odd_docs).columns == odd_docs.columns and keep(odd_docs).count() > 0
        assert keep(no_docs).count() == 0


def test_packing_places_every_word(odd_docs, no_docs):
    pieces = packing.pack(odd_docs, capacity=100).toPandas()
    assert packing.pack(no_docs).count() == 0
    assert pieces[pieces["doc_id"] == 6]["size"].sum() == 30_000
    assert pieces[pieces["doc_id"].isin([3, 4, 5])]["sequence"].isna().all()
    assert pieces[pieces["size"] > 0].groupby("sequence")["size"].sum().max() <= 100
