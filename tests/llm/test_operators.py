"""Results against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from opswatch.llm import cotraining, curriculum, language, line_dedup, near_duplicates, packing, pseudonyms, quality_rules, token_archive, vector_search
from opswatch.llm.common import documents, shared_folder, stored, tokenizer_path, word_count


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return documents(spark, sf0001)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def test_language_of_unseen_texts(docs):
    found = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang_pred <> 'und'").toPandas()
    assert len(found) > 20 and (found["lang"] == found["lang_pred"]).mean() > 0.95


def test_words_are_found_quickly():
    # Made-up text: numerals such as fractions part words, and plain text is split without looking for each of them.
    assert language.words_of("Ein½Liter x²y Ⅷ a1b_c naïve 漢字") == ["ein", "liter", "x", "y", "a", "b", "c", "naïve", "漢字"]
    text, spent = "some plain words " * 100_000, []
    for find in (language.words_of, language.LETTERS.findall):
        start = time.process_time()
        assert len(find(text)) == 300_000
        spent.append(time.process_time() - start)
    assert spent[0] < spent[1] / 2


def test_all_segmentations_are_summed():
    model = language.PieceModel(["x"], ["▁a", "▁", "a", "b", "ab"], np.array([[0.3], [0.1], [0.2], [0.1], [0.2], [1e-9]]))
    expected = 0.3 * 0.1 + 0.1 * 0.2 * 0.1 + 0.1 * 0.2
    assert np.exp(model.log_chances(["ab"])[0, 0]) == pytest.approx(expected)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {i: set(near_duplicates.shingles(t).tolist()) for i, t in texts.items()}
    links = {i: set() for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] != sets[b] and shared and shared >= 0.8 * (len(sets[a]) + len(sets[b]) - shared):
            links[a].add(frozenset(sets[b]))
            links[b].add(frozenset(sets[a]))
    found = {r["doc_id"]: r["n_links"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: len(other) for i, other in links.items()}


def test_a_large_group_of_variants_stays_linked(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[:i] + [f"new{i}"] + words[i + 1 :])) for i in range(300)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    # The join promises a recall of 99.8 % for pairs at the threshold, and more for closer ones like these.
    assert (found["group_id"] == 0).all() and 0.999 * 300 * 299 <= found["n_links"].sum() <= 300 * 299


def test_repeated_lines_match_all_pairs(docs, texts):
    seen, expected = [], set()
    for doc_id in sorted(texts):
        for number, line in enumerate((texts[doc_id] or "").split("\n")):
            words = set(line.lower().split())
            if words and any(len(words & other) >= 0.8 * len(words | other) for other in seen):
                expected.add((doc_id, number))
            if words:
                seen.append(words)
    assert {(r["doc_id"], r["line"]) for r in line_dedup.repeated_lines(docs).collect()} == expected


def test_a_changed_word_does_not_save_a_line(spark):
    # Made-up lines: 2 has one other word among 20, 3 has three, and two versions of document 4 share a line.
    words = [f"w{i}" for i in range(20)]
    line = " ".join(words)
    rows = [(1, line), (2, " ".join(["new", *words[1:]])), (3, " ".join(["x", "y", "z", *words[3:]])), (4, f"{line}\nonly here"), (4, "only there\nown text"), (4, "only there\nown text"), (None, line)]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["text"], r["removed_lines"]) for r in found) == sorted(
        [("1", line, 0), ("2", "", 1), ("3", rows[2][1], 0), ("4", "only here", 1), ("4", rows[4][1], 0), ("4", rows[4][1], 0), ("None", line, 0)]
    )


def test_long_lines_are_told_apart_before_their_words_are_fetched(spark):
    # Made-up lines of 150 words each that have little in common.
    draw = random.Random(7)
    rows = [(i, " ".join(f"w{draw.randrange(5000)}" for _ in range(150))) for i in range(40)]
    often = np.ones(line_dedup.SLOTS, np.uint8)
    found = line_dedup.lines(spark.createDataFrame(rows, "doc_id long, text string"), often).collect()
    flipped = [sum((row[bits] % 2**64) << 64 * i for i, bits in enumerate(line_dedup.PARITIES)) for row in found]
    # Two lines with a similarity of 0.8 differ in at most a ninth of their words.
    passed = [a for a, b in itertools.combinations(flipped, 2) if (a ^ b).bit_count() <= 300 / 9]
    assert len(found) == 40 and len(passed) < 10


def test_lines_are_split_without_python_workers(spark):
    # Made-up lines; the marks between words are white space of every kind.
    docs = spark.createDataFrame([(1, "One two\ttwo \n \n\x0bthree"), (2, None)], "doc_id long, text string")
    found = line_dedup.lines(docs, np.ones(line_dedup.SLOTS, np.uint8))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
    assert sorted((r["line"], len(r["tokens"]), r["alone"]) for r in found.collect()) == [(0, 2, 2), (2, 1, 1)]
    assert sorted(line_dedup.frequencies(docs))[-4:] == [0, 1, 1, 2]


def test_line_join_deletes_what_only_it_reads(spark):
    root = shared_folder(spark, "any").rsplit("/", 1)[0].removeprefix("file:")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    # Made-up lines, the second one with another word.
    words = [f"w{i}" for i in range(20)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(["new", *words[1:]]))], "doc_id long, text string")
    found = line_dedup.without_repeated_lines(docs)
    left = {re.sub(r"-[0-9a-f]{32}$", "", name) for name in set(os.listdir(root)) - before}
    assert left <= {"matched-lines", "repeated-lines"}
    assert sorted(r["removed_lines"] for r in found.collect()) == [0, 1]


def test_stored_results_leave_no_shuffle_files(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in manager.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}
    before = shuffled()
    stored(spark.range(1000).repartition(3, "id"), "numbers")
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffled() - before


def test_mix_meets_its_targets(docs, texts):
    plan = curriculum.schedule(docs).toPandas()
    assert len(plan) == len(texts) and (plan["taken"] <= 3 * plan["size"]).all()
    by_source = plan.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), longest=("size", "max"))
    assert by_source["target"].sum() == pytest.approx(by_source["size"].sum())
    assert (by_source["target"] <= 3 * by_source["size"] + 1e-6).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= by_source["longest"] / 2 + 1).all()
    assert plan["positions"].map(lambda p: all(0 <= x <= 1 for x in p)).all()
    assert plan.equals(curriculum.schedule(docs).toPandas())


def test_packing_respects_conflicts(docs):
    pieces = packing.pack(docs).join(docs.select("doc_id", packing.same_text(F.col("text")).alias("cluster"), word_count(F.col("text")).alias("words")), "doc_id").toPandas()
    used = pieces[pieces["size"] > 0]
    assert (used.groupby("doc_id")["size"].sum() == used.groupby("doc_id")["words"].first()).all()
    assert not used.duplicated(["sequence", "cluster"]).any()
    for _, row in used.sort_values("offset").groupby("sequence"):
        assert (row["offset"].to_numpy() == np.cumsum(row["size"]) - row["size"]).all()


def test_archive_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    folder = shared_folder(spark, "archive")
    token_archive.write_archive(docs, folder)
    tokenizer, start = Tokenizer.from_file(tokenizer_path(token_archive.VOCABULARY)), 0
    for row in token_archive.read_archive(spark, folder).orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_encoder_handles_any_white_space():
    draw = random.Random(3)
    texts = ["".join(draw.choice([" ", " ", "\n", "\t", "a", "B", "é", "1", ",", "'s", " "]) for _ in range(draw.randrange(40))) for _ in range(500)]
    encoder = token_archive.Encoder(tokenizer_path(token_archive.VOCABULARY))
    assert [ids.tolist() for ids in encoder.encode(texts)] == encoder.plain(texts)


def test_encoder_handles_plain_words_by_their_pieces():
    # Made-up words: letters and marks beside characters that need the whole tokenizer.
    parts = ["a", "Zo", "é", "ÿĀ", "×", "ª", "漢", "7", "'s", "'ll", ".", ",!", "\n", "\n\n", "\t", "\x85", "\xa0", "Ġ", "<|endoftext|>", " "]
    draw = random.Random(4)
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(2_000)]
    encoder = token_archive.Encoder(tokenizer_path(token_archive.VOCABULARY))
    assert [ids.tolist() for ids in encoder.encode(texts)] == encoder.plain(texts)


def test_new_plain_words_are_no_texts_of_their_own(monkeypatch):
    encoder, sent = token_archive.Encoder(tokenizer_path(token_archive.VOCABULARY)), []
    plain = encoder.plain
    monkeypatch.setattr(encoder, "plain", lambda texts: sent.extend(texts) or plain(texts))
    encoder.encode(["some plain words, été.\nNext line 7"])
    assert sent == ["some", " 7"]


def test_search_matches_all_pairs(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = vector_search.whole_numbers(vectors).toPandas()
    ids, whole = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.int64)
    expected = set()
    for i in np.flatnonzero(ids % 50 == 0):
        score = whole @ whole[i]
        best = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:5]
        expected |= {(int(ids[i]), rank, int(ids[j]), int(score[j])) for rank, j in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.top_k(vectors, F.col("vec_id") % 50 == 0).collect()} == expected


def test_search_skips_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, None]), (2, None), (3, [float("nan"), 1.0]), (4, [0.5, 0.5]), (5, [0.5, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.top_k(vectors, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 4, 32768), (0, 2, 5, 32768)]
    assert vector_search.top_k(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_search_with_repeated_rows(spark):
    # Vector i has the score 65536 * (10 - i) with the query 0; the query and its best match occur twice.
    rows = [(i, [1.0 if i == 0 else 10.0 - i, 0.0]) for i in range(9)]
    vectors = spark.createDataFrame(rows + rows[:2] + [(5, [9.5, 0.0])], "vec_id long, embedding array<float>")
    found = vector_search.top_k(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(5, 622592), (1, 589824), (2, 524288), (3, 458752), (4, 393216)]


def test_search_with_several_lengths(spark):
    rows = [(i, [1.0, float(i)]) for i in range(4)] + [(i, [1.0, 0.0, float(i)]) for i in range(4, 8)] + [(i, []) for i in range(8, 40)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id").isin(1, 5, 9), 2).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == {(1, 1, 3), (1, 2, 2), (5, 1, 7), (5, 2, 6)}


def test_pseudonyms_keep_formats_and_links(spark):
    # Invented values: a test card number, an unassigned telephone number, example addresses.
    text = "card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112; +1 (202) 555-0143, 2024-02-29, ann.7@mail.example.com, 10.0.255.1"
    rows = pseudonyms.pseudonymize(spark.createDataFrame([(1, text), (2, text), (3, "a 2024-02-30 b")], "doc_id long, text string"), "key").orderBy("doc_id").collect()
    new = rows[0]["text"]
    assert new == rows[1]["text"] and rows[2]["text"] == "a 2024-02-30 b" and rows[0]["replaced"] == 6
    assert "4111111111111112" in new and not any(old in new for old in ("4111 1111", "555-0143", "2024-02-29", "ann.7", "10.0.255.1"))
    spaced, plain = new[5:24], new[28:44]
    assert spaced.replace(" ", "") == plain
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(plain))) % 10 == 0


def test_cards_beside_other_numbers(spark):
    # Invented values around test card numbers.
    card, other = "4111 1111 1111 1111", "5500 0000 0000 0004"
    texts = [card, f"{card} 12/27", "4111111111111111 123", f"order 12 {card}", f"1234567 {card}", f"{card} {other}", f"{card} 2024-02-29", "years 1990 1991 1992 1993 1994 1995"]
    rows = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    hidden = new[0]
    assert hidden != card and new[1] == f"{hidden} 12/27" and new[2] == f"{hidden.replace(' ', '')} 123"
    assert new[3] == f"order 12 {hidden}" and new[4] == f"1234567 {hidden}" and new[7] == texts[7]
    assert new[5].startswith(hidden) and other not in new[5] and new[6].startswith(hidden) and "2024-02-29" not in new[6]
    assert [r["replaced"] for r in rows] == [1, 1, 1, 1, 1, 2, 2, 0]


def test_pseudonyms_of_many_formats(spark):
    # Invented telephone numbers, most from ranges kept for fiction, and invented dates.
    phones = ["(202) 555-0143", "202-555-0143", "+1 202.555.0143", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+442079460958", "020 7946 0958", "+33 1 99 00 12 34", "01 99 00 12 34", "+49 30 23125 123", "030 23125123", "(030) 23125-123", "+34 912 345 678", "612 34 56 78"]
    dates = ["2024-02-29T10:00:00Z", "29/02/2024", "29.02.2024", "29-02-2024", "02/29/2024", "1/2/2024"]
    stay = ["30/02/2024", "1.10.12", "12 612 345 678 people", "10/12", "3.14159265"]
    texts = [f"at {value}, then" for value in phones + dates + stay]
    rows = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert [(r["replaced"], r["text"] != old) for r, old in zip(rows, texts)] == [(1, True)] * len(phones + dates) + [(0, False)] * len(stay)
    outline = lambda text: "".join("9" if c.isdigit() else c for c in text)
    assert all(outline(r["text"]) == outline(old) for r, old in zip(rows, texts) if "1/2/2024" not in old)
    new = {old: r["text"][3:-6] for r, old in zip(rows, phones + dates + stay)}
    year, month, day = new["2024-02-29T10:00:00Z"][:10].split("-")
    assert new["29/02/2024"] == f"{day}/{month}/{year}" and new["29.02.2024"] == f"{day}.{month}.{year}" and new["02/29/2024"] == f"{month}/{day}/{year}"
    assert new["2024-02-29T10:00:00Z"].endswith("T10:00:00Z") and new["+442079460958"].startswith("+44")


def test_spellings_of_a_telephone_number_stay_linked(spark):
    # Invented numbers from ranges kept for fiction.
    groups = [["+1 (202) 555-0143", "+1 202.555.0143", "(202) 555-0143", "202-555-0143"], ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "020 7946 0958"]]
    texts = [f"call {number} now" for numbers in groups for number in numbers]
    rows = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    ends = [re.sub(r"\D", "", r["text"])[-10:] for r in rows]
    assert len(set(ends[:4])) == len(set(ends[4:])) == 1 and ends[0] != "2025550143" and ends[4] != "2079460958"


def test_account_numbers_get_valid_new_ones(spark):
    # Published sample numbers; the last two have wrong check digits.
    accounts = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "FR1420041010050500013M02606", "DE88 3704 0044 0532 0130 00", "GB30NWBK60161331926819"]
    texts = [f"to {account} AND back" for account in accounts]
    rows = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    new = [r["text"][3:-9] for r in rows]
    assert [r["replaced"] for r in rows] == [1, 1, 1, 1, 0, 0] and new[4:] == accounts[4:]
    assert new[0].replace(" ", "") == new[1] and [len(a) for a in new] == [len(a) for a in accounts]
    for old, number in zip(accounts[:4], new):
        plain = number.replace(" ", "")
        assert number != old and number[:2] == old[:2]
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_symbols_are_permuted(spark):
    pairs = spark.range(60).select(pseudonyms.permuted(F.array((F.col("id") % 6).cast("int"), F.floor(F.col("id") / 6).cast("int")), F.array(F.lit(6), F.lit(10)), "key").alias("new"))
    assert len({tuple(r["new"]) for r in pairs.collect()}) == 60


def test_cutoffs_need_evidence():
    assert quality_rules.at_most(1, 3, 0.5) == pytest.approx(0.5) or quality_rules.at_most(1, 4, 0.5) == pytest.approx(5 / 16)
    assert quality_rules.strictest([0] * 16, 100, 0.003) is None
    assert quality_rules.strictest([0] * 16, 5_000, 0.003) == quality_rules.CUTOFFS[-1]
    assert quality_rules.strictest([0, 0, 100] + [200] * 13, 5_000, 0.003) == quality_rules.CUTOFFS[1]


def test_quality_of_texts_in_plain_letters(spark):
    # Made-up sentences; the poor texts hold the same words in random order.
    draw = random.Random(5)
    parts = [["the", "a", "this", "every"], ["farmer", "doctor", "child", "singer"], ["sees", "finds", "likes", "paints"], ["old", "green", "quiet", "small"], ["houses", "rivers", "gardens", "horses"]]
    rows = []
    for i in range(400):
        words = [draw.choice(part) for _ in range(12) for part in parts]
        if i % 2:
            draw.shuffle(words)
        rows.append((i, " ".join(words), "web", "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    found = cotraining.score_quality(docs, labels).where("doc_id >= 200").toPandas()
    assert len(found) == 200 and (found["kept"] == (found["doc_id"] % 2 == 0)).mean() > 0.95


def test_quality_of_labels_held_back(spark, sf001):
    docs, labels = documents(spark, sf001), spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    unseen = F.col("doc_id") % 4 == 0
    found = cotraining.score_quality(docs, labels.where(~unseen)).join(labels.where(unseen), "doc_id").toPandas()
    assert len(found) > 50 and (found["kept"] == (found["quality"] == 1)).mean() > 0.9


def test_small_languages_get_cutoffs(spark):
    # Made-up counts of good documents, without any poor signal.
    counts = {c.split()[0]: F.lit(100 if c.startswith(("n_words", "word_chars", "n_lines")) else 0).cast("long") for c in quality_rules.COUNTS.split(", ")}
    sizes = lambda **n: F.explode(F.flatten(F.array(*[F.array_repeat(F.lit(lang), times) for lang, times in n.items()])))
    good = lambda **n: spark.range(1).select(sizes(**n).alias("lang")).withColumns(counts)
    strict = dict.fromkeys(quality_rules.signals(), quality_rules.CUTOFFS[-1])
    assert quality_rules.cutoffs(good(en=2_000, de=490, es=312, it=20)) == ([("en", strict), ("de", strict), ("es", strict)], strict)
    assert quality_rules.cutoffs(good(en=150, de=150)) == ([], strict)
    assert quality_rules.cutoffs(good(en=50, de=50)) == ([], dict.fromkeys(strict))


def test_repeated_windows():
    words = b"a b c d e x a b c d e".split()
    assert quality_rules.repeated_words(words) == 10 and quality_rules.repeated_words(words[:6]) == 0
