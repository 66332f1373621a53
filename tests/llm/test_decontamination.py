import re

from pyspark.sql import functions as F
from rows import SCHEMA, documents

from sparklots.llm import decontamination
from sparklots.llm.decontamination import benchmark_overlap, is_contaminated, remove_contaminated


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(text, items):
    own, hit, ids = words(text), set(), set()
    for item, item_text in items:
        test = words(item_text)
        size = min(13, len(test))
        windows = {tuple(test[i : i + size]) for i in range(len(test) - size + 1)} if size else set()
        places = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows]
        if places:
            ids.add(str(item))
            hit |= {i + k for i in places for k in range(size)}
    return len(own), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(own)


def test_hits_equal_a_search_of_every_window(spark):
    rows = documents()
    long = rows[11][1]
    items = [(1, long), (2, " ".join(long.split()[5:40])), (2, long), (10, "word"), (11, None), (12, "..."),
             (13, "Kora KORA"), (14, rows[6][1]), (15, rows[6][1]), (16, " ".join(words(long)[3:16]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(rows, SCHEMA)
    overlap = benchmark_overlap(F.col("text"), benchmark, "item_id", "text")
    found = table.select("doc_id", overlap.alias("o")).select("doc_id", "o.*", is_contaminated(F.col("o")).alias("bad"))
    results = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.bad) for r in found.collect()}
    expected = {i: brute_force(text, items) for i, text, *_ in rows}
    assert results == expected
    whole = found.where("doc_id = 11").first()
    assert whole.longest_words == len(words(long)) and whole.longest_at == 0
    kept = remove_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[3]}


def test_benchmark_in_parts_gives_the_same_hits(spark, monkeypatch):
    rows = documents()
    # Items overlap in the documents and share ids and texts, whichever part they are in.
    items = [(i % 25, " ".join((rows[i][1] or "").split()[j : j + 40])) for i in range(30) for j in (0, 25)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(rows, SCHEMA)

    def found():
        overlap = benchmark_overlap(F.col("text"), benchmark, "item_id", "text")
        return {r.doc_id: r.o for r in table.select("doc_id", overlap.alias("o")).collect()}

    whole = found()
    monkeypatch.setattr(decontamination, "PART_BYTES", 1000)
    assert found() == whole
    assert {i: (o.n_words, o.n_hit, o["items"]) for i, o in whole.items()} == {
        i: brute_force(text, items)[:3] for i, text, *_ in rows
    }


def test_a_word_repeated_many_times_is_matched_a_part_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "HELD_MATCHES", 5_000)
    benchmark = spark.createDataFrame([(1, "ha " * 313), (2, "ha " * 20 + "end")], "item_id long, text string")
    table = spark.createDataFrame([(1, "so " + "ha " * 3_000), (2, "ha " * 40 + "end")], "doc_id long, text string")
    overlap = benchmark_overlap(F.col("text"), benchmark, "item_id", "text")
    found = {r.doc_id: tuple(r.o) for r in table.select("doc_id", overlap.alias("o")).collect()}
    assert found == {1: (3_001, 3_000, ["1", "2"], 313, 1), 2: (41, 41, ["1", "2"], 40, 0)}


def test_takes_empty_tables(spark):
    table = spark.createDataFrame(documents(), SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    assert remove_contaminated(table, none).count() == table.count()
    assert remove_contaminated(table.limit(0), none).count() == 0
