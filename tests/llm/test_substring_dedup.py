import random
import re

from rows import SCHEMA, documents, prose

from sparklots.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, window):
    first, expected = {}, {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    for i in sorted(words):
        own, removed = words[i], set()
        for at in range(len(own) - window + 1):
            if first.setdefault(tuple(own[at : at + window]), i) < i:
                removed |= set(range(at, at + window))
        expected[i] = (len(own), len(removed), " ".join(w for k, w in enumerate(own) if k not in removed))
    return expected


def test_removes_what_a_search_of_every_window_finds(spark):
    rng = random.Random(4)
    rows = [(i, text) for i, text, *_ in documents()]
    shared = [prose(rng, n) for n in (49, 50, 51, 90)]
    rows += [(200 + i, prose(rng, 9) + " " + rng.choice(shared) + " " + prose(rng, rng.randrange(60))) for i in range(50)]
    rows += [(300 + i, "again and " * 60) for i in range(3)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for window in (50, 6):
        found = remove_repeated_passages(table, window=window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == brute_force(rows, window)
        assert len(found) == len(rows)


def test_odd_rows_and_empty_tables(spark):
    text = prose(random.Random(1), 60)
    rows = [(None, text), (None, text), (2, text), (2, text), (3, None)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 60, 60), (0, 60, 60), (2, 60, 0), (2, 60, 0), (3, 0, 0)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
