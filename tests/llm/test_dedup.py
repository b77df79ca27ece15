"""Near copies, shared passages, repeated lines and benchmark leaks against brute force on small rows made up here."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from shopledger.llm import decontamination, line_chunks, passages, similar_documents
from shopledger.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, score double, node long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def shingles(text: str | None) -> set:
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(1)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "One", 4: "one", 5: "two words", 6: "é " * 300}
    base = words(2, 120)
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(base) + "x"
        found[10 + i] = " ".join(copy)
    for i in range(40):
        found[100 + i] = " ".join(words(100 + i, rng.randint(5, 200)))
        found[200 + i] = found[100 + i].upper() if i % 2 else found[100 + i] + " more"
    found[300] = " ".join(words(300, 30_000))
    return found


def docs(spark, texts):
    rows = [(i, t, None, 0.5, 7) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (10, texts[10], "x", None, None)], SCHEMA)


def test_groups_equal_brute_force(spark, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    rows = similar_documents.similar_documents(docs(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), root(r["doc_id"])), r["doc_id"]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(50)] + [(90, 91), (91, 90), (95, 95), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(51)} | {90: 90, 91: 90, 95: 95}


def test_shared_passages_are_found_inside_lines(spark):
    shared = " ".join(words(5, 70))
    rows = {i: " ".join(words(1000 + i, 80)) for i in range(20)}
    for i in range(5):
        rows[i] = f"{rows[i]} {shared} {rows[i + 10][:90]}."
    found = passages.repeated_passages(docs(spark, rows | {10: "short", 50: None})).collect()
    assert {r["doc_id"] for r in found} == set(range(5))
    assert {r["doc_id"] for r in found if not r["removed"]} == {0}
    for r in found:
        assert rows[r["doc_id"]].encode()[r["start"]:r["end"]].decode() in shared


def test_whole_passages_are_found_across_lines_and_edited_words(spark):
    shared = words(6, 60)
    edited = [*shared[:30], "changed", *shared[31:]]
    texts = [shared, edited, shared[:20]]
    rows = {10: "short"}
    for i, text in enumerate(texts):
        for k, width in enumerate((4, 8, 60)):
            lines = "\n".join(" ".join(text[j:j + width]) for j in range(0, len(text), width))
            own = words(2000 + 10 * i + k, 80)
            rows[100 + 10 * i + k] = f"{' '.join(own[:40])}\n{lines}\n{' '.join(own[40:])}"
    found = passages.repeated_passages(docs(spark, rows)).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(set(rows) - {10})
    for r in found:
        text = rows[r["doc_id"]].encode()[r["start"]:r["end"]].decode().split()
        assert text == texts[r["doc_id"] // 10 - 10] and r["n_words"] == len(text)
        assert (r["removed"], r["first_doc_id"]) == (r["doc_id"] != 100, 100)


def test_passages_meet_beside_a_phrase_that_many_texts_have(spark):
    phrase = words(7, 9)
    rows = {10: "short"} | {100 + i: " ".join([*words(5000 + i, 30), *phrase, *words(5100 + i, 30)]) for i in range(30)}
    for k in range(8):
        shared = [*words(5200 + k, 25), *phrase, *words(5300 + k, 25)]
        for i in (200 + k, 300 + k):
            rows[i] = " ".join([*words(5400 + i, 30), *shared[:12], f"edit{i}", *shared[13:], *words(5900 + i, 30)])
    found = {r["doc_id"] for r in passages.repeated_passages(docs(spark, rows)).collect()}
    assert found == {i + k for i in (200, 300) for k in range(8)}


def test_passage_search_frees_its_shuffle_files(spark):
    # Only this session's own folders: others on the machine may be at work.
    folders = [Path(str(f)) for f in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffle_files():
        return {path for folder in folders for path in folder.glob("*/shuffle_*.data")}

    before = shuffle_files()
    shared = " ".join(words(5, 70))
    found = passages.repeated_passages(docs(spark, {10: "short"} | {20 + i: f"{' '.join(words(1000 + i, 80))} {shared}" for i in range(4)}))
    end = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert found.count() == 4 and shuffle_files() - before


def test_repeated_lines_go_and_the_first_stays(spark):
    block = [" ".join(words(i, 12)) for i in range(12)]
    own = {i: [" ".join(words(500 + 10 * i + k, 9)) for k in range(4)] for i in range(4)}
    rows = {i: "\n".join([*own[i][:2], *block, *own[i][2:]]) for i in range(4)} | {8: None, 9: "", 10: "a\n\n\nb"}
    found = {r["doc_id"]: r for r in line_chunks.without_repeated_chunks(docs(spark, rows)).collect()}
    assert found[0]["text"] == rows[0] and found[0]["removed_lines"] == 0
    assert found[8]["text"] is None and found[9]["text"] == "" and found[0]["lang"] in (None, "x")
    for i in (1, 2, 3):
        left = found[i]["text"].split("\n")
        assert set(own[i]) <= set(left) and found[i]["removed_lines"] >= 6
        assert Counter(rows[i].split("\n")) - Counter(left) <= Counter(block)


def test_short_repeated_passages_go_whole(spark):
    rows, left = {}, {}
    for n in range(1, 7):
        block = [" ".join(words(3000 + 10 * n + k, 30 if n == 1 else 9)) for k in range(n)]
        for i in range(4):
            own = [" ".join(words(4000 + 100 * n + 10 * i + k, 9)) for k in range(4)]
            rows[10 * n + i] = "\n".join([*own[:2], *block, *own[2:]])
            left[10 * n + i] = "\n".join(own) if i else rows[10 * n]
    found = line_chunks.without_repeated_chunks(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == left


def _cleaned(spark, rows):
    found = line_chunks.without_repeated_chunks(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    return {r["doc_id"]: r["text"] for r in found}


def test_no_passage_is_lost_where_parts_of_it_repeat(spark):
    a, b, c = (" ".join(words(8000 + k, 9)) for k in range(3))
    left = _cleaned(spark, {1: f"start\n{a}\n{b}", 2: f"{a}\n{b}\n{c}", 3: f"{b}\n{c}"})
    assert any(f"{b}\n{c}" in text for text in left.values()) and any(f"{a}\n{b}" in text for text in left.values())


def test_short_lines_stay(spark):
    rows = {i: "\n".join([" ".join(words(8100 + i, 9)), "- yes", "- no", " ".join(words(8200 + i, 9))]) for i in range(5)}
    assert _cleaned(spark, rows) == rows


def test_edited_copies_lose_what_they_repeat(spark):
    lines = [" ".join(words(8300 + k, 12)) for k in range(60)]
    rows = {i: "\n".join(f"edited {i}" if k == 7 * i else line for k, line in enumerate(lines)) for i in range(6)}
    left = _cleaned(spark, rows)
    assert left[0] == rows[0]
    assert all(f"edited {i}" in left[i] and len(left[i]) < 0.6 * len(rows[i]) for i in range(1, 6))
    assert set(lines) <= {line for text in left.values() for line in text.split("\n")}


def test_lines_next_to_odd_columns_and_very_long_texts(spark):
    block = "\n".join(" ".join(words(8400 + k, 12)) for k in range(4))
    rows = [(1, block, 1, "a", 2), (2, f"own\n\n{block}\n" + "x y\n" * 200_000, 1, "b", 2), (2, "other text", 1, "c", 2), (None, block, 1, "d", 2)]
    found = line_chunks.without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string, chunks int, `drop` string, rest int"))
    assert found.columns == ["doc_id", "text", "chunks", "drop", "rest", "removed_lines"]
    found = {r["drop"]: r for r in found.collect()}
    assert found["a"]["text"] == found["d"]["text"] == block and found["c"]["text"] == "other text"
    assert block not in found["b"]["text"] and found["b"]["text"].startswith("own\n\n") and found["b"]["removed_lines"] >= 4


def test_leaks_equal_brute_force(spark, texts):
    items = {1: " ".join(texts[300].split()[5000:5040]), 2: texts[100], 3: "One", 4: None, 5: " ".join(words(77, 20))}
    inside = items[5].split()
    rows = texts | {400: " ".join([*words(9, 50), *inside[:18], *words(8, 60)]), 401: " ".join([*words(9, 50), *inside[:10]])}
    want = defaultdict(int)
    for i, t in rows.items():
        for k, item in items.items():
            if item and 100 * len(shingles(t) & shingles(item)) >= 80 * len(shingles(item)):
                want[i, k] = len(shingles(t) & shingles(item))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.contained_items(docs(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): r["n_found"] for r in found} == dict(want) and (400, 5) in want


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (similar_documents.similar_documents(none), passages.repeated_passages(none),
                   line_chunks.without_repeated_chunks(none), decontamination.contained_items(none, items)):
        assert result.count() == 0
