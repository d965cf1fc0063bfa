import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ionlake.llm.host_rules import judge, kept_documents, measures

CLEAN = " ".join(f"word{i}" for i in range(30))


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
        len(lines) - len(set(lines)), len(inside),
    )


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab é#\n\t\x0b\x1f\xa0", max_size=80))
def test_measures_match_a_plain_count(text):
    assert measures(text) == brute_measures(text)


def test_a_failing_host_loses_clean_documents_and_a_small_one_does_not(make_docs):
    rows = [(i, CLEAN, "good") for i in range(50)]
    rows += [(100 + i, "too short" if i % 10 else CLEAN, "bad") for i in range(50)]
    rows += [(200, "too short", "tiny"), (201, CLEAN, "tiny"), (202, "too short", None), (203, CLEAN, None)]
    kept = {r["doc_id"] for r in kept_documents(make_docs(rows)).collect()}
    assert kept == {*range(50), 201, 203}


def test_every_rule_rejects_a_document_on_an_ordinary_host(make_docs):
    rows = [(i, CLEAN, "good") for i in range(50)]
    rows += [(100, CLEAN + "#" * 30, "good"), (101, "\n".join([CLEAN, "a b", "a b", "a b"]), "good")]
    judged = {r["doc_id"]: r["quality"] for r in judge(make_docs(rows)).collect()}
    assert {i for i, q in judged.items() if q["kept"]} == {*range(50)}
    assert not any(q["host_failed"] for q in judged.values())


def test_a_host_that_fails_often_gets_stricter_limits(make_docs):
    many, some = (CLEAN + "#" * n for n in (60, 12))  # of 200 characters
    rows = [(i, many if i % 3 == 0 else CLEAN, "bad") for i in range(300)]
    rows += [(1000 + i, CLEAN, f"good{i % 5}") for i in range(1500)]
    rows += [(5000, some, "bad"), (5001, some, "good1"), (5002, CLEAN, "bad")]
    judged = {r["doc_id"]: r["quality"] for r in judge(make_docs(rows)).collect()}
    assert [judged[i]["kept"] for i in (5000, 5001, 5002)] == [False, True, True]
    assert not any(q["base_failed"] or q["host_failed"] for q in judged.values())


def test_only_base_rules_count_as_base_failures(make_docs):
    rows = [(1, CLEAN + "#" * 90, "s"), (2, "a b", "s"), (3, "go on and on now " * 9, "s"), (4, CLEAN, "s")]
    judged = {r["doc_id"]: r["quality"] for r in judge(make_docs(rows), worst_rate=1.0).collect()}
    assert [judged[i]["base_failed"] for i in (1, 2, 3, 4)] == [False, True, True, False]
    assert [i for i in judged if judged[i]["kept"]] == [4]


def test_a_text_that_is_not_needed_can_be_dropped(make_docs):
    assert judge(make_docs([(1, CLEAN)]), drop=("text", "lang")).columns == ["doc_id", "source", "n_chars", "quality"]


def test_odd_rows_and_clashing_columns(make_docs):
    rows = [(1, None), (1, None), (2, ""), (3, CLEAN), (3, CLEAN), (4, CLEAN), (5, CLEAN)]
    docs = make_docs(rows).selectExpr("*", "1 AS quality", "2 AS n_words")
    out = judge(docs)
    assert out.columns == [*docs.columns, "_quality"]
    assert sorted((r["doc_id"], r["_quality"]["kept"]) for r in out.collect()) == [
        (1, False), (1, False), (2, False), (3, True), (3, True), (4, True), (5, True)
    ]
    assert kept_documents(docs).columns == docs.columns


def test_empty_table(make_docs):
    assert judge(make_docs([])).collect() == []
