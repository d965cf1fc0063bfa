import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ionlake.llm.word_runs import Positions, collapsed, runs_of, with_runs


def brute_force(words, shortest):
    """Every stretch with its smallest period, looked at one by one."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            length = stop - start
            smaller = any(
                all(words[k] == words[k - q] for k in range(start + q, stop)) for q in range(1, period)
            )
            if length >= max(shortest, 2 * period) and not smaller:
                found.add((start, length, period))
            start = stop - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60)
    | st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"cc", b"d"]), max_size=7), st.integers(1, 6)), max_size=5).map(
        lambda blocks: [w for block, times in blocks for w in block * times]
    ),
    st.sampled_from([2, 5, 12]),
)
def test_runs_equal_brute_force(words, shortest):
    assert runs_of(words, shortest) == brute_force(words, shortest)


def test_long_texts_of_one_word_and_of_nested_runs():
    assert runs_of([b"a"] * 200_000) == [(0, 200_000, 1)]
    nested = ([b"x"] * 15 + [b"y", b"z"]) * 400
    runs = runs_of(nested)
    assert runs[0] == (0, 15, 1) and (0, len(nested), 17) in runs and len(runs) == 401
    assert collapsed(nested, runs) == [b"x", b"y", b"z"]


def test_positions_report_only_new_neighbours():
    large, small = Positions(10), Positions(4)
    large.unite(Positions(20))
    small.unite(Positions(5))
    small.unite(Positions(15))
    assert sorted(large.unite(small)) == [(5, 10), (10, 15), (15, 20)]
    assert [*large] == [4, 5, 10, 15, 20]


@pytest.fixture
def texts():
    return {
        1: None, 2: "", 3: " \t\n", 4: "one two three", 5: "la " * 20 + "end", 6: "la " * 20 + "end",
        7: "go on\n" * 8 + "é", 8: "x" * 100_000, 9: "word " * 50_000,
    }


def test_columns(spark, make_docs, texts):
    docs = make_docs([(*row, "s", "kept") for row in texts.items()], ", periodic string")
    rows = {r["doc_id"]: r for r in with_runs(docs).collect()}
    assert rows[1].asDict().keys() == {*docs.columns, "_periodic"} and rows[1]["periodic"] == "kept"
    found = {k: r["_periodic"] for k, r in rows.items()}
    for k in (1, 2, 3):
        assert (found[k]["n_words"], found[k]["runs"], found[k]["collapsed"]) == (0, [], "")
    assert found[4]["runs"] == [] and found[4]["collapsed"] == "one two three"
    assert found[5] == found[6] and found[5]["collapsed"] == "la end"
    assert [tuple(r) for r in found[7]["runs"]] == [(0, 16, 2)] and found[7]["collapsed"] == "go on é"
    assert found[8]["collapsed"] == texts[8] and found[9]["collapsed"] == "word"
    assert with_runs(make_docs([])).collect() == []
