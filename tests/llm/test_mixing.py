from collections import Counter

from ionlake.llm.mixing import mix, mixed_documents


def brute_targets(sizes, weights=(5, 2, 1), share=1.5, ceiling=2.0):
    """Give out the budget again and again until no source is above its ceiling."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, sum(sizes.values()) * share
    while True:
        free = [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if part[s] > ceiling * sizes[s]]
        if not above:
            return full | part
        for s in above:
            full[s] = ceiling * sizes[s]
            left -= full[s]


def test_targets_match_a_plain_sharing_out_and_words_come_near(make_docs):
    docs = make_docs([
        (i, " ".join(["w"] * (i * 37 % 23)), ["b", "a", None, "ü", "", "big", "big", "big"][i % 8]) for i in range(1600)
    ])
    rows = mix(docs).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["source"]] += r["mix"]["size"]
    want = brute_targets(sizes)
    taken = Counter()
    for r in rows:
        assert abs(r["mix"]["target"] - want[r["source"]]) < 1e-6
        assert r["mix"]["source_size"] == sizes[r["source"]]
        assert 0 <= r["mix"]["copies"] <= 2
        taken[r["source"]] += r["mix"]["size"] * r["mix"]["copies"]
    assert all(abs(taken[s] - want[s]) <= 22 for s in want)


def test_a_larger_budget_keeps_what_a_smaller_one_takes(make_docs):
    docs = make_docs([(i, "a b c", "x") for i in range(300)])
    small, large = ({r["doc_id"] for r in mixed_documents(docs, share=s).collect()} for s in (0.3, 0.6))
    assert small < large and abs(len(small) - 90) <= 1 and abs(len(large) - 180) <= 1


def test_odd_rows_and_clashing_columns(make_docs):
    rows = [(1, None, None), (1, None, None), (2, "", "s"), (3, "one", "s"), (3, "one", "s"), (4, " ", "t")]
    docs = make_docs(rows).selectExpr("*", "7 AS mix", "8 AS Mix_key", "9 AS `key.a`")
    out = mix(docs)
    assert out.columns == [*docs.columns, "_mix"]
    assert out.count() == len(rows)
    assert mixed_documents(docs).columns == docs.columns
    assert {r["doc_id"]: r["_mix"]["size"] for r in out.collect()} == {1: 0, 2: 0, 3: 1, 4: 1}


def test_empty_table(make_docs):
    assert mix(make_docs([])).collect() == []
