import random
import re

import pytest

from ionlake.llm import near_duplicates as nd


def brute_groups(rows, width=5, percent=80):
    """Compare all pairs of shingle sets; rows are (doc_id, text)."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        sets.setdefault(doc_id, runs)
    label = {d: d for d in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((label[a], label[b]))
                label = {d: x if c == y else c for d, c in label.items()}
    return {d: (len(sets[d]), label[d]) for d in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        k = rng.randrange(len(words))
        words[k : k + rng.randint(0, 2)] = [f"e{rng.randrange(10**6)}"] * rng.randint(0, 2)
    return words


def corpus(seed):
    """Families of copies with more and more edits, some of them copies of copies, between
    documents that share a passage."""
    rng = random.Random(seed)
    word = lambda: f"w{int(rng.paretovariate(0.4)) % 5000}"  # a few words are very common
    passage = [word() for _ in range(40)]
    texts = [[word() for _ in range(rng.randint(1, 120))] for _ in range(60)]
    texts += [[word() for _ in range(rng.randint(5, 90))] + passage for _ in range(60)]
    for base in (texts[0] + passage, passage + passage[::-1], [word() for _ in range(130)]):
        family = [base]
        for k in range(70):
            family.append(edited(rng, rng.choice(family[:5]), k % 9))
        texts += family
    texts += [["one"], ["ONE"], ["two", "words"], ["é"], ["É"]] * 3
    rng.shuffle(texts)
    return [(i, " ".join(t)) for i, t in enumerate(texts)] + [(9000, None), (9001, ""), (9002, " \n")]


@pytest.mark.parametrize("seed,bucket", [(1, 30), (2, 5)])
def test_groups_match_a_comparison_of_all_pairs(make_docs, monkeypatch, seed, bucket):
    monkeypatch.setattr(nd, "BUCKET", bucket)
    rows = corpus(seed)
    found = nd.near_duplicates(make_docs(rows)).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(rows)


def test_copies_that_are_grouped_already_are_not_compared_with_each_other(make_docs, monkeypatch):
    rng = random.Random(5)
    page, notice = ([f"{c}{k}" for k in range(n)] for c, n in (("p", 100), ("n", 40)))
    rows = [(i, " ".join(edited(rng, page + notice * (i % 2), 1))) for i in range(120)]
    kept, save = {}, nd.saved
    monkeypatch.setattr(nd, "saved", lambda df, kind: kept.setdefault(kind, []).append(save(df, kind)) or kept[kind][-1])
    found = nd.near_duplicates(make_docs(rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(rows)
    assert {r["component_id"] for r in found} == {0, 1}
    assert len({r["b"] for r in kept["near-stars"][0].collect()}) > 100
    assert kept["near-rest"][0].count() < len(rows)


def test_one_document_of_each_group_stays(make_docs):
    rows = [(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None), (4, None), (5, "x")]
    docs = make_docs(rows).selectExpr("*", "0 AS near_copy", "1 AS component_id")
    kept = nd.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1, 2, 4, 5]


def test_empty_table(make_docs):
    assert nd.near_duplicates(make_docs([])).collect() == []


def joins(df):
    """The joins of a plan when Spark itself takes no table for small."""
    conf, name = df.sparkSession.conf, "spark.sql.autoBroadcastJoinThreshold"
    before = conf.get(name)
    conf.set(name, "-1")
    try:
        return re.findall(r"\w+Join\b", df.select("*")._jdf.queryExecution().executedPlan().toString())
    finally:
        conf.set(name, before)


def test_few_pairs_are_taken_to_the_texts(make_docs, spark):
    docs = make_docs([(1, "a b c d e f"), (2, "a b c d e f g"), (3, "x")])
    found = nd.compared(spark.createDataFrame([(1, 2), (1, 3)], "a long, b long"), docs, 5, 80)
    assert sorted(joins(found)) == ["BroadcastHashJoin", "SortMergeJoin"]
    assert {(r.a, r.b): (r.n_a, r.n_b, r.common) for r in found.collect()} == {(1, 2): (2, 3, 2), (1, 3): (2, 1, 0)}


def test_few_copies_are_dropped_without_moving_texts(make_docs):
    docs = make_docs([(1, "a b c d e f"), (2, "a b c d e f"), (3, "x")])
    assert joins(nd.one_of_each_group(docs)) == ["BroadcastHashJoin"]
