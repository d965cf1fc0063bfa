import random

from ionlake.llm.site_quality import score


def clean(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghi", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


def junk(seed):
    return clean(seed).upper().replace(" ", "!! ") if seed % 3 else clean(seed).replace(" ", " | ### ")


def corpus(make_docs, spark):
    """Half of the labels are held out; the host "bad" has mostly junk."""
    rows = [(i, junk(i) if i % 5 == 0 else clean(i), f"host{i % 4}") for i in range(400)]
    rows += [(1000 + i, clean(i) if i % 10 == 0 else junk(i), "bad") for i in range(60)]
    labels = [(i, int(i % 5 != 0), 0) for i in range(0, 400, 2)]
    return make_docs(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_documents_and_site_rates(make_docs, spark):
    docs, labels = corpus(make_docs, spark)
    found = {r["doc_id"]: r for r in score(docs, labels).collect()}
    assert all(found[i]["kept"] == (i % 5 != 0) for i in range(1, 400, 2))
    assert all(found[1000 + i]["kept"] for i in range(0, 60, 10))  # a clean text outweighs its host
    assert found[1000]["host_rate"] < 0.3 < 0.7 < found[1]["host_rate"]
    assert found[1000]["score"] < found[1000]["own_score"]


def test_odd_rows(make_docs, spark):
    docs, labels = corpus(make_docs, spark)
    odd = make_docs([(1, None), (1, None), (2, " \n"), (3, "word", None), (3, "word", None), (4, clean(4) * 2000)])
    found = score(docs.union(odd.selectExpr("doc_id + 5000", "text", "lang", "source", "n_chars")), labels).collect()
    assert len(found) == docs.count() + 6
    assert all(r["score"] == 0 and not r["kept"] for r in found if r["doc_id"] in (5001, 5002))


def test_without_labels_or_documents(make_docs, spark):
    docs, labels = corpus(make_docs, spark)
    assert {r["score"] for r in score(docs.limit(5), labels.where("false")).collect()} == {0.5}
    assert score(make_docs([]), labels).collect() == []
