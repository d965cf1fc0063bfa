import hashlib
import random
from collections import Counter

import pytest

from ionlake.llm.repeated_passages import removal_report, without_repeats


def brute_report(rows, length):
    """Count every string of every text."""
    data = {doc_id: (text or "").encode() for doc_id, text in rows}
    found = Counter(d[i : i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for doc_id, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if found[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        left = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(d), sum(gone), runs, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore"))
    return out


def corpus(seed, length):
    """Texts that share passages a little shorter and longer than ``length``, copies with edits,
    texts that repeat themselves and exact copies."""
    rng = random.Random(seed)
    make = lambda n: "".join(rng.choice("abcdé fg\n") for _ in range(n))
    passages = [make(length + d) for d in (-3, -1, 0, 1, 5, 40, 3 * length)]
    texts = [make(rng.randint(0, 5 * length)) for _ in range(60)]
    for _ in range(80):
        parts = [make(rng.randint(0, length))]
        for _ in range(rng.randint(1, 3)):
            p = rng.choice(passages)
            cut = rng.randrange(length // 3)
            parts += [p[cut:], make(rng.randint(0, length // 2))]
        texts.append("".join(parts))
    for _ in range(40):
        t = list(texts[5] + texts[70] + texts[9])
        for _ in range(rng.randint(0, 4)):
            t[rng.randrange(len(t))] = "#"
        texts.append("".join(t))
    texts += ["z" * (3 * length), "z" * length, "xy" * length, texts[100], texts[100], "q" * length, "r" * (length + 1), "", None]
    return list(enumerate(texts))


@pytest.mark.parametrize("seed,length", [(1, 50), (2, 100), (3, 400)])
def test_report_matches_a_count_of_all_strings(make_docs, seed, length):
    rows = corpus(seed, length)
    found = removal_report(make_docs(rows), length).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == brute_report(rows, length)


def test_texts_lose_their_repeats_and_columns_stay(make_docs):
    passage = "".join(random.Random(4).choices("uvwxyz ", k=60))
    rows = [(1, "é" + passage + "one"), (2, "two " + passage), (3, None), (4, "three")]
    docs = make_docs(rows).selectExpr("*", "5 AS repeats", "6 AS Repeats_id")
    out = without_repeats(docs, 50)
    assert out.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: "éone", 2: "two ", 3: None, 4: "three"}


def test_repeated_rows_and_empty_table(make_docs):
    twice = make_docs([(1, "ab" * 30), (1, "ab" * 30)])
    assert [r["n_removed"] for r in removal_report(twice, 50).collect()] == [60, 60]
    assert removal_report(make_docs([]), 50).collect() == []
