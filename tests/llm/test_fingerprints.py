import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ionlake.llm.fingerprints import digest, fingerprint, likeness, likenesses


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("alpha beta gamma delta omega sigma kappa".split()) + str(rng.randrange(900)) for _ in range(n)]


def test_edits_stay_near_and_other_texts_do_not():
    text = words(1, 400)
    edited = text[:300] + words(2, 20) + text[310:]
    same, near, far = likenesses(
        [digest(" ".join(text))] * 3, [digest(" ".join(t)) for t in (text, edited, words(3, 4000)[::-1])]
    )
    assert same == 1 and near > 0.7 and 0 <= far < near


def test_short_texts_have_fingerprints():
    assert digest(None) == digest("") != digest("a" * 5)
    assert len({len(digest(t)) for t in (None, "a", "ab", "abc", "ä" * 10**6)}) == 1


def brute_digest(text):
    """Bucket counts one triplet at a time, and each bucket's quarter by sorting them all."""
    data = text.encode()
    counts = [0] * 256
    for a, b, c in zip(data, data[1:], data[2:]):
        counts[(a + 256 * b + 65536 * c) * 2654435761 % 2**32 >> 24] += 1
    limits = [sorted(counts)[k] for k in (63, 127, 191)]
    bits = "".join(f"{sum(n > limit for limit in limits):02b}" for n in counts)
    return f"{min(255, round(8 * math.log2(len(data) + 1))):02x}{int(bits, 2):0128x}"


def brute_likeness(a, b):
    quarters = [[int(f"{int(x[2:], 16):0512b}"[k:k + 2], 2) for k in range(0, 512, 2)] for x in (a, b)]
    apart = sum((0, 1, 2, 6)[abs(x - y)] for x, y in zip(*quarters)) + abs(int(a[:2], 16) - int(b[:2], 16))
    return 1 - min(apart, 416) / 416


@settings(max_examples=100, deadline=None)
@given(st.text(max_size=300), st.text(alphabet="abc é", max_size=300))
def test_digest_and_difference_equal_a_plain_count(a, b):
    assert [digest(a), digest(b)] == [brute_digest(a), brute_digest(b)]
    assert abs(likenesses([digest(a)], [digest(b)])[0] - brute_likeness(digest(a), digest(b))) < 1e-12


def test_columns(make_docs):
    docs = make_docs([(1, "abcde"), (2, ""), (3, None)])
    prints = docs.select("doc_id", fingerprint("text").alias("f")).select("doc_id", "f", likeness("f", "f").alias("n"))
    assert {r["doc_id"]: (r["f"], r["n"]) for r in prints.collect()} == {1: (digest("abcde"), 1.0), 2: (digest(""), 1.0), 3: (digest(""), 1.0)}
