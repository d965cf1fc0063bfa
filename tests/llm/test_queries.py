"""The named corpus queries over whole tables, compared with plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from zlib import crc32

import pytest
import sentencepiece

from ionlake.llm import queries as L
from ionlake.session import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return {r.doc_id: r for r in read_table(spark, sf0001, "documents").collect()}


def rows_of(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_judged_documents(spark, sf0001, docs):
    got = rows_of(L.judge_documents(spark, sf0001))
    assert got.keys() == docs.keys()
    for i, r in got.items():
        text = docs[i].text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        measures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_mixed_sources(spark, sf0001, docs):
    got = rows_of(L.mix_sources(spark, sf0001))
    sizes = {i: len(WORD.findall(d.text or "")) for i, d in docs.items()}
    assert {i: r["size"] for i, r in got.items()} == sizes
    of_source, taken, target = Counter(), Counter(), {}
    for i, d in docs.items():
        of_source[d.source] += sizes[i]
        taken[d.source] += got[i].taken
        target[d.source] = got[i].target
        assert 0 <= got[i].taken <= 2 * sizes[i]
    assert all(r.source_size == of_source[docs[i].source] for i, r in got.items())
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(of_source, key=lambda s: (s is None, s)))}
    left, open_ = 1.5 * sum(of_source.values()), set(of_source)
    expected = {}
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * of_source[s]}
        expected.update({s: 2 * of_source[s] if full else share[s] for s in full or open_})
        left -= sum(expected[s] for s in full)
        open_ -= full or open_
    assert target == pytest.approx(expected)


def test_near_duplicates(spark, sf0001, docs):
    got = rows_of(L.group_near_duplicates(spark, sf0001))
    sets = {}
    for i, d in docs.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), d.text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    order = sorted(sets)
    for n, a in enumerate(order):
        for b in order[n + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_passages(spark, sf0001, docs):
    got = rows_of(L.remove_repeated_passages(spark, sf0001))
    data = {i: (d.text or "").encode() for i, d in docs.items()}
    starts = Counter(hash(t[k:k + 400]) for t in data.values() for k in range(len(t) - 399))
    for i, t in data.items():
        kept, spans, end = bytearray(), 0, 0
        for k in range(len(t)):
            if k + 400 <= len(t) and starts[hash(t[k:k + 400])] > 1:
                spans += k > end or end == 0
                end = k + 400
            if k >= end:
                kept.append(t[k])
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (len(t), len(t) - len(kept), spans, sha(bytes(kept)))


def test_piece_ids(spark, sf0001, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, r in rows_of(L.encode_pieces(spark, sf0001)).items():
        ids = library.encode(docs[i].text or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(",".join(map(str, ids)).encode()), sha(library.decode(ids).encode()))


def test_shards_languages_and_scores_cover_all_documents(spark, sf0001, docs):
    shards = rows_of(L.shard_documents(spark, sf0001))
    for i, r in shards.items():
        data = (docs[i].text or "").encode()
        assert r["size"] == len(data) + 16 and 0 <= r.shard < 40
        assert docs[i].text is None or r.text_crc32 == crc32(data)
    found = rows_of(L.identify_languages(spark, sf0001))
    assert all(r.held_out == (crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in found.items())
    judged = [r.lang_pred == docs[i].lang for i, r in found.items() if r.held_out and docs[i].lang and r.lang_pred != "und"]
    assert sum(judged) > 0.95 * len(judged)
    assert shards.keys() == found.keys() == rows_of(L.score_site_quality(spark, sf0001)).keys() == docs.keys()


def test_main_texts(spark, sf0001):
    pages = read_table(spark, sf0001, "pages").count()
    rows = L.extract_main_text(spark, sf0001).collect()
    assert len(rows) == len({r.page_id for r in rows}) == pages
    assert all(r.n_chars == len(r.text) and "\n\n" not in r.text and r.text == r.text.strip() for r in rows)
