"""License scans, ranked search and token alignment against brute force over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from tests.llm.rows import SCHEMA, documents, lower, sentence

from tripstar.llm import jobs, lexical_search, license_scan, token_alignment

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture
def folder(spark, tmp_path):
    """A folder with odd documents, some of which hold license notices, and items made from their words."""
    docs, texts = documents(spark)
    notices = list(license_scan.NOTICES)
    some = random.Random(1)
    for i, notice in enumerate(notices * 3, 200):
        words = notice.split()
        for _ in range(i % 4):  # a few words are lost, so that some copies miss the threshold
            words.pop(some.randrange(len(words)))
        texts[i] = f"{sentence(i, some.randrange(90))}\n{' '.join(words)} {sentence(i + 99, some.randrange(90))}"
    texts |= {300: "The MIT-License. mit license, MIT\nLICENSE", 301: "GNU general public", 302: "cc", 303: "license mit license"}
    texts |= {304: "<s> a </s> b <|endoftext|>  c\n\n d\t", 305: "▁ x", 306: " lead", 307: "<0x41> 你好 ＡＢ ½ é é", 308: "\u0000a b"}
    rows = [(i, text, None, None, None, "x", "y") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items = [(i, sentence(i, 12) + " One, TWO! " + sentence(0, 5)) for i in range(1, 20)]
    items += [(30, None), (31, ""), (32, "nothing-like-this"), (33, "one"), (33, "two three"), (None, "one"), (34, texts[37] + sentence(5, 80))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), texts, items


def test_licenses_equal_a_scan_of_every_block(spark, folder):
    path, texts, _ = folder
    found = {r.doc_id: r for r in jobs.document_licenses(spark, path).collect()}
    assert len(found) == len(texts)
    labelled = 0
    for key, text in texts.items():
        words, named, labels = WORD.findall(lower(text)), [], set()
        for name, label in license_scan.NAMES.items():
            name = name.split()
            named += [(i, label) for i in range(len(words)) if words[i : i + len(name)] == name]
        best = 1.0 if named else 0.0
        for notice, label in license_scan.NOTICES.items():
            notice = WORD.findall(lower(notice))
            for i in range(0, len(words), len(notice)):
                share = len(set(notice) & set(words[i : i + 2 * len(notice)])) / len(set(notice))
                if share >= 0.9:
                    labels.add(label)
                    best = max(best, share)
        row, starts = found[key], [i for i, _ in named]
        assert (row.n_words, row.n_base) == (len(words), len(named))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if named else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in named}))
        assert row.labels == ",".join(sorted(labels | {label for _, label in named}))
        assert row.score == pytest.approx(best)
        labelled += bool(labels)
    assert 15 < labelled < 35


def brute_force_ranks(texts: dict, items: list, count: int) -> list[tuple]:
    counts = {key: Counter(WORD.findall(lower(text))) for key, text in texts.items()}
    counts = {key: terms for key, terms in counts.items() if terms}
    n, total = len(counts), sum(terms.total() for terms in counts.values())
    df = Counter(term for terms in counts.values() for term in terms)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(WORD.findall(lower(text)))
    out = []
    for item, terms in wanted.items():
        scores = []
        for key, found in counts.items():
            m, score = 50 + 50 * found.total() * n // total, 0
            for term in terms & found.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                score += weight * (10**9 * found[term] // (1000 * found[term] + 20 * m))
            if score:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:count], 1)]
    return out


@pytest.mark.parametrize("limits", [{}, {"BLOCK_DOCS": 7, "ITEM_TERMS": 60}])
def test_ranks_equal_the_scores_of_all_documents(spark, folder, monkeypatch, limits):
    path, texts, items = folder
    for name, value in limits.items():  # several blocks and passes
        monkeypatch.setattr(lexical_search, name, value)
    docs, asked = jobs.table(spark, path, "documents"), jobs.table(spark, path, "benchmark")
    for count in (1, 8, 50):
        found = lexical_search.best_documents(docs, asked, count).collect()
        assert sorted(map(tuple, found), key=repr) == sorted(brute_force_ranks(texts, items, count), key=repr)


def test_ranks_of_many_alike_documents(spark):
    chance = random.Random(4)
    words = [f"w{i}" for i in range(90)]
    texts = {i: " ".join(chance.choices(words, weights=range(1, 91), k=chance.choice([3, 10, 60]))) for i in range(1500)}
    texts |= {i: "w1 w2 w3" for i in range(1500, 1700)}  # ties
    items = [(i, " ".join(chance.sample(words, 20))) for i in range(12)] + [(99, " ".join(words))]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = lexical_search.best_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 50).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force_ranks(texts, items, 50))


def brute_force_alignment(text: str, a, b) -> list[tuple[list[int], list[int]]]:
    """Groups of both tokenizers' ids, by walking through the bytes of one text."""
    if not text:
        return []
    encoding, pieces = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    decoded = b"".join(bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(pieces, b.id_to_piece(pieces)))
    if decoded != (" " + text).encode():
        return []
    ends: dict[int, tuple[list, list]] = {}
    for side, ids in enumerate((encoding.ids, pieces)):
        at = 0
        for i in ids:
            if side:
                at += 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
            else:
                at += len(a.id_to_token(i))
            ends.setdefault(at, ([], []))[side].append(i)
    groups, held = [], ([], [])
    for end in sorted(ends):
        for side in (0, 1):
            held[side].extend(ends[end][side])
        if ends[end][0] and ends[end][1]:
            groups.append(held)
            held = ([], [])
    assert held == ([], [])
    return groups


def test_alignments_equal_a_walk_through_each_text(spark, folder):
    import sentencepiece
    from tokenizers import Tokenizer

    path, texts, _ = folder
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    groups = {key: brute_force_alignment(text, a, b) for key, text in texts.items()}
    links = Counter((x[-1], y[-1]) for found in groups.values() for x, y in found)
    best: dict[int, int] = {}
    for (_, y), n in links.items():
        best[y] = max(best.get(y, 0), n)
    assert groups[304] and groups[306] and not groups[305]
    rows = jobs.token_alignments(spark, path).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        found = groups[row.doc_id]
        counts = [(links[x[-1], y[-1]], best[y[-1]]) for x, y in found]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        assert (row.n_a, row.n_b) == (sum(len(x) for x, _ in found), sum(len(y) for _, y in found))
        assert row.n_groups == row.n_links == len(found)
        assert (row.n_best, row.count_sum) == (sum(n == top for n, top in counts), sum(n for n, _ in counts))
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if found else "")


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for job in (jobs.document_licenses, jobs.ranked_documents, jobs.token_alignments):
        assert job(spark, str(tmp_path)).count() == 0


def test_long_texts_are_aligned_in_many_lanes(monkeypatch):
    chance = random.Random(2)
    a = sorted(chance.sample(range(1, 9999), 3000)) + [9999]
    b = sorted(chance.sample(range(1, 9999), 4000)) + [9999]
    import numpy as np

    for lane in (1, 50, 1024, 10**6):
        monkeypatch.setattr(token_alignment, "LANE_BYTES", lane)
        at_a, at_b = token_alignment.common_ends(np.array(a), np.array(b))
        assert [a[i] for i in at_a] == [b[i] for i in at_b] == sorted(set(a) & set(b))
