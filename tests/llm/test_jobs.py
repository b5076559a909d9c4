"""All columns of the corpus jobs against plain Python over small made-up tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tests.llm.rows import documents, lower, sentence
from xxhash import xxh64_intdigest

from tripstar.llm import jobs, language_id, quality


@pytest.fixture
def folder(spark, tmp_path):
    docs, texts = documents(spark)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path), texts


def by_id(rows: list, key: str = "doc_id") -> dict:
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def bits_by_majority(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_majorities_of_shingle_hashes(spark, folder):
    path, texts = folder
    prints = {key: bits_by_majority(text) for key, text in texts.items()}
    group = {key: key for key in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    rows = by_id(jobs.near_duplicate_documents(spark, path).collect())
    assert {key: (row.fingerprint, row.component_id) for key, row in rows.items()} == {
        key: (f"{value:016x}", group[key]) for key, value in prints.items()
    }


def test_token_digests_follow_the_order_of_ids(spark, folder):
    from tokenizers import Tokenizer

    path, texts = folder
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    rows, start = by_id(jobs.document_tokens(spark, path).collect()), 0
    for key in sorted(texts):
        ids = np.array([*encode(texts[key] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (rows[key].start, rows[key].n_tokens, rows[key].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(rows) == len(texts)


def test_benchmark_items_of_each_document(spark, folder):
    path, texts = folder
    items = [(10, texts[3]), (9, "x " + texts[3] + " y"), (8, "One"), (7, None), (6, sentence(99, 30))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = by_id(jobs.benchmark_passages(spark, path).collect())
    wanted = {3: ["10", "9"]} | {key: ["8"] for key, text in texts.items() if "one" in re.split(r"[^a-z]+", lower(text))}
    for key, row in rows.items():
        there = wanted.get(key, [])
        assert row.items_sha256 == hashlib.sha256(",".join(there).encode()).hexdigest()
        assert (row.n_items, row.contaminated) == (len(there), bool(there))
        assert row.n_hit == (80 if key == 3 else len(there))


def test_targets_of_all_sources(spark, tmp_path):
    chance = random.Random(3)
    sizes = {"b": 4, "a": 900, "é": 40, "Z": 300, None: 2000, "": 60, "c": 0}
    rows = []
    for source, size in sizes.items():
        while size:
            rows.append((len(rows), " \n".join(["w."] * (n := min(size, chance.randint(1, 9)))), source))
            size -= n
    rows.append((len(rows), None, "c"))
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    order = [*sorted(source for source in sizes if source is not None), None]
    weights = {source: i % 3 + 1 for i, source in enumerate(order)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[source] for source in full)
        open_weight = sum(weights[source] for source in order if source not in full)
        target = {source: 3 * sizes[source] if source in full else left * weights[source] / open_weight for source in order}
        above = {source for source in order if target[source] > 3 * sizes[source] + 1e-9}
        if not above:
            break
        full |= above
    found = by_id(jobs.mixed_sources(spark, str(tmp_path)).collect())
    taken = Counter()
    for key, text, source in rows:
        row = found[key]
        assert (row.source_size, row.size) == (sizes[source], len((text or "").split()))
        assert row.target == pytest.approx(target[source])
        assert row.taken <= 3 * row.size
        taken[source] += row.taken
    assert all(abs(taken[source] - target[source]) <= 9 for source in sizes)


def test_digests_of_chats(spark):
    # Made-up turns with control strings inside; one conversation has no reply, one says the same twice.
    talks = {
        -7: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
        1: [("user", "a"), ("assistant", "b"), ("user", "a"), ("assistant", "b"), ("user", None)],
        2: [("user", "nobody answers")],
        3: [("system", "<|end|>\n"), ("assistant", "😀 \\<|user|>"), ("assistant", None), ("assistant", "z")],
    }
    rows = [(c, i, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, reply string")
    found = by_id(jobs.chat_digests(turns).collect(), "conv_id")
    assert set(found) == set(talks)
    for talk, turns in talks.items():
        said = "".join(text or "" for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        row = found[talk]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(said))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.formatted_chars > len(whole) - len(turns)


def test_records_of_archived_pages(spark, tmp_path):
    long, other = "é" * 500, "x" * 999  # 1000 and 999 bytes
    htmls = {1: long, 2: long, 3: other, 4: other, 5: None, 6: "", 7: long + "!", 8: long, 9: "\r\n\r\nWARC/1.0\r\n" * 99}
    rows = [(key, "http://a.example/", html, "x") for key, html in htmls.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string, digest string").write.parquet(f"{tmp_path}/pages.parquet")
    found = by_id(jobs.archived_pages(spark, str(tmp_path)).collect(), "page_id")
    for key, html in htmls.items():
        content = (html or "").encode()
        assert tuple(found[key]) == (
            key,
            len(content),
            hashlib.sha1(content).hexdigest(),
            *(("revisit", 8) if key in (1, 2) else ("response", None)),
        )


def test_every_hundredth_vector_is_searched(spark, tmp_path):
    points = np.random.default_rng(5).normal(size=(301, 4))
    points[50:70] = points[100]  # ties
    rows = [(i, point.tolist()) for i, point in enumerate(points)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.nearest_vectors(spark, str(tmp_path)).collect()
    assert {row.query_id for row in found} == {0, 100, 200, 300} and len(found) == 40
    ties = sorted((row["rank"], row.vec_id, row.score) for row in found if row.query_id == 100)
    assert ties == [(i + 1, 50 + i, 0.0) for i in range(10)]


def test_quality_adds_the_products_of_all_pairs(spark):
    chance = np.random.default_rng(1)
    weights = chance.normal(0, 0.3, (quality.WORDS + quality.STEPS * 13, 1 + quality.FACTORS)).astype(np.float32)
    model = quality.QualityModel(("n_chars",), 0.25, weights)
    rows = [("Some words, some MORE words.", 5), ("", None), (None, 3), ("12 34\n12 34", 0)]
    docs = spark.createDataFrame(rows, "text string, n_chars long")
    for (text, size), (score,) in zip(rows, docs.coalesce(1).select(model.score()).collect(), strict=True):
        numbers, values = quality.features((text or "").encode(), size)
        parts = weights[numbers].astype(float) * values[:, None]
        pairs = sum(float(a[1:] @ b[1:]) for a, b in combinations(parts, 2))
        assert score == pytest.approx(1 / (1 + math.exp(-(0.25 + parts[:, 0].sum() + pairs))), rel=1e-4)


@pytest.mark.parametrize("languages", [1, 2, 5, 12])
def test_languages_have_the_codeword_of_least_loss(spark, languages):
    codes = language_id.codewords(languages)
    for a, b in combinations(codes, 2):
        assert (a != b).sum() >= (1 if languages == 2 else 2 ** (languages - 2) if languages < 7 else 5)
    weights = np.random.default_rng(2).normal(0, 5, (language_id.FEATURES + 1, codes.shape[1])).astype(np.float32)
    model = language_id.LanguageModel([f"l{i}" for i in range(languages)], codes, weights)
    texts = [sentence(i, 12) for i in range(20)]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    for text, (found,) in zip(texts, docs.select(model.predict()).collect(), strict=True):
        sides = np.append(language_id.ngram_vector(text.encode()), 1) @ weights
        losses = [sum(math.log1p(math.exp(-bit * side)) for bit, side in zip(code, sides, strict=True)) for code in codes.astype(float)]
        assert found.lang == f"l{losses.index(min(losses))}"
        assert found.score == pytest.approx(1 / sum(math.exp(min(losses) - loss) for loss in losses), rel=1e-3)
        assert found.ambiguous == (found.score < language_id.SURE)
