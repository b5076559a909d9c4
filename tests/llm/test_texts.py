"""Operators on document texts against brute force over small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, lower, sentence

from tripstar.llm import decontaminate, language_id, passages, quality, simhash, token_store
from tripstar.llm.components import connected_components
from tripstar.llm.storage import new_folder

#: Made-up words that punctuation and line breaks part in different ways.
ODD_WORDS = "a b.\nc d.\n\ne don't. f's, x_.y 3.14,5 é.è: (g)...\nh .,;\n! i\n, \u4f60\u597d. j\u0301. k.\r\nl 's.t \n"


def test_tokens_are_read_back_by_key(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs, texts = documents(spark)
    more = [(100, "a  b <|endoftext|>  ", *[None] * 5), (101, "tab\t x  y", *[None] * 5), (102, ODD_WORDS, *[None] * 5), (None, "no key", *[None] * 5)]
    docs = docs.union(spark.createDataFrame(more, SCHEMA))
    store = token_store.write_tokens(docs, new_folder(spark, "tokens"), path, end_id=0, vocabulary=50_257)
    rows = {r.key: r for r in token_store.read_tokens(store, docs.select("doc_id")).collect()}
    encode, start = Tokenizer.from_file(path).encode, 3  # after "no key" and its end id
    assert len(encode("no key", add_special_tokens=False).ids) + 1 == 3
    for key, text in sorted({**texts, 100: more[0][1], 101: more[1][1], 102: ODD_WORDS}.items()):
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(rows[key].ids, "<u4").tolist() == ids
        assert (rows[key].start, rows[key].n_tokens) == (start, len(ids))
        start += len(ids)
    opened = token_store.TokenStore.open(store.folder)
    assert opened.get(100).tolist() == np.frombuffer(rows[100].ids, "<u4").tolist()
    assert opened.get(12345) is None


def test_every_copy_of_a_document_is_read_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(1, "one two"), (1, "one two"), (2, "three"), (1, "one two"), (3, ""), (2, "three"), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    store = token_store.write_tokens(docs, new_folder(spark, "tokens"), path, end_id=0, vocabulary=50_257, by_key=False)
    found = token_store.read_tokens(store, docs.select("doc_id").distinct()).orderBy("start").collect()
    assert [r.key for r in found] == [1, 1, 2, 1, 3, 2]
    assert len({r.start for r in found}) == 6 and len({(r.key, bytes(r.ids)) for r in found}) == 3
    opened = token_store.TokenStore.open(store.folder)
    assert opened.get(1, 2).tolist() == opened.get(1).tolist() and opened.get(1, 3) is None


def test_new_words_of_a_text_are_encoded_in_one_call(monkeypatch):
    encoder = token_store.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "<u2")
    encode, calls = encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda text: calls.append(text) or encode(text))
    texts = ["one two three, four.", " two one five\n", "one\nsix. two é.\u4f60 ", "", "one two"]
    assert [encoder(text) for text in texts] == [encode(text).tobytes() for text in texts]
    assert len(calls) == len(texts)


def test_words_with_bytes_that_the_vocabulary_lacks(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "\u0120": 2}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "small.json"))
    encoder = token_store.WordEncoder(path, "<u2")
    for text in ("a c b", "cc ab c", "b a"):
        assert encoder(text) == np.array(tokenizer.encode(text).ids, "<u2").tobytes()


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_links_keep_every_group_whole(spark, distance):
    chance = np.random.default_rng(distance)
    values = chance.integers(-(2**63), 2**63, 60)
    near = [values[0]]
    for _ in range(150):  # one crowded group, in which many fingerprints share variants
        near.append(near[chance.integers(len(near))] ^ np.int64(1) << np.int64(chance.integers(63)))
    values = np.unique(np.concatenate([values, near])).tolist()
    prints = spark.createDataFrame(list(enumerate(values)), "id long, print long")
    found = {r.node: r.component for r in connected_components(simhash.links(prints, distance)).collect()}
    groups = list(range(len(values)))
    apart = np.bitwise_count(np.array(values)[:, None].view(np.uint64) ^ np.array(values)[None].view(np.uint64))
    for _ in values:
        groups = [min(groups[j] for j in np.flatnonzero(row <= distance)) for row in apart]
    assert [found.get(i, i) for i in range(len(values))] == groups


def test_near_duplicates_of_odd_texts(spark):
    docs, texts = documents(spark)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs, distance=2, shingle=3).collect()}
    assert len(rows) == len(texts)
    assert rows[29].component_id == 0
    empty = [i for i, text in texts.items() if not (text or "").split()]
    assert {rows[i].fingerprint for i in empty} == {"0" * 16}
    assert {rows[i].component_id for i in empty} == {min(empty)}


@pytest.fixture
def no_broadcasts(spark):
    """Lets every join fail that sends a table through the driver."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_near_duplicates_send_no_table_to_the_driver(spark, no_broadcasts):
    docs, texts = documents(spark)
    assert len(simhash.near_duplicates(docs, distance=2, shingle=3).collect()) == len(texts)


def test_dropping_near_duplicates_sends_no_table_to_the_driver(spark, no_broadcasts):
    docs, _ = documents(spark)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.union(docs.limit(1)), "").collect()
    ids = [row.doc_id for row in kept]
    assert 0 in ids and 29 not in ids and len(ids) == len(set(ids))


@pytest.mark.parametrize("index_bytes", [decontaminate.INDEX_BYTES, 300])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", index_bytes)
    docs, texts = documents(spark)
    items = [(1, texts[3]), (2, " ".join(texts[4].split()[5:17])), (3, "One, TWO"), (4, None), (5, "?!"), (None, texts[5]), (6, sentence(99, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", decontaminate.benchmark_overlap(benchmark).alias("found")).collect()
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    passages_of = {}
    for item, text in items:
        words = pattern.findall(lower(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            passages_of.setdefault(tuple(words[i : i + n]), set()).add(item)
    for row in found:
        words, hit, ids = pattern.findall(lower(texts[row.doc_id])), set(), set()
        for n in {len(passage) for passage in passages_of}:
            for i in range(len(words) - n + 1):
                if items_there := passages_of.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    ids |= items_there
        assert (row.found.n_words, row.found.n_hit) == (len(words), len(hit))
        assert row.found["items"] == sorted(str(i) for i in ids if i is not None)


def test_repeated_passages_are_cut_from_later_documents(spark):
    docs, texts = documents(spark)
    found = passages.repeated_passages(docs, min_words=20)
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {0, 29, 30, 31, 32}
    assert not rows[0].removable and not rows[31].removable
    assert rows[32].first_keys == [31] and rows[29].first_keys == [0]
    kept = {r.doc_id: r.text for r in passages.without_repeats(docs, found).collect()}
    assert kept[31] == texts[31] and kept[35] == texts[35] and kept[33] is None
    assert len(kept[32].split()) < 30 and kept[32].split()[:5] == texts[32].split()[:5]


def shared_words(texts: dict[int, list[str]], n: int) -> dict[int, tuple[set[int], set[int], set[int]]]:
    """Per text: words in ``n`` that another text has in a row, those that an earlier one has, and the first such texts."""
    holders = {}
    for doc, words in texts.items():
        for i in range(len(words) - n + 1):
            holders.setdefault(tuple(words[i : i + n]), set()).add(doc)
    found = {}
    for doc, words in texts.items():
        repeated, extra, firsts = found[doc] = set(), set(), set()
        for i in range(len(words) - n + 1):
            docs = holders[tuple(words[i : i + n])]
            if len(docs) > 1:
                repeated |= set(range(i, i + n))
                if min(docs) < doc:
                    extra |= set(range(i, i + n))
                    firsts.add(min(docs))
    return found


def test_repeated_passages_match_brute_force(spark):
    chance = random.Random(5)
    sources = [sentence(i, 60).split() for i in range(12)] + [["la", "di", "da"] * 20, ["so"] * 60]
    texts = {}
    for doc in range(150):  # pieces of 5 to 50 words, between words of the text's own
        texts[doc] = sentence(1000 + doc, 8).split()
        for part in range(4):
            source, start = chance.choice(sources), chance.randrange(40)
            texts[doc] += source[start : start + chance.randint(5, 50)] + sentence(9000 + 4 * doc + part, chance.randint(0, 3)).split()
    docs = spark.createDataFrame([(doc, chance.choice([" ", "\n", " \t "]).join(words)) for doc, words in texts.items()], "doc_id long, text string")
    content = {r.doc_id: r.text.encode() for r in docs.collect()}
    found = {doc: (set(), set(), set()) for doc in texts}
    for row in passages.repeated_passages(docs, min_words=20).collect():
        repeated, extra, firsts = found[row.doc_id]
        for part, into in [(row, repeated), *[(part, extra) for part in row.removable]]:
            before, inside = (len(content[row.doc_id][a:b].split()) for a, b in ((0, part.start), (part.start, part.stop)))
            assert inside == part.words >= 20
            into |= set(range(before, before + inside))
        firsts |= set(row.first_keys)
    assert found == shared_words(texts, 20)


def test_common_short_phrases_are_no_passage(spark):
    phrases = [sentence(i, 6) for i in range(10)]
    texts = [" ".join(random.Random(i).sample(phrases, 10)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {doc for doc, (repeated, _, _) in shared_words({i: t.split() for i, t in enumerate(texts)}, 20).items() if repeated}
    assert {r.doc_id for r in passages.repeated_passages(docs, min_words=20).collect()} == expected
    assert len(expected) < 40


def test_passages_without_spaces_are_found(spark):
    # Made-up runs of ideographs and of encoded bytes.
    chance = random.Random(8)
    signs = ["".join(chr(chance.randrange(0x4E00, 0x9FFF)) for _ in range(n)) for n in (30, 25, 30, 19)]
    data = ["".join(chance.choices("abcdefXYZ0123456789+/", k=n)) for n in (2000, 300, 300)]
    texts = [signs[0] + signs[1], signs[1] + signs[2], signs[3] + "a", "b" + signs[3], data[1] + data[0], data[0] + data[2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.repeated_passages(docs, min_words=20)
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {0, 1, 4, 5} and rows[1].words == 25 and rows[1].first_keys == [0]
    kept = {r.doc_id: r.text for r in passages.without_repeats(docs, found).collect()}
    assert kept[1] == signs[2] and kept[0] == texts[0] and len(kept[5]) < 400


def test_models_learn_and_score_odd_texts(spark):
    # Two made-up languages that differ in their letters; shouting marks bad texts.
    rows = []
    for i in range(200):
        text = sentence(i, 30)
        text = text.translate(str.maketrans("aeiou", "äëïöü")) if i % 2 else text
        rows.append((i, text.upper() + "!!!" if i % 3 == 0 else text, "xx" if i % 2 else "en", int(i % 3 > 0), len(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good int, n_chars long")
    learned, held = docs.where("doc_id < 140"), docs.where("doc_id >= 140")
    found = held.select("lang", "good", language_id.learn(learned).predict().alias("found"), quality.learn(learned, label="good").score().alias("score")).collect()
    assert np.mean([r.found.lang == r.lang for r in found]) > 0.95
    assert np.mean([(r.score >= 0.5) == r.good for r in found]) > 0.95
    odd, texts = documents(spark)
    rows = odd.select("doc_id", language_id.learn(learned).predict().alias("found"), quality.learn(learned, label="good").score().alias("score")).collect()
    assert {r.doc_id for r in rows if r.found.lang == "und"} == {i for i, t in texts.items() if not any(map(str.isalpha, t or ""))}
    assert all(0 <= r.score <= 1 and 0 <= r.found.score <= 1 for r in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(docs, distance=2, shingle=3).count() == 0
    assert passages.repeated_passages(docs, min_words=20).count() == 0
    assert docs.select(decontaminate.benchmark_overlap(items)).count() == 0
    some, _ = documents(spark)
    assert {r[0] for r in some.select(decontaminate.benchmark_overlap(items)["n_hit"]).collect()} == {0}
    assert {r[0].lang for r in some.select(language_id.learn(docs).predict()).collect()} == {"und"}
    labelled = docs.selectExpr("*", "1 AS good")
    scores = {r[0] for r in some.select(quality.learn(labelled, label="good").score()).collect()}
    assert all(abs(score - 0.5) < 0.2 for score in scores)


@pytest.mark.parametrize("words", [5, 20])
def test_an_inserted_word_moves_only_the_cuts_near_it(words):
    text = sentence(77, 600).split()
    longer = [*text[:300], "inserted", *text[300:]]

    def chunks(text, gap):
        found = passages.Chunks([gap.join(text).encode()], words)
        return {(int(a), int(c)): int(first) for a, c, first in zip(found.anchors, found.contents, found.first)}

    before, after = chunks(text, " "), chunks(longer, "\n ")
    assert len(before) > 600 / words
    assert all(300 - 3 * words < before[chunk] < 300 + 3 * words for chunk in before.keys() - after.keys())
    assert len(before.keys() - after.keys()) <= 8
