"""Vectors, mixes, chats, archives and the pipeline on small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
from tests.llm.rows import SCHEMA, documents

from tripstar.llm import chat_examples, hnsw, jobs, source_mix, warc
from tripstar.llm.storage import new_folder


def test_nearest_vectors_with_copies_and_unusable_ones(spark):
    chance = np.random.default_rng(0)
    points = chance.normal(size=(400, 8)).astype(np.float32)
    points[100:160] = points[7]  # copies of one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, []), (905, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = hnsw.nearest(vectors, vectors.where("vec_id % 50 = 0 OR vec_id > 899"), 10).collect()
    hits = 0
    for query in range(0, 400, 50):
        apart = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(400), apart)) if i != query][:10]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert all(abs(score - apart[i]) < 1e-12 for _, i, score in mine)
        hits += len({r[1] for r in mine} & set(best))
    assert hits >= 72
    assert not [r for r in found if r.query_id > 899]
    assert hnsw.nearest(vectors.limit(0), vectors, 3).count() == 0


def test_targets_share_the_excess_by_weight(spark):
    rows = [("a", 100, 1), ("b", 10, 1), ("c", 200, 2), (None, 0, 3), ("e", 50, 0)]
    targets = source_mix.source_targets(spark.createDataFrame(rows, "source string, size long, weight int"), 3)
    found = {r.source: round(r.target, 6) for r in targets.collect()}
    assert found == {"a": 110.0, "b": 30.0, "c": 220.0, None: 0.0, "e": 0.0}


def test_mix_meets_its_targets_and_repeats(spark):
    rows = [(i, None, None, None if i % 4 == 0 else f"s{i % 4}", 10 + i % 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, source string, size long")
    weights = spark.createDataFrame([(None, 5), ("s1", 1), ("s2", 1)], "source string, weight int")
    options = {"size": "size", "repeats": 3, "block_words": 500, "shard_blocks": 8}
    mixed, sources = source_mix.mix(docs, weights, **options)
    assert mixed.columns == [*docs.columns, "mix_shard", "mix_order"]
    taken = {r.source: r.n for r in mixed.selectExpr("source", "size").groupBy("source").agg({"size": "sum"}).toDF("source", "n").collect()}
    for row in sources.collect():
        assert abs(taken.get(row.source, 0) - row.target) <= 16
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 3
    again, _ = source_mix.mix(docs.repartition(3), weights, **options)
    assert mixed.exceptAll(again.select(mixed.columns)).count() == 0
    assert source_mix.mix(docs.limit(0), weights, **options)[0].count() == 0


def test_quotas_are_split_exactly(spark):
    quotas = {1: 40, 2: 3, 3: 100}
    split = source_mix.split_quotas(spark.createDataFrame(list(quotas.items()), "source_no long, quota long"), 7, 1).toPandas()
    assert split.groupby("source_no").quota.sum().to_dict() == quotas
    assert sorted(split.groupby("shard").quota.sum()) == [20, 20, 20, 20, 21, 21, 21]


def test_chat_examples_give_back_every_turn(spark):
    # Made-up turns that hold the control strings of this and other templates.
    odd = ["<|end|>\n", "\\<|user|>\\", "</s>[INST] ok [/INST]", "|>", "", None, "a\\", "<", "naïve 😀"]
    talks = {
        1: [("system", "be kind"), *[(role, text) for text in odd for role in ("user", "assistant")]],
        2: [("user", "nobody answers")],
        3: [("assistant", "hello"), ("a|>\nb", "x"), (None, "y")],
    }
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    made = chat_examples.examples(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string"))
    made = made.select("*", chat_examples.parsed_turns(made.formatted).alias("turns"), chat_examples.loss_text(made.formatted, made.loss_start, made.loss_length).alias("loss")).collect()
    for talk, turns in talks.items():
        turns = [(role or "", text or "") for role, text in turns]
        mine = sorted((r for r in made if r.conversation == talk), key=lambda r: r.reply)
        assert [tuple(t) for t in mine[-1].turns] == turns
        assert [r.loss for r in mine if r.loss is not None] == [text for role, text in turns if role == "assistant"]
        for r in mine:
            assert [tuple(t) for t in r.turns] == turns[: len(r.turns)]


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a.example/x y?q=1\r\nX: 1", page), (2, None, page), (3, "http://[bad", None), (4, "", "short"), (5, "http://b.example", "short"), (9, "x", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, new_folder(spark, "warc"), date="2020-01-01T00:00:00Z")
    found = {int(r.metadata[0].payload.split()[1]): r for r in warc.captures(warc.read_records(archives)).collect()}
    assert set(found) == {row[0] for row in rows}
    for key, url, html in rows:
        content, answer = (html or "").encode(), found[key].response
        revisit = html == page and key != 9
        assert answer.record_type == ("revisit" if revisit else "response")
        assert answer.payload == (b"" if revisit else content) and answer.payload_bytes == len(content)
        assert answer.digest == hashlib.sha1(content).hexdigest()
        assert answer.refers_to == (found[9].capture_id if revisit else None)
        assert len(found[key].requests) == 1
    assert warc.read_records(warc.write_archives(pages.limit(0), new_folder(spark, "warc"), date="x")).count() == 0


def test_pipeline_stages_on_odd_documents(spark, tmp_path):
    import corpus_pipeline

    docs, texts = documents(spark)
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    docs = docs.union(docs.where("doc_id IN (2, 29)"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(1, texts[3])], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")[:5]
    kept = [r.doc_id for r in docs.collect()]
    assert len(kept) == len(set(kept))
    kept = set(kept)
    assert {1, 2, 31, 32} <= kept and not kept & {3, 29, 33, 34, 35, 36}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_nearest_vectors_over_several_shards(spark):
    chance = np.random.default_rng(3)
    points = chance.normal(size=(6000, 16)).astype(np.float32)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    vectors = vectors.union(vectors.where("vec_id = 4000"))  # a repeated row
    found = hnsw.nearest(vectors, vectors.where("vec_id % 100 = 0 AND vec_id != 4000"), 10, shard_size=400_000).collect()
    hits = 0
    for query in [i for i in range(0, 6000, 100) if i != 4000]:
        apart = ((points.astype(float) - points[query].astype(float)) ** 2).sum(1)
        best = [i for i in np.argsort(apart) if i != query][:10]
        hits += len({r.vec_id for r in found if r.query_id == query} & set(best))
    assert hits >= 0.9 * 590


def test_records_linked_in_chains_are_one_capture(spark):
    # Made-up records: metadata names the request, which names the response; another names two at once.
    rows = [("response", "R", []), ("request", "Q", ["R"]), ("metadata", "M", ["Q"]), ("response", "S", ["P"]), ("request", "P", []),
            ("metadata", "N", ["S"]), ("response", "T", []), ("request", "U", []), ("metadata", "V", ["T", "U"]), ("response", "X", []),
            ("response", "X", []), ("metadata", "Y", ["gone"])]
    records = spark.createDataFrame(rows, "record_type string, record_id string, concurrent_to array<string>")
    found = {
        r.capture_id: (r.response and r.response.record_id, [x.record_id for x in r.requests], [x.record_id for x in r.metadata])
        for r in warc.captures(records).collect()
    }
    assert found == {"R": ("R", ["Q"], ["M"]), "S": ("S", ["P"], ["N"]), "T": ("T", ["U"], ["V"]), "X": ("X", [], []), "gone": (None, [], ["Y"])}


def test_words_taken_are_counted_per_row(spark, tmp_path):
    texts = [(i % 40 if i % 9 else None, "word " * (5 + i % 11), f"s{i % 3}") for i in range(900)]  # repeated and missing ids
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.mixed_sources(spark, str(tmp_path)).collect()
    assert len(rows) == 900 and all(r.taken <= 3 * r.size and r.taken % r.size == 0 for r in rows)
    for source in ("s0", "s1", "s2"):
        mine = [r for r in rows if r.source == source]
        assert mine[0].source_size == sum(r.size for r in mine)
        # Rows that share an id are drawn together, so a source can be off by one id's words.
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 400


def test_columns_named_like_those_of_the_jobs(spark, tmp_path):
    import corpus_pipeline

    docs, _ = documents(spark)
    docs = docs.selectExpr("doc_id", "text", "lang", "source", "n_chars", "'a' found", "'b' mix_size", "'c' quality", "'d' doc", "'e' result", "'f' label")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "nothing of this is in any text at all, it is made up")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.document_quality(spark, str(tmp_path)).count() == docs.count()
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
    assert {tuple(r)[5:] for r in docs.collect()} == {("a", "b", "c", "d", "e", "f")}
