"""The corpus operators applied to the tables of an input folder.

Every job takes a Spark session and a folder that holds its tables as
``<name>.parquet``, reads them whole, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm import (
    chat_examples,
    decontaminate,
    hnsw,
    language_id,
    lexical_search,
    license_scan,
    passages,
    quality,
    simhash,
    source_mix,
    token_alignment,
    token_store,
    warc,
)
from tripstar.llm.storage import new_folder, stored

#: Ids of the byte-level tokenizer file in the tokenizer folder.
VOCABULARY = 50_257


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, docs: DataFrame, by_key: bool = True) -> DataFrame:
    """Encode documents to binary shards; read each back by key and digest its ids."""
    store = token_store.write_tokens(
        docs, new_folder(spark, "tokens"), tokenizer_file(), end_id=0, vocabulary=VOCABULARY, by_key=by_key
    )
    return token_store.read_tokens(store, docs.select("doc_id").distinct()).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "shard"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of all documents, read back from their binary shards."""
    return token_digests(spark, table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over three-word shingles, and its group of those up to two bits apart."""
    return simhash.near_duplicates(table(spark, folder, "documents"), distance=2, shingle=3)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which."""
    overlap = decontaminate.benchmark_overlap(table(spark, folder, "benchmark"))
    found = table(spark, folder, "documents").select("doc_id", overlap.alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the distinct sources in order, null last."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source").distinct().select("source", ((number - 1) % 3 + 1).alias("weight"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    row = F.monotonically_increasing_id().alias("row")  # tells rows apart that share an id; fixed once stored
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"), row)
    docs = stored(docs, "sizes")
    mixed, sources = source_mix.mix(docs, cycling_weights(docs), size="size", repeats=3)
    copies = mixed.groupBy("row").agg(F.count("*").alias("copies"))
    sources = sources.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target")
    return (
        docs.join(sources, F.col("source").eqNullSafe(F.col("of")))
        .join(copies, "row", "left")
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"), "source")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from them."""
    made = chat_examples.examples(turns)
    reply = F.coalesce(chat_examples.loss_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length")), F.lit(""))
    made = made.withColumn("loss", F.struct("reply", reply.alias("text")))
    whole = made.groupBy("conversation").agg(
        F.max_by("formatted", "reply").alias("longest"),
        F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda r: r["text"]), "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    whole = whole.withColumn("turns", chat_examples.parsed_turns(F.col("longest")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return whole.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row's key falls into the fold that models don't learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out("doc_id", 5, 0))
    found = language_id.learn(docs.where("NOT held_out")).predict()
    found = docs.select("doc_id", "held_out", found.alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted quality of every document; a third of them is held out from learning."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out("doc_id", 3, 1))
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    known = docs.where("NOT held_out").select("doc_id", "text", "n_chars").join(labels, "doc_id")
    scores = quality.learn(known, label="label").score()
    scored = docs.select("doc_id", "held_out", scores.alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one, among all."""
    vectors = table(spark, folder, "embeddings")
    return hnsw.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of twenty or more words that other documents have too.

    removable_words counts what can be cut because documents with a smaller id,
    listed in first_ids, have it; it is 0 for a document that keeps its passages.
    """
    found = passages.repeated_passages(table(spark, folder, "documents"), min_words=20)
    removable = F.aggregate("removable", F.lit(0).cast("long"), lambda total, part: total + part["words"])
    return found.groupBy("doc_id").agg(
        F.count("*").alias("n_passages"),
        F.sum("words").alias("repeated_words"),
        F.sum(removable).alias("removable_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("first_keys")))).alias("first_ids"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and record type of every page, read back from its WARC archives."""
    pages = table(spark, folder, "pages")
    archives = warc.write_archives(pages, new_folder(spark, "warc"), date="2000-01-01T00:00:00Z")
    records = warc.read_records(archives)
    of_payload = F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(F.sha1("payload"))
    about = F.when(F.col("record_type") == "metadata", F.col("payload").cast("string"))
    records = records.withColumns({"digest": of_payload, "about": about}).drop("payload")
    found = warc.captures(records).select(
        "capture_id",
        F.regexp_extract(F.get("metadata", F.lit(0))["about"], r"page-id: (-?\d+)", 1).cast("long").alias("page_id"),
        "response.payload_bytes",
        F.col("response.digest").alias("payload_digest"),
        F.col("response.record_type"),
        F.col("response.refers_to").alias("original_id"),
    )
    found = stored(found, "captures")
    originals = found.where("record_type = 'response'").select(F.col("capture_id").alias("original_id"), F.col("page_id").alias("refers_to"))
    return found.join(originals, "original_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level tokenizer and a piece model cut every document, and how usual their links are.

    n_best counts links to the A token that most often goes with their B token, and
    count_sum adds up how often the corpus has each link.
    """
    docs = table(spark, folder, "documents")
    aligned = token_alignment.align(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stored(aligned.select("*", digest).drop("groups"), "alignments")
    counts = stored(token_alignment.pair_counts(aligned), "pair-counts")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).join(counts, F.col("pairs") == F.col("pair"))
    usual = links.groupBy(F.col("row").alias("of")).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.expr("times * links")).alias("count_sum")
    )
    return aligned.join(usual, F.col("row") == F.col("of"), "left").select(
        F.col("key").alias("doc_id"),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes, and where it names them."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", license_scan.licenses(docs).alias("found")).select("doc_id", "found.*")
    named = F.filter("places", lambda place: place["named"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    starts = F.transform(named, lambda place: place["start_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda place: place["score"])), F.lit(0.0)).alias("score"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match the words of each benchmark item best."""
    found = lexical_search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 50)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
