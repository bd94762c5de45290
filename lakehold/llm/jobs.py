"""Corpus jobs over a folder of tables: documents, labels, pages, conversations and benchmark items.

Each job is `job(spark, source_dir)`; it applies one operator to its whole table and returns the
full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm import (
    chat,
    contamination,
    domain_scores,
    near_duplicates,
    packing,
    passage_quality,
    periodic_runs,
    quality_rules,
    repeated_runs,
    sentence_pieces,
    source_divergence,
    token_store,
    warc,
)
from lakehold.runtime import read_source


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Conversations rebuilt from an event log, with digests of what the rendered text reads back as."""
    rendered = chat.render(chat.fold_messages(events))
    read = rendered.select("conversation", "formatted", "loss_mask", chat.read_turns(F.col("formatted")).alias("turns"),
                           chat.learned_texts(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "formatted", "loss_mask")


def document_quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    docs = read_source(spark, source_dir, "documents")
    rules = quality_rules.fit_quality_rules(docs, read_source(spark, source_dir, "labels"))
    return quality_rules.judged(docs, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates.near_duplicates(read_source(spark, source_dir, "documents"), shingle_words=2)


def documents_without_repeated_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that earlier documents or lines already have."""
    return repeated_runs.delete_repeated_runs(read_source(spark, source_dir, "documents")).select(
        "doc_id", "text", "removed_runs")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_source(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return contamination.contaminated(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))


def documents_like_the_good(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-entropy difference of every document between texts labelled good and the whole corpus."""
    docs = read_source(spark, source_dir, "documents")
    good = read_source(spark, source_dir, "labels").where("quality = 1").select("doc_id")
    return domain_scores.domain_scores(docs, good)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's record, read back by its offset from archives that were written as single gzip streams."""
    records = warc.read_records(warc.archive_pages(read_source(spark, source_dir, "pages")))
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of every document; a quarter of the labels is held out to measure them."""
    docs, labels = read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = passage_quality.fit_passage_quality(docs, labels.where(~held_out))
    return passage_quality.score_passage_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place and checksum, read back from binary token shards through their index."""
    shards = token_store.write_tokens(read_source(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_checksums(shards)


def sentence_pieces_read_back(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_pieces(read_source(spark, source_dir, "documents"), model)
    return sentence_pieces.decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))


def diverging_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.source_divergence(read_source(spark, source_dir, "documents"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the run that repeats most often, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_periodic_runs(docs)
    most = F.expr("aggregate(runs, get(runs, 0), (m, r) -> IF(r.length * m.period > m.length * r.period, r, m))")
    lines = F.expr("transform(runs, r -> concat(concat_ws(',', r.start, r.length, r.period), '\n'))")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.col("text"), 256).alias("collapsed_sha256"))
