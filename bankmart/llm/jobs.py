"""Corpus jobs: each applies one operator to the tables of a folder and returns a summary of it.

Every function takes a session and the folder that holds ``documents.parquet``
and its companions. Digest columns let two runs be compared without moving texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.benchmarks import find_benchmark_passages
from bankmart.llm.chat import format_chats, loss_text, read_chat
from bankmart.llm.language import fit_language_model, identify_language
from bankmart.llm.lines import dedup_lines
from bankmart.llm.mixing import mix_sources
from bankmart.llm.prefixes import prefix_trie
from bankmart.llm.private import KINDS, find_private_data
from bankmart.llm.quality import judge_quality
from bankmart.llm.repair import repair_conversations
from bankmart.llm.repeats import remove_repeats
from bankmart.llm.similar import link_similar
from bankmart.llm.sites import host_links, judge_pages
from bankmart.llm.vectors import link_vectors


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(text, 256)


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of each document after lines of other documents are dropped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def quality_weight(labels: DataFrame) -> DataFrame:
    """Sampling weight per labelled document: 2 for good quality, 0.5 for bad, their mean if both."""
    return (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.avg(0.5 + 1.5 * F.col("quality")).alias("weight")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of all sources at their target weights."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, quality_weight(read_table(spark, folder, "labels")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents kept from training, by a checksum of their id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from the labelled ones not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Turn count and digests of each conversation, read back from its formatted text."""
    chats = format_chats(conversations)
    read = chats.select("conv_id", "formatted", read_chat(F.col("formatted")).alias("turns"),
                        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def repaired_chats(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, its cheapest repair and a digest of the repaired turns."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(conversations).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"),
        digest(F.array_join(lines, "\n")).alias("repaired_sha256"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame = None) -> DataFrame:
    """Nodes of the prefix trie of conversations, with a digest of the ids that end at each."""
    return prefix_trie(turns, conversations).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        digest(F.array_join(F.col("ends").cast("array<string>"), ",")).alias("ends_sha256"))


# Hosts and paths that are known to be good or bad.
SITE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
              ("com/de/", "block")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by ``SITE_RULES`` and by the trust that its host receives."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    return judge_pages(pages.select("page_id", "url"), host_links(pages), rules)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and those items."""
    found = find_benchmark_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                                    read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in each document, and how many of each kind the rules prove."""
    found = find_private_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in KINDS],
        digest(span_list(F.col("rule_spans"))).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is good and that it is toxic, and whether to keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    judged = judge_quality(docs, read_table(spark, folder, "labels"))
    return judged.withColumn("keep", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of each document after passages of earlier documents are removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", digest(F.col("text")).alias("kept_sha256"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings, whatever their labels."""
    return link_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return link_similar(docs).select("doc_id", "n_shingles", "component_id")
