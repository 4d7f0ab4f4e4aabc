"""One job per operator: each applies it to its whole table, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import (
    chat, collocations, fingerprints, licenses, mixing, packing, passages, quality, rules, search, secrets, simhash, toxicity)
from accesslens.llm.tables import KEY, id_or_null, read
from accesslens.llm.tokens import vocabulary
from accesslens.session import new_run_dir, store

#: Sources weigh 5, 2, 1, repeating in code-point order.
SOURCE_WEIGHT = "element_at(array(5, 2, 1), CAST(place % 3 + 1 AS int))"


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest ``doc_id`` of its near-duplicate component."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, distance=3)
    return found.select(id_or_null(), simhash.hex_fingerprint().alias("fingerprint"), id_or_null("component_id"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Sources weigh 5, 2, 1, repeating in code-point order, and share 150% of all words.
    """
    folder = new_run_dir(spark, "mixing")
    sized = store(mixing.sizes(read(spark, tables_dir, "documents")), folder, "sizes")
    rates = mixing.with_seeds(sized, mixing.source_rates(sized, SOURCE_WEIGHT, share=1.5, most=2.0))
    return mixing.taken(sized, rates).select(
        id_or_null(), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as each of its participants would lead it."""
    return chat.perspectives(read(spark, tables_dir, "conversations"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the documents is held out from training."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, read(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected quality grade of every document, 0 to 2, and whether it is good enough to keep."""
    docs = read(spark, tables_dir, "documents")
    model = quality.train(docs, quality.grades(read(spark, tables_dir, "labels")))
    graded = docs.select("doc_id", quality.tail_probabilities(model, F.col("text")).alias("reached"))
    return graded.select("doc_id", (F.col("reached")[0] + F.col("reached")[1]).alias("expected_grade"),
                         F.col("reached")[0].alias("sound"), F.col("reached")[1].alias("clean"),
                         (F.col("reached")[0] >= quality.LEAST_PROBABILITY).alias("kept"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when 50-word passages stay only where they first occur."""
    plain, cut = passages.repeated_passages(read(spark, tables_dir, "documents"), size=50)
    return plain.join(cut, KEY, "left").select(
        id_or_null(), "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, and how near they are to an edited copy's and to the next document's."""
    found = fingerprints.edited_likeness(read(spark, tables_dir, "documents"))
    return found.select(id_or_null(), "n_chars", "edited_sha256", fingerprints.text_form(F.col("draws")).alias("fingerprint"),
                        fingerprints.text_form(F.col("edited_draws")).alias("edited_fingerprint"), "near_edited", "near_next")


def rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    judged = rules.quality(read(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).select(
        id_or_null(), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("good") >= 0.5)).alias("kept"), "good", *rules.RULES)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document; an empty list where there is none."""
    docs = read(spark, tables_dir, "documents")
    return licenses.by_document(docs, licenses.train(docs)).select(id_or_null(), "notices")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.ranked(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=20)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with a digest of those in known forms."""
    found = secrets.scan(read(spark, tables_dir, "documents"))
    known = F.concat(*secrets.KNOWN)
    return found.select(id_or_null(), *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in secrets.KNOWN],
                        F.sha2(secrets.written(known), 256).alias("base_sha256"),
                        secrets.written(F.concat(known, "random")).alias("spans"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases per language whose two or three words most belong together."""
    return collocations.collocations(read(spark, tables_dir, "documents"), longest=3, least=10, top=2000)
