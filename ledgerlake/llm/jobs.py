"""The text operators as jobs over a folder of tables: documents, benchmark and pages.

Each takes the session and the folder and returns a table of results, with digests in
place of long texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import alignment, decontamination, infilling, language, near_duplicates, packing, page_text
from ledgerlake.llm import repeated_passages, secret_scans
from ledgerlake.llm import token_counts as counts
from ledgerlake.llm import web_archives as archives
from ledgerlake.llm.common import table
from ledgerlake.sources.store import storage_root

SEQUENCE_LENGTH = 2048
TOKEN_LIMIT = 1024


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the documents lies in training sequences of 2048."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_LENGTH)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, link by link."""
    near = near_duplicates.Similarity(words=3, percent=85)
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), near)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back and say what each record holds.

    Digests and sizes of responses are taken from the payloads read; revisits have none,
    theirs are those in their headers.
    """
    path = f"{storage_root(spark)}/text/archives-{uuid.uuid4().hex}"
    archives.write_archives(archives.archive_records(table(spark, folder, "pages")), path)
    records = archives.read_archives(spark, path)
    response = F.col("record_type") == "response"

    def page(name: str):
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, archives.sha1_base32(F.col("payload"))).otherwise(
            F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", F.when(~response, page("refers_to")).alias("refers_to"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 1024 tokens."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    counted = counts.count_tokens(documents, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes that earlier ones have."""
    left = repeated_passages.remove_repeated(table(spark, folder, "documents").select("doc_id", "text"), 50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten words in a row of a benchmark item."""
    found = decontamination.phrase_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    return language.document_languages(table(spark, folder, "documents"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and random strings."""
    documents = table(spark, folder, "documents")
    found = secret_scans.find_secrets(documents, secret_scans.fit(secret_scans.labelled_samples(documents)))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != secret_scans.RANDOM)
    return found.select("doc_id", *map(count, secret_scans.PATTERNS),
                        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and rebuilt from that."""
    made = infilling.fill_in_middle(table(spark, folder, "documents"))
    back = infilling.original(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece model match in every document."""
    aligned = alignment.align(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
