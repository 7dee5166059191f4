"""The corpus operators applied to the tables of a data folder.

Each function takes a session and a folder and returns one row per document of
``documents`` (packing: per piece), with digests that make runs comparable.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import credentials, decontamination, language, licenses, line_dedup, packing, personal_data, quality, similarity_join, token_codes, vector_codes, warc
from stockpulse.llm.storage import new_folder, stored
from stockpulse.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what the
    patterns find, and all spans."""
    docs = _documents(spark, data_dir)
    found = personal_data.find_personal_data(docs, personal_data.train_field(docs))
    ranks = F.create_map(*[F.lit(x) for i, kind in enumerate(personal_data.KINDS) for x in (kind, i)])
    ordered = F.array_sort(F.transform(F.concat("found", "added"), lambda s: F.struct(s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))
    counts = [_count("found", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("found"), 256).alias("base_sha256"), _listed(ordered).alias("spans"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return similarity_join.near_duplicates(_documents(spark, data_dir)).drop("key", "first_key")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' tokens to files, and read each document back from them."""
    path = new_folder(spark, "token-files")
    token_codes.write_token_files(_documents(spark, data_dir), path)
    return token_codes.read_documents(spark, path)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of benchmark items in every document."""
    found = decontamination.find_benchmark_passages(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out:
    a quarter of them, by a checksum of their id."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of what the usual
    patterns find, all spans, and how many secrets look live or copied."""
    found = credentials.find_secrets(_documents(spark, data_dir))
    usual = F.filter("secrets", lambda s: s["kind"] != "opaque")
    counts = [_count("secrets", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long")
    return found.select(
        "doc_id", *counts, F.sha2(_listed(usual), 256).alias("base_sha256"), _listed("secrets").alias("spans"),
        live.alias("n_live"), (F.size("secrets") - live).alias("n_example"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of the quality rules for every document."""
    ledger = quality.rule_ledger(_documents(spark, data_dir))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~quality.passes("base")).alias("base_failed"), quality.passes().alias("kept"), "failures")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return line_dedup.delete_repeated_blocks(_documents(spark, data_dir)).select("doc_id", "text", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), "removed")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_documents(_documents(spark, data_dir))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = _documents(spark, data_dir)
    found = licenses.find_licences(docs, licenses.train_licence_model(spark))
    return found.select("doc_id", F.array_join(F.array_distinct("notices.family"), ",").alias("licences"), F.size("notices").alias("n_notices"), "notices")


def vector_codes_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compressed code of every vector with its error, the summed error of its
    label, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, and list the records read back from them."""
    path = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda name: F.regexp_extract(F.col("headers")[name], "^<urn:page:(.*)>$", 1).try_cast("bigint")
    kind, revisit = F.col("headers")["WARC-Type"], F.col("headers")["WARC-Type"] == "revisit"
    return warc.read_archives(spark, path).filter("problem IS NULL").select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, F.col("http")["Content-Length"].cast("bigint")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("headers")["WARC-Payload-Digest"], ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        kind.alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
