"""The corpus operators applied to whole tables: each function takes ``(spark, tables_dir)``.

``tables_dir`` holds the Parquet tables ``documents`` (``doc_id, text, lang,
source, n_chars``), ``pages`` (``page_id, url, html``), ``benchmark``
(``item_id, text``), ``labels`` (``doc_id, quality, toxic``) and ``embeddings``
(``vec_id, embedding, label``).  Tokenizer
files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velozone.llm import (alignment, decontamination, fingerprints, hosts, html, licenses, negatives, packing, quality, repeats,
                          sharding, simhash, tokens)
from velozone.session import ensure_checkpoint_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Hosts and paths that are always taken or left out.
URL_RULES = [hosts.Rule("allow", "com/"), hosts.Rule("block", "example.com/en/"), hosts.Rule("allow", "www.example.com/en/"),
             hosts.Rule("block", "net/es/"), hosts.Rule("block", "net/fr/")]


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document, and whether all of them are permissive."""
    return licenses.scan_licences(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url, by rule or else by its host's reputation.

    A page is a rendering of the document whose id ends its path, so that
    document's quality label is the page's.
    """
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    document = F.regexp_extract(hosts.url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    pages = pages.withColumn("document", F.nullif(document, F.lit("")).cast("long")).join(
        labels, F.col("document") == F.col("doc_id"), "left").select("page_id", "url", (F.col("quality") == 1).alias("good"))
    return hosts.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "expected_share")


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, split by length, source, language and id."""
    docs = _table(spark, tables_dir, "documents")
    return sharding.shard_documents(docs, ["n_chars", "source", "lang", "doc_id"], 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page, laid out in lines, lists and tables."""
    return html.extract_text(_table(spark, tables_dir, "pages"))


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make up a twentieth of its words."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(docs, _table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier document's passages, and a digest of the rest."""
    docs = repeats.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the base rule and the learned rules keep it."""
    ensure_checkpoint_dir(spark)
    stats = quality.text_statistics(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    stats = stats.drop("text").checkpoint()
    rules = quality.learn_rules(stats.where(~quality.fails_base()), _table(spark, tables_dir, "labels"))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        quality.fails_base().alias("base_failed"),
                        (~quality.fails_base() & quality.passes_rules(rules)).alias("kept"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = tokens.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the least id among its near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives, for every fiftieth vector.

    A seventh of the labels is moved on by one, so that labels and positions disagree as in real data.
    """
    rows = _table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level tokens and the word pieces of every document line up."""
    docs = _table(spark, tables_dir, "documents")
    return alignment.align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how near the copy and the next document are."""
    return fingerprints.compare_with_next(_table(spark, tables_dir, "documents"))
