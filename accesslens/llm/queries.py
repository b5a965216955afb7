"""Queries that run the corpus operators on a snapshot folder with production settings."""

import logging
import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from accesslens.llm import (
    merkle,
    mixing,
    packing,
    pseudonyms,
    quality,
    secret_scan,
    simhash,
    warc,
)
from accesslens.llm.language_id import fit_language_model, identify_languages
from accesslens.llm.nn_descent import find_near_duplicate_embeddings
from accesslens.llm.passages import remove_duplicate_passages
from accesslens.llm.prefix_trie import build_trie
from accesslens.llm.tokens import tokenize_pieces
from accesslens.llm.url_filter import Rule, classify_urls
from accesslens.llm.warc_files import read_archives, write_archives
from accesslens.sources.scratch import Scratch

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# Pages have no timestamp, so the snapshot date is used as their capture time.
CAPTURED_AT = datetime(2025, 3, 1, tzinfo=UTC)
KEY_ENV_VAR = "ACCESSLENS_PSEUDONYM_KEY"
# Fallback when KEY_ENV_VAR is unset. This key is public, so it is only suitable for demos.
DEMO_KEY = "trial"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a snapshot table using its schema from SCHEMAS."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_trusted_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")


def get_pseudonym_key() -> str:
    """Return the key from KEY_ENV_VAR, falling back to DEMO_KEY with a warning."""
    if KEY_ENV_VAR not in os.environ:
        logging.getLogger(__name__).warning(
            "%s is unset: anyone can undo pseudonyms", KEY_ENV_VAR
        )
    return os.environ.get(KEY_ENV_VAR, DEMO_KEY)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, likelihood ratio score and `kept` flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    log_ratios = quality.fit_log_ratios(docs, read_trusted_doc_ids(spark, folder))
    return quality.score_quality(docs, log_ratios).drop("text")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links (cosine similarity >= 0.9), group and the audited recall."""
    result = find_near_duplicate_embeddings(read_table(spark, folder, "embeddings"))
    return result.groups.withColumn(
        "audited_recall", lit(result.recalls[-1]).cast("double")
    )


def secret_report(docs: DataFrame, labelled_findings: DataFrame) -> DataFrame:
    """Return per-document counts and a digest of regex findings, plus all findings as `spans`.

    A regex finding's span covers the full match, so an assignment's span starts at the key name.
    """

    def to_match_span(finding: Column) -> Column:
        start = finding["match_start"].alias("start")
        kind = finding["kind"]
        rank = array_position(lit([*kinds, secret_scan.MODEL_KIND]), kind)
        return struct(start, rank, kind.alias("kind"), finding["end"].alias("end"))

    def format_spans(findings: Column) -> Column:
        matches = sort_array(transform(findings, to_match_span))
        spans = transform(
            matches, lambda m: concat_ws(":", m["kind"], m["start"], m["end"])
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    kinds = secret_scan.BASE_KINDS
    return secret_scan.scan_secrets(
        docs, secret_scan.train_detector(labelled_findings)
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text and its replacement count per PII kind."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, get_pseudonym_key())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words to take from each document for a mix as large as the corpus."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = Scratch(spark).save(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    mix_plan = mixing.plan_mix(doc_sizes, mixing.cyclic_weights(SOURCE_WEIGHTS))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_report(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page's URL by URL_RULES, falling back to the blocklist."""
    return classify_urls(pages.select("page_id", "url"), blocklist, URL_RULES).drop(
        "url"
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its group."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    lengths = transform("spans", lambda span: span["end"] - span["start"])
    return remove_duplicate_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        aggregate(lengths, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` into pieces for 1,024-token sequences, with their `ids` and a checksum.

    `tokenizer_dir` contains TOKENIZER_FILE and defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(docs, tokenizer_path, packing.SEQUENCE_CAPACITY, END_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum instead of its ids."""
    return packing.pack_pieces(
        token_pieces(read_table(spark, folder, "documents")).drop("ids")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC transactions, read them back, and list the assembled captures."""
    with Scratch(spark) as archives:
        write_archives(
            warc.build_page_records(read_table(spark, folder, "pages"), CAPTURED_AT),
            archives,
        )
        return warc.build_archive_manifest(read_archives(archives))


def manifest_report(docs: DataFrame) -> DataFrame:
    """Build a Merkle manifest of `docs` and verify each `received_text` by its inclusion proof."""
    received_fields = (
        "received_text" if name == "text" else name for name in merkle.LEAF_FIELDS
    )
    leaves = docs.select(
        "doc_id",
        "source",
        merkle.leaf_digest().alias("leaf"),
        merkle.leaf_digest(*received_fields).alias("received_leaf"),
    )
    proof_results = (
        merkle.build_manifest(leaves)
        .proofs()
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            merkle.proof_digest("proof").alias("proof_sha256"),
            merkle.folded_root("received_leaf", "proof").alias("folded_root"),
        )
    )
    return proof_results.withColumn("verified", col("folded_root") == col("root"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` rows."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter("NOT held_out").select("text", "lang"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the conversation ids that end there."""
    trie = build_trie(turns, conv_ids)
    return trie.nodes.join(trie.end_digests(), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )
