"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the snapshot folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from accesslens.llm import queries
from accesslens.llm.columns import stash_columns, restore_columns
from accesslens.llm.mixing import cyclic_weights, mix_documents
from accesslens.llm.packing import pack_pieces
from accesslens.llm.pseudonyms import pseudonymize
from accesslens.llm.quality import filter_quality
from accesslens.llm.secret_scan import redact_base_secrets
from accesslens.llm.simhash import drop_near_duplicates
from accesslens.sources.scratch import Scratch, releasing_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, too short, repetitive, or unlike the trusted documents.

    Long texts are scored without truncation, and duplicate rows get the same result. All columns
    are preserved regardless of name. Empty input produces empty output.
    """
    return filter_quality(docs, queries.read_trusted_doc_ids(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Null and blank texts form one group, long texts are compared in full, and rows with a null ID
    are kept. All columns are preserved regardless of name. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal data and redact credentials.

    Long texts are scanned in full, and null texts remain null. All rows are kept, and only `text`
    and `n_chars` change, regardless of other column names. Empty input produces empty output.
    """
    redacted = stash_columns(docs, text=redact_base_secrets(col("text")))
    return _recompute_n_chars(
        restore_columns(pseudonymize(redacted, queries.get_pseudonym_key()), "text")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source has its target share of words.

    A null source is treated as its own source. Texts with no words are dropped, and long texts can
    be truncated like any other. Duplicate rows are counted separately. Other columns are preserved
    regardless of name. Empty input produces empty output.
    """
    return _recompute_n_chars(
        mix_documents(docs, cyclic_weights(queries.SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including duplicates, to a sequence, with its token `ids`.

    Null texts are treated as empty, and long texts are split into multiple chunks. `doc_id` is the
    only input column retained. Empty input produces no chunks. Use `assemble_sequences` to turn the
    result into one row per sequence.
    """
    return pack_pieces(queries.token_pieces(docs))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the snapshot's documents, writing each result as Parquet and rereading it.

    Once a stage's output is written, its intermediate tables and the previous output are deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark)
        with releasing_scratch():
            docs = scratch.save(stage(spark, docs, sf_dir), name)
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs
