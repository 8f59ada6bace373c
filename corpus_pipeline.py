"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the session's checkpoint directory and
read back by the next stage, so losing an executor recomputes at most part of one stage.

All stages process full texts of any length and return an empty table for empty input. Extra columns, regardless of
name, pass through every stage but the last unchanged. Stages that send text to Python workers reduce the session's
Arrow batch size unless the user has configured it.
"""

from pyspark.sql import DataFrame, SparkSession

from shoal.llm.batches import prefer_small_batches
from shoal.llm.exact_dedup import drop_exact_duplicates
from shoal.llm.language import fit_language_model, filter_by_language
from shoal.llm.near_dedup import drop_near_duplicates
from shoal.llm.packing import pack_sequences, explode_pieces
from shoal.llm.plans import END_OF_DOCUMENT, MIX_BUDGET, plan_standard_mix
from shoal.sources.tables import read_table
from shoal.storage.scratch import save_table, new_scratch_path, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents it cannot confidently classify.

    Null texts and texts without letters are dropped. If no document is labelled, all are dropped. Duplicate rows are
    kept or dropped together, and nulls in other columns do not cause a row to be dropped.
    """
    prefer_small_batches(spark)
    return filter_by_language(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case.

    Null text is treated as empty. The row with the largest id is kept, and a null id only if there is no other.
    Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates that share 80% of their five-word shingles.

    All rows with the group's smallest id are kept, as are rows with a null id or no words.
    """
    prefer_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    Null text has zero words, and a null source is treated as a separate source. Duplicate rows are sampled equally often.
    """
    return plan_standard_mix(docs).apply(docs, MIX_BUDGET)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per chunk with its token ids and position in a sequence.

    Null or empty text yields only the end-of-document token. Duplicate rows and rows with a null id are all packed.
    """
    prefer_small_batches(spark)
    return explode_pieces(pack_sequences(docs, END_OF_DOCUMENT))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, cleaning up intermediate tables after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = save_table(stage(spark, docs, sf_dir), path)
    return docs
