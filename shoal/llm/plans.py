"""Predefined pipelines that run the corpus operators on a directory of Parquet tables.

Each takes ``(spark, data_dir)``. The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.columns import in_fold
from shoal.llm.embedding_dedup import find_embedding_duplicates
from shoal.llm.exact_dedup import find_exact_duplicates
from shoal.llm.hyperminhash import SimilarityConfig
from shoal.llm.language import fit_language_model
from shoal.llm.mixing import MixPlan, plan_mix, cyclic_weights
from shoal.llm.near_dedup import find_near_duplicates
from shoal.llm.packing import pack_sequences, explode_pieces
from shoal.llm.pii import fit_pii_detector
from shoal.llm.pii_candidates import KINDS
from shoal.llm.pii_examples import generate_seed_examples
from shoal.llm.substring_dedup import remove_repeated_passages
from shoal.llm.toxicity import fit_toxicity_model
from shoal.sources.tables import read_table

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, cycling source weights through 5, 2 and 1, with at most two epochs each."""
    return plan_mix(docs, cyclic_weights(MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_EPOCHS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    prediction = fit_language_model(docs.filter(~is_held_out)).identify(F.col("text"))
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "verdict.lang AS lang_pred", "verdict.score"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with a Jaccard similarity of at least 85% over three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``plan_standard_mix`` samples from each document (``taken``), including repeats."""
    allocations_df = plan_standard_mix(
        read_table(spark, data_dir, "documents")
    ).allotments(MIX_BUDGET)
    return allocations_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece with its position and checksum."""
    pieces_df = explode_pieces(
        pack_sequences(read_table(spark, data_dir, "documents"), END_OF_DOCUMENT)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One quarter are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    n_matches = F.size("matches").alias("n_matches")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, n_matches
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, along with the removed spans."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact PII from each document and list its ``spans`` as ``kind:start:end``, ordered by kind and start.

    The counts and ``base_sha256`` cover only format-validated spans, so they do not depend on the model.
    """
    redacted_df = fit_pii_detector(generate_seed_examples(spark)).redact(
        read_table(spark, data_dir, "documents")
    )

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        ordered_spans = F.concat(*(filter_by_kind(spans, kind) for kind in KINDS))
        return F.array_join(
            F.transform(
                ordered_spans,
                lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    validated_spans = F.filter("spans", lambda span: span["is_proven"])
    return redacted_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(validated_spans, kind))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("redacted_text"),
    )
