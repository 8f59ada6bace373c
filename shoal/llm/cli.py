"""Corpus preparation CLI. Each command reads one input path and writes to a new output directory."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shoal.llm.exact_dedup import drop_exact_duplicates
from shoal.llm.hyperminhash import SimilarityConfig
from shoal.llm.language import MIN_SCORE, fit_language_model, filter_by_language
from shoal.llm.mixing import MAX_EPOCHS, fixed_weights, plan_mix
from shoal.llm.near_dedup import drop_near_duplicates
from shoal.llm.packing import CAPACITY, pack_sequences
from shoal.llm.pii import fit_pii_detector
from shoal.llm.pii_examples import generate_seed_examples
from shoal.llm.substring_dedup import MIN_PASSAGE_BYTES, remove_repeated_passages
from shoal.llm.warc_derivatives import build_derivative_files
from shoal.session import start_session
from shoal.storage.files import check_paths

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit early with status 2 if the input is missing or the output already exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shoal").setLevel(logging.INFO)
    spark = start_session(f"shoal.llm {options.command}")
    try:
        check_paths(spark, [options.input], [options.output])
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"{error}\n")
    options.run(spark, options)


def _derive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert WARC files to linked metadata (WAT) and plain-text (WET) files."""
    for status, n_records in build_derivative_files(
        spark, options.input, options.output
    ).collect():
        log.info("%s: %d records", status, n_records)


def _filter_languages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a classifier on documents with a lang label, then filter all documents by language and confidence."""
    docs = spark.read.parquet(options.input)
    filter_by_language(
        docs, fit_language_model(docs), options.keep, options.min_score
    ).write.parquet(options.output)


def _exact_dedup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deduplicate documents by exact text, ignoring ASCII case."""
    drop_exact_duplicates(spark.read.parquet(options.input)).write.parquet(
        options.output
    )


def _near_dedup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one document per group of near-duplicates."""
    similarity = SimilarityConfig(options.shingle_words, options.min_percent)
    drop_near_duplicates(spark.read.parquet(options.input), similarity).write.parquet(
        options.output
    )


def _dedup_passages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove duplicate passages, keeping the first occurrence. Writes doc_id, text and the removed spans."""
    remove_repeated_passages(
        spark.read.parquet(options.input), options.min_bytes
    ).write.parquet(options.output)


def _redact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace PII with its entity type. Writes doc_id, text and the redacted spans."""
    examples = (
        spark.read.parquet(options.examples)
        if options.examples
        else generate_seed_examples(spark)
    )
    fit_pii_detector(examples).redact(spark.read.parquet(options.input)).write.parquet(
        options.output
    )


def _mix(spark: SparkSession, options: argparse.Namespace) -> None:
    """Downsample or upsample each source to its target share of the word count."""
    docs = spark.read.parquet(options.input)
    mix = plan_mix(
        docs, fixed_weights(dict(options.weights)), [options.budget], options.max_epochs
    )
    mix.apply(docs, options.budget).write.parquet(options.output)


def _pack(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tokenize documents and pack them into training sequences."""
    docs = spark.read.parquet(options.input)
    sequences = pack_sequences(
        docs, options.end_id, options.capacity, tokenizer_path=options.tokenizer
    )
    sequences.write.parquet(options.output)


def _parse_source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoal.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        input_help: str = "a Parquet table with doc_id and text",
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="a folder that does not exist yet")
        return subparser.add_argument

    add_command("derive", _derive, "WARC files, plain or gzipped")

    add_arg = add_command("languages", _filter_languages)
    add_arg(
        "--keep",
        nargs="+",
        metavar="LANG",
        help="the wanted languages, if not all that were learned",
    )
    add_arg(
        "--min-score",
        type=float,
        default=MIN_SCORE,
        help="least probability of a kept document's language",
    )

    add_command("exact", _exact_dedup)

    add_arg = add_command("near", _near_dedup)
    add_arg(
        "--shingle-words",
        type=int,
        default=SimilarityConfig.shingle_words,
        help="words in a shingle",
    )
    add_arg(
        "--min-percent",
        type=int,
        default=SimilarityConfig.min_percent,
        help="least share of common shingles",
    )

    add_arg = add_command("passages", _dedup_passages)
    add_arg(
        "--min-bytes",
        type=int,
        default=MIN_PASSAGE_BYTES,
        help="length from which a repeat is cut out",
    )

    add_arg = add_command("redact", _redact)
    add_arg(
        "--examples",
        help="learn from this Parquet table of text and spans, not from generated sentences",
    )

    add_arg = add_command("mix", _mix)
    add_arg(
        "weights",
        nargs="+",
        type=_parse_source_weight,
        metavar="SOURCE=WEIGHT",
        help="other sources are left out",
    )
    add_arg(
        "--budget",
        type=float,
        default=1.0,
        help="size of the mix as a multiple of the corpus",
    )
    add_arg(
        "--max-epochs",
        type=float,
        default=MAX_EPOCHS,
        help="how often a source may be repeated",
    )

    add_arg = add_command("pack", _pack)
    add_arg(
        "--end-id", type=int, required=True, help="the token that ends each document"
    )
    add_arg("--capacity", type=int, default=CAPACITY, help="tokens in a sequence")
    add_arg(
        "--tokenizer", help="a tokenizers file, if not the default one in TOKENIZER_DIR"
    )
    return parser
