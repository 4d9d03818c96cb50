"""Run one corpus operator on a directory of tables and write the output to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from watchgrain.llm.byte_bpe import ByteBpe
from watchgrain.llm.fingerprints import sketch
from watchgrain.llm.jaccard_join import SimilarityConfig, near_duplicate_groups
from watchgrain.llm.language_id import fit_languages
from watchgrain.llm.nearest_neighbours import nearest_neighbours
from watchgrain.llm.packing import assemble_sequences, tokenize_and_split, pack
from watchgrain.llm.queries import SEQUENCE_LENGTH, URL_RULES
from watchgrain.llm.secret_scan import find_secrets, mask_secrets
from watchgrain.llm.tables import Corpus
from watchgrain.llm.token_files import write_token_files
from watchgrain.llm.toxicity import fit_toxicity
from watchgrain.llm.url_filter import classify_pages
from watchgrain.session import get_or_create_session
from watchgrain.sources import filesystem
from watchgrain.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Fail fast with exit status 2 if the output directory already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or get_or_create_session(f"watchgrain {args.command}")
    if filesystem.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        args.run(Corpus(spark, args.tables), args)


def _filter_urls(corpus: Corpus, args: Namespace) -> None:
    """Classify each page as allowed or blocked based on its URL."""
    labelled_df = corpus.spark.read.parquet(args.labelled) if args.labelled else None
    classify_pages(corpus.pages, URL_RULES, labelled=labelled_df).write.parquet(
        args.output
    )


def _identify_languages(corpus: Corpus, args: Namespace) -> None:
    """Identify each document's language and its per-language spans."""
    prediction = fit_languages(corpus.documents).identify().alias("found")
    corpus.documents.select("doc_id", prediction).select(
        "doc_id", "found.*"
    ).write.parquet(args.output)


def _score_toxicity(corpus: Corpus, args: Namespace) -> None:
    """Predict the probability that each document is toxic."""
    score = fit_toxicity(corpus.documents, corpus.labels).score()
    corpus.documents.select("doc_id", score.alias("score")).write.parquet(args.output)


def _group_near_duplicates(corpus: Corpus, args: Namespace) -> None:
    """Assign each document to a near-duplicate group."""
    config = SimilarityConfig(args.words_per_shingle, args.threshold)
    near_duplicate_groups(corpus.documents, config).write.parquet(args.output)


def _compute_fingerprints(corpus: Corpus, args: Namespace) -> None:
    """Compute a sketch of each document for containment estimation."""
    sketches_df = corpus.documents.select(
        "doc_id", sketch(scale=args.scale).alias("sketch")
    )
    sketches_df.write.parquet(args.output)


def _scan_secrets(corpus: Corpus, args: Namespace) -> None:
    """List the credentials in each document, or write the documents with credentials masked."""
    (mask_secrets if args.mask else find_secrets)(corpus.documents).write.parquet(
        args.output
    )


def _find_neighbours(corpus: Corpus, args: Namespace) -> None:
    """Find the embeddings with the largest inner products."""
    neighbours_df = nearest_neighbours(
        corpus.embeddings, F.expr(args.queries), args.count, args.recall
    )
    neighbours_df.write.parquet(args.output)


def _encode(corpus: Corpus, args: Namespace) -> None:
    """Encode each document using a .tiktoken vocabulary."""
    ids = ByteBpe.read(args.vocabulary).encode()
    corpus.documents.select("doc_id", ids.alias("ids")).write.parquet(args.output)


def _write_token_files(corpus: Corpus, args: Namespace) -> None:
    """Write all token ids as indexed ORC files, ordered by doc_id."""
    write_token_files(corpus.documents, args.output, args.vocabulary, args.end_id)


def _pack(corpus: Corpus, args: Namespace) -> None:
    """Pack all documents into training sequences."""
    pieces_df = tokenize_and_split(
        corpus.documents, args.vocabulary, args.end_id, args.length
    )
    assemble_sequences(pack(pieces_df, args.length)).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m watchgrain.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable, *path_options: str) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option in ("tables", "output", *path_options):
            command_parser.add_argument(f"--{option}", required=True, metavar="PATH")
        return command_parser

    subparser = add_command("urls", _filter_urls)
    subparser.add_argument(
        "--labelled", metavar="PATH", help="also learn from this table (url, blocked)"
    )

    add_command("languages", _identify_languages)
    add_command("toxicity", _score_toxicity)

    subparser = add_command("near-duplicates", _group_near_duplicates)
    subparser.add_argument(
        "--words-per-shingle", type=int, default=SimilarityConfig.words_per_shingle
    )
    subparser.add_argument(
        "--threshold", type=float, default=SimilarityConfig.threshold
    )

    subparser = add_command("fingerprints", _compute_fingerprints)
    subparser.add_argument(
        "--scale", type=int, default=4, help="keep one shingle in so many"
    )

    subparser = add_command("secrets", _scan_secrets)
    subparser.add_argument("--mask", action="store_true")

    subparser = add_command("neighbours", _find_neighbours)
    subparser.add_argument(
        "--queries", default="true", metavar="SQL", help="a condition on vec_id"
    )
    subparser.add_argument("--count", type=int, default=20)
    subparser.add_argument("--recall", type=float, default=0.95)

    add_command("encode", _encode, "vocabulary")
    token_files_parser = add_command("token-files", _write_token_files, "vocabulary")
    pack_parser = add_command("pack", _pack, "vocabulary")
    pack_parser.add_argument("--length", type=int, default=SEQUENCE_LENGTH)
    for subparser in (token_files_parser, pack_parser):
        subparser.add_argument(
            "--end-id", type=int, required=True, help="follows every document"
        )
    return parser
