"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the corpus tables. Every stage except the last preserves the
schema of ``docs``, including extra columns. Empty input produces empty output at every stage.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.llm.jaccard_join import drop_near_duplicates
from watchgrain.llm.language_id import fit_languages
from watchgrain.llm.packing import assemble_sequences, pack
from watchgrain.llm.queries import SEQUENCE_LENGTH, TOXICITY_THRESHOLD, training_pieces
from watchgrain.llm.secret_scan import mask_secrets
from watchgrain.llm.tables import Corpus, materialize_result
from watchgrain.llm.toxicity import fit_toxicity
from watchgrain.session import get_or_create_session
from watchgrain.sources import filesystem
from watchgrain.sources.scratch import scratch_scope

# Below 0.5 so that bilingual documents are kept even when neither language has a majority.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores too low in every known language.

    The model is trained on rows with a ``lang`` label. If there are none, every document containing
    a letter is kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify()["score"] >= MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``.

    Without labels, nothing is dropped. Null text is scored as an empty string, and duplicate rows
    are either all kept or all dropped.
    """
    model = fit_toxicity(docs, Corpus(spark, sf_dir).labels)
    return docs.filter(model.score() < TOXICITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of near duplicates.

    Documents match at Jaccard similarity >= 0.8 over 5-word shingles. Duplicate rows are reduced to
    one. Documents with null text or no words belong to no group and are all kept.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, using a different placeholder for widely copied example values.

    No rows are dropped. Text without credentials, including null and empty text, is unchanged.
    """
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a training sequence.

    Every row is packed. Null or empty text yields one piece containing only the end-of-text token.
    """
    return pack(training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_identified_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each to the shared checkpoint directory as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write one row per training sequence to a new directory and clean up intermediate tables."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, metavar="PATH")
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = spark or get_or_create_session("corpus pipeline")
    if filesystem.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
