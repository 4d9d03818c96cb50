"""Queries that run each operator with production settings on the full tables in a folder."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.llm.arrays import flatten_list_array
from watchgrain.llm.byte_bpe import ByteBpe
from watchgrain.llm.jaccard_join import SimilarityConfig, near_duplicate_groups
from watchgrain.llm.language_id import fit_languages
from watchgrain.llm.nearest_neighbours import nearest_neighbours
from watchgrain.llm.packing import tokenize_and_split, pack
from watchgrain.llm.sampling import in_fold
from watchgrain.llm.secret_scan import BARE, find_secrets
from watchgrain.llm.tables import Corpus
from watchgrain.llm.token_files import read_token_files, write_token_files
from watchgrain.llm.tokens import ID_TYPE, get_tokenizer_path
from watchgrain.llm.toxicity import fit_toxicity
from watchgrain.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_pages
from watchgrain.sources.scratch import generate_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.7
SEQUENCE_LENGTH = 4096


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules and trees trained on them."""
    return classify_pages(Corpus(spark, folder).pages, URL_RULES)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every vector whose id is divisible by 20."""
    return nearest_neighbours(
        Corpus(spark, folder).embeddings, F.col("vec_id") % 20 == 0, k=20
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind and verdict, and its ``kind:start:end`` spans.

    ``base_sha256`` covers only the spans detected by pattern matching alone, so it does not depend
    on the rest of the corpus.
    """

    def count_secrets(field: str, value: str) -> Column:
        matching = F.filter("secrets", lambda secret: secret[field] == value)
        return F.size(matching).cast("bigint").alias(f"n_{value}")

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    pattern_matches = F.filter("secrets", lambda secret: secret["kind"] != BARE)
    return find_secrets(Corpus(spark, folder).documents).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in ("live", "example")),
    )


def token_file_index(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write the corpus as ORC token files and return each document's position and checksum."""
    output_path = generate_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizers)
    write_token_files(
        Corpus(spark, folder).documents, output_path, tokenizer_path, end_id=2
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_token_files(spark, output_path).mapInArrow(_with_checksums, schema)


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return near_duplicate_groups(
        Corpus(spark, folder).documents, SimilarityConfig(4, 0.85)
    )


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
held AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 3, 1)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3]))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM held GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM held x JOIN held y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id,
       coalesce((SELECT n FROM sizes WHERE sizes.doc_id = reached.doc_id), 0) AS n_shingles,
       min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding a third of the labels out of training."""
    corpus = Corpus(spark, folder)
    is_held_out = in_fold("doc_id", folds=3, fold=1)
    model = fit_toxicity(corpus.documents, corpus.labels.filter(~is_held_out))
    scored = corpus.documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning hashes of its token ids and decoded bytes."""
    bpe = ByteBpe.read(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizers))
    round_trips = Corpus(spark, folder).documents.select(
        "doc_id", bpe.round_trip().alias("trip")
    )
    return round_trips.select(
        "doc_id",
        (F.length("trip.ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def training_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit a training sequence."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizers)
    return tokenize_and_split(docs, tokenizer_path, end_id=1, capacity=SEQUENCE_LENGTH)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences and the checksum of its token ids."""
    pieces = training_pieces(Corpus(spark, folder).documents, tokenizers)
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding a fifth of the documents out of training."""
    documents = Corpus(spark, folder).documents
    is_held_out = in_fold("doc_id", folds=5, fold=0)
    model = fit_languages(documents.filter(~is_held_out))
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.identify().alias("found")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.spans) AS n_spans",
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = flatten_list_array(batch["ids"])
        checksums = [
            zlib.crc32(ids[start:end].astype(ID_TYPE))
            for start, end in pairwise(offsets)
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
