import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan
from watchgrain.llm.fingerprints import (
    serialise_sketch,
    downsample_sketch,
    containment,
    containment_in_collection,
    deserialise_sketch,
    jaccard,
    merge,
    sketch,
)


def test_sketch_keeps_hashes_below_threshold_and_smallest_eight(spark):
    def extract_shingles(text: str | None) -> list[list[str]]:
        words = [word.decode() for word in (text or "").lower().encode().split()]
        return [words[i : i + 5] for i in range(max(len(words) - 4, 1)) if words]

    shingle_rows = [
        (doc_id, shingle)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        for shingle in extract_shingles(text)
    ]
    hashed_df = spark.createDataFrame(shingle_rows, ["n", "shingle"]).select(
        "n", F.xxhash64("shingle")
    )
    hashes = [set() for _ in EDGE_CASE_TEXTS]
    for doc_id, value in hashed_df.collect():
        hashes[doc_id].add(value % 2**64 // 2)

    docs = with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    sketches_df = docs.select("doc_id", sketch(scale=1), sketch(scale=4))
    expected = [
        (
            doc_id,
            doc_hashes,
            [
                value
                for rank, value in enumerate(doc_hashes)
                if value < 2**61 or rank < 8
            ],
        )
        for doc_id, doc_hashes in enumerate(map(sorted, hashes))
    ]
    assert_rows_equal(sketches_df, expected)
    assert "Python" not in get_physical_plan(
        sketches_df
    ) and "Exchange" not in get_physical_plan(sketches_df)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    quote = generate_text(400, "quote")
    book = generate_text(50_000, "book")
    texts = [
        (quote, f"{book} {quote.upper()}"),
        (f"{quote} {generate_text(400, 1)}", book + " " + quote),
    ]
    pairs_df = spark.createDataFrame([*texts, (quote, book)], ["a", "b"])
    pairs_df = pairs_df.select(sketch("a").alias("a"), sketch("b").alias("b"))
    full_overlap, half_overlap, no_overlap = pairs_df.select(
        containment("a", "b"), jaccard("a", "b")
    ).collect()
    assert full_overlap == (1.0, pytest.approx(400 / 50_400, rel=0.3))
    assert half_overlap[0] == pytest.approx(0.5, abs=0.1)
    assert no_overlap == (0.0, 0.0)


def compute_sketches(spark, rows: list[tuple[str, ...]], column_names: str):
    texts_df = spark.createDataFrame(rows, column_names.split())
    return texts_df.select(*(sketch(name).alias(name) for name in texts_df.columns))


def test_unrelated_short_texts_have_zero_similarity(spark):
    pairs_df = compute_sketches(
        spark,
        [
            (generate_text(2 + n % 9, n), generate_text(2 + n % 7, f"b{n}"))
            for n in range(200)
        ],
        "a b",
    )
    metrics_df = pairs_df.select(
        F.col("a") == F.col("b"),
        containment("a", "b"),
        jaccard("a", "b"),
        containment("a", "a"),
    )
    assert_rows_equal(metrics_df.distinct(), [(False, 0.0, 0.0, 1.0)])


def test_similarity_is_exact_for_very_short_texts(spark):
    pair_df = compute_sketches(spark, [("a b c d e f g h", "a b c d e f g x y")], "a b")
    assert pair_df.select(containment("a", "b"), jaccard("a", "b")).first() == (
        3 / 4,
        3 / 6,
    )


@pytest.mark.parametrize("more_words", [3, 20, 500])
def test_containment_ignores_hashes_sampled_out_of_longer_text(spark, more_words):
    rows = [
        (
            generate_text(16, n),
            f"{generate_text(16, n)} {generate_text(more_words, f'more{n}')}",
        )
        for n in range(100)
    ]
    scores = (
        compute_sketches(spark, rows, "quote text")
        .select(containment("quote", "text"))
        .collect()
    )
    assert set(scores) <= {(0.0,), (1.0,)} and scores.count((1.0,)) >= 90


def test_merged_sketches_match_full_text_sketch_across_lengths(spark):
    word_lists = [generate_text(n, n).split() for n in range(10, 90)]
    parts = [
        (words, words[: len(words) // 2 + 4], words[len(words) // 2 :])
        for words in word_lists
    ]
    sketches_df = compute_sketches(
        spark, [tuple(map(" ".join, row)) for row in parts], "whole first second"
    )
    assert sketches_df.filter(merge("first", "second") != F.col("whole")).isEmpty()


def test_sketch_merge_downsampling_and_serialisation(spark):
    words = generate_text(600, "merge").split()
    texts = [" ".join(part) for part in (words, words[:304], words[300:], [])]
    texts_df = spark.createDataFrame([texts], ["whole", "first", "second", "empty"])
    full_sketch = sketch("whole")
    empty_sketch = sketch("empty")
    checks_df = texts_df.select(
        merge(sketch("first"), sketch("second")) == full_sketch,
        downsample_sketch(full_sketch, 16) == sketch("whole", scale=16),
        deserialise_sketch(serialise_sketch(full_sketch)) == full_sketch,
        deserialise_sketch(serialise_sketch(empty_sketch)) == empty_sketch,
        containment(empty_sketch, empty_sketch) + jaccard(empty_sketch, empty_sketch)
        == 2,
        containment(empty_sketch, full_sketch) + containment(full_sketch, empty_sketch)
        == 0,
    )
    assert all(checks_df.first())


def test_containment_in_collection_uses_union_of_sketches(spark):
    schema = "doc_id long, sketch array<long>"
    collection_df = spark.createDataFrame([(1, [1, 2]), (2, [2, 3]), (3, None)], schema)
    items_df = spark.createDataFrame(
        [(7, [1, 2, 3, 4]), (7, [1]), (8, []), (None, [9])], schema
    )
    expected = [(7, 4, 0.75), (8, 0, 0.0), (None, 1, 0.0)]
    assert_rows_equal(containment_in_collection(items_df, collection_df), expected)
