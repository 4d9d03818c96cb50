import itertools
import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_tables import KEYWORDS
from tests.support import (
    assert_rows_equal,
    make_dictionary_df,
    make_keyword_df,
    tables_folder,
)
from watchgrain.functions.genres import GENRE_EXAMPLES, GENRE_HINTS, GENRES
from watchgrain.functions.text import match_key, normalised_words
from watchgrain.operators.search.genres import propagate_genres
from watchgrain.operators.search.name_repair import repair_names
from watchgrain.operators.search.spelling import cluster_variants
from watchgrain.plans import genres, spelling
from watchgrain.plans.keywords import SEARCH_REFORMULATIONS_SQL
from watchgrain.sources.tables import Tables


def read_valid_entries(folder: str) -> dict[str, str]:
    entries = brute_force.table(folder, "FROM genre_dictionary")
    return {title: genre for title, genre in entries if genre in GENRES}


def test_match_key_keeps_only_normalised_alphanumerics(spark):
    texts = [
        *filter(None, KEYWORDS),
        "Đường\xa0Số-7!",
        "İstanbul",
        "ß ½ Ⅷ",
        "がっこう",
        "a\vb c",
    ]
    keys_df = make_keyword_df(spark, texts).select(
        "keyword", match_key("keyword"), F.array_join(normalised_words("keyword"), "")
    )
    assert_rows_equal(
        keys_df, [(text, *[brute_force.match_key(text)] * 2) for text in texts]
    )


def test_nearest_titles_match_brute_force(spark, folder):
    genre_by_title = dict(brute_force.table(folder, "FROM genre_dictionary"))
    match_keys = {title: brute_force.match_key(title) for title in genre_by_title}
    expected = []
    for keyword in brute_force.keyword_counts(folder):
        distance, title = brute_force.nearest_title(keyword, match_keys) or (None, None)
        expected.append((keyword, title, distance, genre_by_title.get(title)))
    assert_rows_equal(spelling.keyword_nearest_title(spark, folder), expected)


def reference_genre_matches(
    keywords: Iterable[str], genre_by_title: dict[str, str]
) -> Iterator[tuple[str, str, str]]:
    """Yield each keyword with the first matching cascade step and the resulting genre."""
    match_keys = {title: brute_force.match_key(title) for title in genre_by_title}
    for keyword in keywords:
        distance, title = brute_force.nearest_title(keyword, match_keys) or (None, None)
        hint_genres = [
            g
            for g, words in GENRE_HINTS.items()
            if any(w in keyword.lower() for w in words)
        ]
        if keyword in genre_by_title:
            yield keyword, "exact", genre_by_title[keyword]
        elif distance == 0:
            yield keyword, "key", genre_by_title[title]
        elif hint_genres:
            yield keyword, "hint", hint_genres[0]
        else:
            yield (
                (keyword, "near", genre_by_title[title])
                if distance
                else (keyword, "default", "Other")
            )


def test_genre_cascade_matches_brute_force(spark, folder):
    counts = brute_force.keyword_counts(folder)
    expected = [
        (*row, counts[row[0]])
        for row in reference_genre_matches(counts, read_valid_entries(folder))
    ]
    assert {row[1] for row in expected} == {"exact", "key", "hint", "near", "default"}
    assert_rows_equal(genres.genre_cascade(spark, folder), expected)


def test_batched_top_keyword_classification_matches_brute_force(spark, folder):
    keywords = sorted(
        row[0] for row in brute_force.table(folder, genres.GENRE_UNIQUE_KEYWORDS_SQL)
    )
    classified = reference_genre_matches(
        keywords, GENRE_EXAMPLES | read_valid_entries(folder)
    )
    expected = [
        (keyword, n // 50, "unanswered" if step == "default" else "answered", genre)
        for n, (keyword, step, genre) in enumerate(classified)
    ]
    assert_rows_equal(genres.genre_batched(spark, folder), expected)


def test_variant_clusters_match_brute_force(spark, folder):
    search_counts = Counter()
    for keyword, count in brute_force.keyword_counts(folder).items():
        search_counts[brute_force.match_key(keyword)] += count
    del search_counts[""]
    pairs = itertools.combinations([key for key in search_counts if len(key) >= 10], 2)
    clusters = brute_force.connected_components(
        search_counts, [p for p in pairs if brute_force.bounded_edit_distance(*p, 1)]
    )
    expected = []
    for key, cluster in clusters.items():
        counts = {member: search_counts[member] for member in cluster}
        expected.append(
            (
                key,
                search_counts[key],
                brute_force.leader(counts),
                len(counts),
                sum(counts.values()),
            )
        )
    assert_rows_equal(spelling.keyword_variant_clusters(spark, folder), expected)


def test_long_keywords_are_compared_without_truncation(spark):
    # Synthetic pasted text: a long string, a copy with a typo near the end, and one with two typos.
    text = "".join(random.Random(8).choices("abcdef", k=100_000))
    keywords = [text, f"{text[:-9]}x{text[-8:]}", f"y{text[:-1]}y"]
    clusters_df = cluster_variants(make_keyword_df(spark, keywords))
    cluster_sizes = dict(clusters_df.select("match_key", "cluster_size").collect())
    assert [cluster_sizes[keyword] for keyword in keywords] == [2, 2, 1]


def test_genre_propagation_matches_brute_force(spark, folder):
    keywords = brute_force.keyword_counts(folder)
    labels = {
        k: (genre, 0)
        for k, genre in read_valid_entries(folder).items()
        if k in keywords
    }
    reformulations = brute_force.table(folder, SEARCH_REFORMULATIONS_SQL)
    for step in itertools.count(1):
        votes = defaultdict(Counter)
        for from_keyword, to_keyword, weight, *_ in reformulations:
            for source, target in (
                (from_keyword, to_keyword),
                (to_keyword, from_keyword),
            ):
                if source in labels and target not in labels:
                    votes[target][labels[source][0]] += weight
        if not votes:
            break
        labels |= {
            keyword: (brute_force.leader(counts), step)
            for keyword, counts in votes.items()
        }
    expected = [
        (keyword, *labels.get(keyword, ("Other", None))) for keyword in keywords
    ]
    assert_rows_equal(genres.keyword_genre_spread(spark, folder), expected)


def test_genre_propagates_through_paths_and_cycles(spark):
    edges = [*itertools.pairwise("abcdef"), ("d", "x"), ("x", "e"), ("y", "z")]
    reformulations_df = spark.createDataFrame(
        edges, "from_keyword string, to_keyword string"
    )
    propagated_df = propagate_genres(
        make_keyword_df(spark, "abcdefxyz"),
        reformulations_df.withColumn("rewrites", F.lit(1)),
        make_dictionary_df(spark, {"a": "News", "y": "Fantasy"}),
    )
    reachable_rows = [
        (keyword, "News", step) for step, keyword in [*enumerate("abcdef"), (4, "x")]
    ]
    assert_rows_equal(
        propagated_df, [*reachable_rows, ("y", "Other", None), ("z", "Other", None)]
    )


def test_repairs_each_error_type_and_reports_method(spark):
    title = "mùa gió chướng về"
    dictionary_df = make_dictionary_df(
        spark, {title: "Drama", "mùa gió lạnh": "Horror"}
    )
    expected_methods = {
        "MUAGIOCHUONGVE": "spelling",
        "mua gio chuong ve tap 12": "extra_words",
        "phim mùa gió chướng về": "extra_words",
        "mua gi": "cut_short",
        "mua gio chunog ve": "typo",
        "MGCV": "initials",
    }
    searches_df = make_keyword_df(
        spark, [title, title, *expected_methods, "something else", "", None]
    )
    repaired_df = repair_names(searches_df, dictionary_df).select(
        "keyword", "title", "method"
    )
    unmatched_rows = [("something else", None, "none"), ("", None, "none")]
    assert_rows_equal(
        repaired_df,
        [(keyword, title, method) for keyword, method in expected_methods.items()]
        + unmatched_rows,
    )


def test_repairs_combined_errors_and_two_letter_initials(spark):
    expected_methods = {"hp": "initials", "xem harry potter hd": "extra_words"}
    expected_methods["harry poter tap 12"] = "extra_words"
    dictionary_df = make_dictionary_df(spark, {"Harry Potter": "Drama"})
    repaired_df = repair_names(make_keyword_df(spark, expected_methods), dictionary_df)
    expected = [
        (keyword, "Harry Potter", "Drama", method, 1.0, 1)
        for keyword, method in expected_methods.items()
    ]
    assert_rows_equal(repaired_df, expected)


def test_confidence_is_split_evenly_across_tied_titles(spark):
    dictionary_df = make_dictionary_df(
        spark, {f"mùa gió phần{n:02}": "Drama" for n in range(50)}
    )
    repaired_df = repair_names(
        make_keyword_df(spark, ["mua gio", "mgp"]), dictionary_df
    )
    assert_rows_equal(
        repaired_df.select("method", "confidence"),
        [("cut_short", 0.02), ("initials", 0.02)],
    )


def test_repairs_corrupted_titles_with_high_accuracy(spark):
    # Synthetic searches: dictionary titles, each with one deliberate mutation.
    folder = tables_folder("sf0.001")
    rng = random.Random(6)
    titles = [title for title in read_valid_entries(folder) if len(title) >= 14]
    mutations = [
        lambda title, pos: title.replace(" ", "").upper(),
        lambda title, pos: title[:pos] + title[pos + 1 :],
        lambda title, pos: title[:pos] + title[pos + 1] + title[pos] + title[pos + 2 :],
        lambda title, pos: title[:-3],
        lambda title, pos: f"{title} ep {pos}",
    ]
    expected_titles = {
        rng.choice(mutations)(title, rng.randrange(len(title) - 1)): title
        for title in rng.sample(titles, 500)
    }
    rows = repair_names(
        make_keyword_df(spark, expected_titles), Tables(spark, folder).dictionary
    ).collect()
    correct_rows = [
        row
        for row in rows
        if brute_force.match_key(row.title or "")
        == brute_force.match_key(expected_titles[row.keyword])
    ]
    assert len(correct_rows) >= 0.95 * len(rows) > 450
    assert all(0 < row.confidence <= 1 for row in correct_rows)
