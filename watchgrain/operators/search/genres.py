"""Rule-based genre classification by dictionary, hints, fuzzy matching and query rewrites."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.genres import (
    GENRE_EXAMPLES,
    GENRE_HINTS,
    OTHER,
    Hints,
    find_first_hint,
    is_valid_genre,
    coalesce_to_other,
)
from watchgrain.operators.common.ranking import most_frequent
from watchgrain.operators.common.skew import join_skewed_lookup
from watchgrain.operators.search import spelling
from watchgrain.operators.search.keywords import top_keywords, vocabulary
from watchgrain.sources.parquet_tables import overwrite_table
from watchgrain.sources.scratch import materialize, generate_scratch_path


def with_genre(
    df: DataFrame,
    dictionary: DataFrame,
    keyword_col: str = "keyword",
    keep_null_genre: bool = False,
) -> DataFrame:
    """Add ``genre`` by looking up ``keyword_col``. Null and unmatched keywords default to Other.

    Entries with a null genre also map to Other, unless ``keep_null_genre`` is set. There is no
    broadcast hint: Spark broadcasts a stored dictionary while its files are below the configured
    threshold, and otherwise shuffles it and splits skewed keys.
    """
    lookup = dictionary.select(F.col("keyword").alias("_entry"), "genre")
    joined = df.join(lookup, F.col(keyword_col) == F.col("_entry"), "left")
    genre = F.when(F.col("_entry").isNull(), OTHER).otherwise(F.col("genre"))
    return joined.withColumn(
        "genre", genre if keep_null_genre else coalesce_to_other()
    ).drop("_entry")


def with_examples(dictionary: DataFrame) -> DataFrame:
    """Extend the dictionary with the labelled examples. Existing entries take precedence."""
    genre_map = F.map_from_arrays(
        F.lit(list(GENRE_EXAMPLES)), F.lit(list(GENRE_EXAMPLES.values()))
    )
    examples = dictionary.sparkSession.tvf.explode(genre_map).toDF("keyword", "genre")
    overrides = dictionary.filter(F.col("keyword").isin(*GENRE_EXAMPLES))
    entries = dictionary.select("keyword", "genre")
    return entries.union(examples.join(overrides, "keyword", "left_anti"))


def monthly_interests(
    searches: DataFrame, dictionary: DataFrame, keep_null_genre: bool = False
) -> DataFrame:
    """Return each user's top keyword per month and its genre. These rows are called *interests*."""
    return with_genre(
        top_keywords(searches), dictionary, "most_search", keep_null_genre
    )


def match_genre_hints(searches: DataFrame, hints: Hints = GENRE_HINTS) -> DataFrame:
    """Return each searched keyword with its first matching hint and that hint's genre."""
    hint_matches = vocabulary(searches).withColumn(
        "found", find_first_hint("keyword", hints)
    )
    genre = coalesce_to_other("found.genre").alias("genre")
    return hint_matches.select("keyword", "found.hint", genre, "searches")


def classify_with_fallbacks(
    keywords: DataFrame, dictionary: DataFrame, hints: Hints = GENRE_HINTS
) -> DataFrame:
    """Add ``matched_by`` and ``genre`` to distinct keywords, trying the most reliable method first.

    ``exact`` is a dictionary entry with the same text, ``key`` one with the same match key,
    ``hint`` a word hint, ``near`` the nearest title and ``default`` means Other. Entries with an
    invalid genre are ignored. Only keywords unmatched by the cheaper methods reach the fuzzy join.
    """
    valid_entries = dictionary.filter(is_valid_genre())
    titles = spelling.first_title_per_key(valid_entries)
    candidates = (
        spelling.with_match_key(keywords)
        .join(
            valid_entries.select("keyword", F.col("genre").alias("exact")),
            "keyword",
            "left",
        )
        .join(
            titles.select("match_key", F.col("genre").alias("key")), "match_key", "left"
        )
        .withColumn("hint", find_first_hint("keyword", hints)["genre"])
    )
    candidates = materialize(candidates, "genre-evidence")

    unmatched = candidates.filter(F.coalesce("exact", "key", "hint").isNull())
    nearest_titles = spelling.nearest_title_per_key(unmatched, titles)
    fuzzy_matches = nearest_titles.select("match_key", F.col("genre").alias("near"))

    methods = ("exact", "key", "hint", "near")
    method = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in methods), F.lit("default")
    )
    return join_skewed_lookup(candidates, fuzzy_matches, "match_key").select(
        *keywords.columns,
        method.alias("matched_by"),
        coalesce_to_other(F.coalesce(*methods)).alias("genre"),
    )


def propagate_genres(
    keywords: DataFrame, rewrites: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Propagate valid dictionary genres to distinct keywords over the query rewrite graph.

    In each iteration, an unlabelled keyword takes the genre with the most rewrites among its
    labelled neighbours. ``round_no`` is the iteration that labelled it: 0 for dictionary seeds,
    null for unreachable keywords, which default to Other. Each iteration writes one partition of a
    scratch table, so the query plan does not grow with the depth of the graph.
    """
    spark = keywords.sparkSession
    directions = F.array(
        F.struct(
            F.col("from_keyword").alias("source"), F.col("to_keyword").alias("keyword")
        ),
        F.struct(
            F.col("to_keyword").alias("source"), F.col("from_keyword").alias("keyword")
        ),
    )
    seeds = dictionary.filter(is_valid_genre())
    edges = rewrites.select(F.inline(directions), "rewrites").join(
        seeds, "keyword", "left_anti"
    )
    edges = materialize(edges, "rewrite-edges")
    keywords = materialize(keywords.select("keyword"), "keywords")
    path = generate_scratch_path(spark, "spread-genres")

    def write_labels(labels: DataFrame, round_no: int) -> DataFrame:
        return overwrite_table(
            labels.select("keyword", "genre"), f"{path}/round_no={round_no}"
        )

    # Edges are undirected, so a frontier's labelled neighbours are all in it or the previous one.
    previous_frontier = frontier = write_labels(keywords.join(seeds, "keyword"), 0)
    for round_no in count(1):
        if frontier.isEmpty():
            break
        votes = edges.join(frontier.withColumnRenamed("keyword", "source"), "source")
        new_labels = (
            votes.groupBy("keyword", "genre")
            .agg(F.sum("rewrites").alias("weight"))
            .groupBy("keyword")
            .agg(most_frequent("genre", "weight").alias("genre"))
            .join(frontier.union(previous_frontier), "keyword", "left_anti")
        )
        previous_frontier = frontier
        frontier = write_labels(new_labels, round_no)
    labels = spark.read.schema("keyword string, genre string, round_no int").parquet(
        path
    )
    joined = keywords.join(labels, "keyword", "left")
    return joined.select("keyword", coalesce_to_other().alias("genre"), "round_no")
