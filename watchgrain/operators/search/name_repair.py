"""Query correction: mapping unmatched keywords to the title the user most likely meant.

This is a noisy-channel model. Each error type generates candidate titles through an equi-join.
Candidates are weighted by title popularity times error likelihood, and the title with the highest
total weight is selected. Titles that share a prefix or initials are represented by the most
searched one, and the weight of the others lowers its confidence.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.text import normalised_words
from watchgrain.operators.common.edit_distance import edit_distance_join
from watchgrain.operators.common.ranking import frequency_sort_key, most_frequent
from watchgrain.operators.common.skew import join_skewed_lookup
from watchgrain.operators.search import spelling
from watchgrain.operators.search.keywords import vocabulary
from watchgrain.sources.scratch import materialize

# Likelihood of one specific error relative to correct input. The typo value applies per edit.
_LIKELIHOOD_BY_METHOD = {
    "spelling": 1.0,
    "extra_words": 1e-2,
    "cut_short": 1e-2,
    "typo": 1e-3,
    "initials": 1e-3,
}
_MIN_INITIALS = 2


def repair_names(searches: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the most likely title for each searched keyword that is not in the dictionary.

    ``title`` and ``genre`` describe the best candidate, and ``confidence`` is its share of the
    total candidate weight. ``method`` is the error type that best explains the keyword:
    ``spelling`` (case, accents, missing spaces), ``extra_words`` ("watch ... ep 3", with or without
    typos), ``cut_short``, ``typo`` or ``initials``. Without any candidate, the method is ``none``
    and the title, genre and confidence are null.
    """
    keywords = materialize(_with_words(vocabulary(searches), "keyword"), "vocabulary")
    titles = materialize(_get_canonical_titles(keywords, dictionary), "titles")
    unknown = keywords.join(dictionary, "keyword", "left_anti")

    matchers = (
        _match_spelling_variants,
        _match_extra_words,
        _match_prefixes,
        _match_typos,
        _match_initials,
    )
    candidates = reduce(
        DataFrame.unionByName, (matcher(unknown, titles) for matcher in matchers)
    )
    title_scores = candidates.groupBy("keyword", "title", "genre").agg(
        most_frequent("method", "weight").alias("method"),
        F.sum("weight").alias("title_weight"),
        F.sum("with_rivals").alias("with_rivals"),
    )
    best_matches = title_scores.groupBy("keyword").agg(
        F.min(
            frequency_sort_key(F.struct("title", "genre", "method"), "title_weight")
        ).alias("best"),
        (F.max("title_weight") / F.sum("with_rivals")).alias("confidence"),
    )
    return unknown.join(best_matches, "keyword", "left").select(
        "keyword",
        "best.value.title",
        "best.value.genre",
        F.coalesce("best.value.method", F.lit("none")).alias("method"),
        "confidence",
        "searches",
    )


def _with_words(df: DataFrame, text_col: str) -> DataFrame:
    tokenised = df.withColumn("words", normalised_words(text_col))
    return tokenised.withColumn("match_key", F.array_join("words", ""))


def _get_canonical_titles(keywords: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the most searched title per match key, with searches summed over all its spellings."""
    spellings = spelling.count_title_searches(keywords, dictionary).filter(
        F.col("match_key") != ""
    )
    canonical_titles = spellings.groupBy("match_key").agg(
        most_frequent(F.struct("title", "genre"), "title_searches").alias("entry"),
        F.sum("title_searches").alias("title_searches"),
    )
    return _with_words(canonical_titles.select("entry.*", "title_searches"), "title")


def _to_candidates(
    matches: DataFrame, method: str, likelihood: Column | None = None
) -> DataFrame:
    """Weight the matches. Multi-title matches carry a ``candidates`` count and ``all_searches``."""
    likelihood = (
        F.lit(_LIKELIHOOD_BY_METHOD[method]) if likelihood is None else likelihood
    )
    prior = F.col("title_searches") + 1
    total_prior = (
        F.expr("all_searches + candidates")
        if "candidates" in matches.columns
        else prior
    )
    return matches.select(
        *("keyword", "title", "genre", F.lit(method).alias("method")),
        (prior * likelihood).alias("weight"),
        (total_prior * likelihood).alias("with_rivals"),
    )


def _match_spelling_variants(unknown: DataFrame, titles: DataFrame) -> DataFrame:
    return _to_candidates(unknown.join(titles, "match_key"), "spelling")


def _match_extra_words(unknown: DataFrame, titles: DataFrame) -> DataFrame:
    """Match titles to word n-grams with at least half the keyword's characters, allowing typos."""
    max_ngram_length = titles.agg(
        F.max(F.length("match_key")) + spelling.MAX_TYPOS
    ).scalar()
    words = F.col("words")
    key_length = F.length("match_key")
    all_ngrams = (
        unknown.filter((F.size(words) > 1) & (key_length <= max_ngram_length * 2))
        .withColumn("kept", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size(words) - F.col("kept") + 1))
        )
        .withColumn("text", F.array_join(F.slice(words, "first", "kept"), ""))
    )
    ngrams = (
        all_ngrams.filter(F.length("text") * 2 >= key_length)
        .select("keyword", "text")
        .distinct()
    )
    exact_matches = ngrams.join(titles, F.col("text") == F.col("match_key"))
    likelihood = _LIKELIHOOD_BY_METHOD["extra_words"] * _typo_likelihood()
    fuzzy_candidates = _to_candidates(
        _fuzzy_join_titles(ngrams, titles), "extra_words", likelihood
    )
    return _to_candidates(exact_matches, "extra_words").union(fuzzy_candidates)


def _match_prefixes(unknown: DataFrame, titles: DataFrame) -> DataFrame:
    prefixes = unknown.select("keyword", F.col("match_key").alias("prefix"))
    completions = spelling.completions_per_prefix(titles)
    return _to_candidates(
        join_skewed_lookup(prefixes, completions, "prefix", "inner"), "cut_short"
    )


def _match_typos(unknown: DataFrame, titles: DataFrame) -> DataFrame:
    texts = unknown.select("keyword", F.col("match_key").alias("text"))
    return _to_candidates(_fuzzy_join_titles(texts, titles), "typo", _typo_likelihood())


def _fuzzy_join_titles(texts: DataFrame, titles: DataFrame) -> DataFrame:
    eligible = texts.filter(F.length("text") >= spelling.MIN_FUZZY_KEY_LENGTH)
    targets = titles.withColumnRenamed("match_key", "target")
    pairs = edit_distance_join(eligible, targets, spelling.MAX_TYPOS).filter(
        F.col("distance") > 0
    )
    return pairs.distinct().join(targets, "target")


def _typo_likelihood() -> Column:
    return F.pow(F.lit(_LIKELIHOOD_BY_METHOD["typo"]), "distance")


def _match_initials(unknown: DataFrame, titles: DataFrame) -> DataFrame:
    initials = F.array_join(
        F.transform("words", lambda word: F.left(word, F.lit(1))), ""
    )
    title = F.struct("title", "genre", "title_searches")
    grouped = titles.filter(F.size("words") >= _MIN_INITIALS).groupBy(
        initials.alias("match_key")
    )
    top_titles = grouped.agg(
        F.count("*").alias("candidates"),
        F.sum("title_searches").alias("all_searches"),
        most_frequent(title, "title_searches").alias("leader"),
    )
    matches = join_skewed_lookup(
        unknown, top_titles.select("*", "leader.*"), "match_key", "inner"
    )
    return _to_candidates(matches, "initials")
