"""A keyword classifier trained on labelled examples, as an alternative to the hosted model.

It uses naive Bayes over character n-grams of the match key. The n-grams are robust to typos,
missing accents and missing spaces, and training is a single deterministic aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.functions.genres import is_valid_genre
from watchgrain.operators.common.skew import join_skewed_lookup
from watchgrain.operators.search.classifiers import group_into_calls, explode_requests
from watchgrain.operators.search.replies import majority_genres
from watchgrain.operators.search.spelling import with_match_key
from watchgrain.sources import filesystem
from watchgrain.sources.scratch import materialize_with_count

_NGRAM_SIZES = (4, 6, 8)


@dataclass(frozen=True)
class KeywordGenreModel:
    """A trained model that implements ``Classifier`` for use in the genre job."""

    stages: PipelineModel

    @classmethod
    def train(cls, examples: DataFrame, features: int = 2**17) -> KeywordGenreModel:
        """Train on (keyword, genre) rows.

        Examples are first reduced to one genre per match key by majority vote. This reduces label
        noise and keeps popular titles from dominating the long tail.
        """
        majority_labels = majority_genres(with_match_key(examples), "match_key")
        train_df, n_examples = materialize_with_count(
            _with_ngrams(majority_labels), "genre-examples"
        )
        if not n_examples:
            raise ValueError("there are no examples with a listed genre to learn from")
        stages = [
            StringIndexer(
                inputCol="genre", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="grams",
                outputCol="features",
                numFeatures=features,
                binary=True,
            ),
            NaiveBayes(smoothing=0.1),
        ]
        return cls(Pipeline(stages=stages).fit(train_df))

    @classmethod
    def load(cls, folder: str) -> KeywordGenreModel:
        """Load the latest complete model version under ``folder``."""
        spark = SparkSession.active()
        for version in reversed(filesystem.list_names(spark, folder)):
            if filesystem.has_completion_marker(spark, f"{folder}/{version}"):
                return cls(PipelineModel.load(f"{folder}/{version}"))
        raise filesystem.MissingInputError(f"{folder} holds no trained model")

    def save(self, folder: str) -> None:
        """Save a new timestamped model version under ``folder``, keeping earlier versions."""
        version_path = f"{folder}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        self.stages.save(version_path)
        filesystem.write_completion_marker(SparkSession.active(), version_path)

    def answer(self, requests: DataFrame, max_concurrent_calls: int) -> DataFrame:
        return group_into_calls(self.classify(explode_requests(requests)), F.lit(True))

    def classify(self, keywords: DataFrame) -> DataFrame:
        """Add ``genre`` and a ``confidence`` between 0 and 1 to rows with a non-null keyword."""
        scored = self.stages.transform(_with_ngrams(with_match_key(keywords)))
        scored = scored.select(
            *keywords.columns, vector_to_array("rawPrediction").alias("scores")
        )
        scored = scored.withColumn("best", F.array_max("scores"))
        best_position = F.array_position("scores", F.col("best")).cast("int")
        # Each character appears in sum(_NGRAM_SIZES) overlapping n-grams. Naive Bayes treats them
        # as independent evidence, so divide the log odds by that count.
        odds = F.transform(
            "scores", lambda s: F.exp((s - F.col("best")) / sum(_NGRAM_SIZES))
        )
        return scored.select(
            *keywords.columns,
            F.element_at(F.lit(self.stages.stages[0].labels), best_position).alias(
                "genre"
            ),
            (1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)).alias(
                "confidence"
            ),
        )


def split_examples(
    labels: DataFrame, dictionary: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and test sets by date.

    The training set contains the dictionary and labels up to and including ``cutoff_date``. The
    test set contains later labels for keywords absent from the training set.
    """
    valid_labels = labels.filter(F.col("keyword").isNotNull() & is_valid_genre())
    is_train = F.to_date("labelled_at") <= cutoff_date
    train_df = valid_labels.filter(is_train).select("keyword", "genre")
    train_df = train_df.union(
        dictionary.filter(is_valid_genre()).select("keyword", "genre")
    )
    train_keywords = train_df.select("keyword").distinct()
    test_df = join_skewed_lookup(
        valid_labels.filter(~is_train), train_keywords, "keyword", "left_anti"
    )
    return train_df, test_df.select("keyword", "genre")


def accuracy_report(predictions: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return one row with the test accuracy and the majority-class baseline."""
    joined = test_df.join(
        predictions.select("keyword", F.col("genre").alias("guess")), "keyword"
    )
    genre_counts = joined.groupBy("genre").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("guess") == F.col("genre")).alias("right"),
    )
    return genre_counts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("test_rows"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
        (F.max("rows") / F.sum("rows")).alias("commonest_genre_share"),
    )


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add ``grams``: the match key padded with boundary markers, plus its character n-grams."""
    padded_key = F.concat(F.lit("^"), "match_key", F.lit("$"))
    ngrams = (
        F.regexp_extract_all(padded_key, F.lit(f"(?=(.{{{n}}}))."), 1)
        for n in _NGRAM_SIZES
    )
    return df.withColumn("grams", F.concat(F.array(padded_key), *ngrams))
