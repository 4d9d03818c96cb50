"""Language identification that labels the spans of mixed-language text.

Each word's candidate languages are filtered by script and scored with a character n-gram model.
Viterbi decoding then finds the best label for every word, with a penalty for each language switch.
The predicted language of a text is the one whose spans contain the most letters.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.llm.arrays import (
    CHUNK_BYTES,
    split_batches,
    list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    softmax,
    to_utf8_buffers,
    sanitise_text,
)
from watchgrain.llm.sampling import sample_texts
from watchgrain.llm.words import (
    WORD_BREAK,
    Words,
    character_ngrams,
    code_points,
    split_words,
)
from watchgrain.operators.common.skew import repartition_evenly

UNDETERMINED = "und"
IDENTIFICATION_SCHEMA = (
    "struct<lang: string, score: double, "
    "spans: array<struct<start: bigint, end: bigint, lang: string>>>"
)

# Unicode ranges for each script. Letters outside these ranges map to _OTHER_SCRIPT.
_SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_LETTER = 0
_OTHER_SCRIPT = 1
_SCRIPTS = len(_SCRIPT_RANGES) + 2
_MIN_SCRIPT_SHARE = 0.05
_EXCLUDED_SCORE = -1e6

_NGRAM_SIZES = range(1, 5)
_BUCKET_BITS = 16
_UNSEEN_SHARE = 1e-7


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables mapping code points to their script and lowercase form."""

    scripts: np.ndarray
    lower_case: np.ndarray

    @classmethod
    def of_unicode(cls) -> "Alphabet":
        scripts = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
        for script, blocks in enumerate(_SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
            for first, last in blocks:
                scripts[first : last + 1] = script
        characters = np.arange(len(scripts), dtype="<u4").view("<U1")
        scripts[~np.char.isalpha(characters)] = _NO_LETTER
        return cls(scripts, np.char.lower(characters[:0x10000]).view("<u4"))

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lowercased letters, the word offsets and each word's dominant script."""
        characters, offsets = code_points(words)
        is_letter = self.scripts[characters] != _NO_LETTER
        letters = characters[is_letter]
        offsets = lengths_to_offsets(is_letter)[offsets]
        in_case_table = letters < len(self.lower_case)
        letters[in_case_table] = self.lower_case[letters[in_case_table]]

        # If a word has a majority script, it is the median of the word's sorted script ids.
        sorted_keys = np.sort(
            offsets_to_parent_indices(offsets) * _SCRIPTS + self.scripts[letters]
        )
        scripts = np.full(len(words), _NO_LETTER)
        has_letters = np.diff(offsets) > 0
        scripts[has_letters] = (
            sorted_keys[((offsets[:-1] + offsets[1:]) // 2)[has_letters]] % _SCRIPTS
        )
        return letters, offsets, scripts


@dataclass(frozen=True)
class LanguageModel:
    """Scripts and n-gram log probabilities for each language, most frequent language first."""

    languages: tuple[str, ...]
    writes: np.ndarray
    log_probabilities: np.ndarray
    alphabet: Alphabet

    def identify(
        self, text: Column | str = "text", switch_penalty: float = 25.0
    ) -> Column:
        """Predict the language of the full text as an :data:`IDENTIFICATION_SCHEMA` column.

        ``switch_penalty`` is in nats. ``spans`` are word-aligned code point ranges with an
        exclusive end. ``score`` is the fraction of letters in spans of ``lang``, with each span
        weighted by the probability of its label. Ties go to the more frequent language.

        Null texts and texts without letters return ``und`` with score 0 and no spans, as does
        every text if the model has no languages. Letters in a script that no language uses count
        towards no language, so a text containing only such letters scores 0.
        """

        def identify_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (self._identify(texts, switch_penalty) for texts in chunks)

        if not self.languages:
            undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array())
            return undetermined.cast(IDENTIFICATION_SCHEMA)
        # Each word has one score per language, so use smaller chunks when there are many languages.
        chunk_bytes = CHUNK_BYTES * 8 // max(8, len(self.languages))
        return map_texts(text, IDENTIFICATION_SCHEMA, identify_chunks, chunk_bytes)

    def _identify(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        words = split_words(texts)
        scores, n_letters, n_known = (
            values[..., words.ids] for values in self._judge(words.distinct)
        )
        labels = viterbi(scores, words.offsets, switch_penalty)

        text_idx = offsets_to_parent_indices(words.offsets)
        first_word_idx = np.flatnonzero(
            np.diff(text_idx * len(self.languages) + labels, prepend=-1)
        )
        span_text_idx = text_idx[first_word_idx]
        span_labels = labels[first_word_idx]
        span_scores = np.add.reduceat(scores, first_word_idx, axis=1, dtype=np.float64)
        confidence = softmax(span_scores.T)[np.arange(len(first_word_idx)), span_labels]
        votes = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            votes,
            (span_text_idx, span_labels),
            confidence * np.add.reduceat(n_known, first_word_idx),
        )

        total_letters = np.bincount(text_idx, n_letters, len(texts))
        language_codes = pa.array([*self.languages, UNDETERMINED])
        predictions = np.where(
            total_letters > 0, votes.argmax(axis=1), len(self.languages)
        )
        starts, ends = _span_bounds(texts, words, first_word_idx, span_text_idx)
        spans = pa.StructArray.from_arrays(
            [starts, ends, language_codes.take(span_labels)], ["start", "end", "lang"]
        )
        span_mask = total_letters[span_text_idx] > 0
        span_offsets = lengths_to_offsets(
            np.bincount(span_text_idx[span_mask], minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [
                language_codes.take(predictions),
                np.minimum(votes.max(axis=1) / np.maximum(total_letters, 1), 1),
                list_array(spans.filter(span_mask), span_offsets),
            ],
            ["lang", "score", "spans"],
        )

    def _judge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score each word against each language.

        Returns a (language, word) score matrix, the letter count of each word, and the same counts
        zeroed for words in an unknown script. A word without letters, or in a script that no
        language uses, scores the same for all languages.
        """
        letters, offsets, scripts = self.alphabet.spell(words)
        word_idx, buckets = character_ngrams(
            letters, offsets, _NGRAM_SIZES, _BUCKET_BITS
        )
        candidates = self.writes[:, scripts]
        is_known_script = candidates.any(axis=0)
        scores = np.zeros(candidates.shape, np.float32)
        scores[:, is_known_script] = _EXCLUDED_SCORE
        for language in np.flatnonzero(candidates.any(axis=1)):
            sums = np.bincount(
                word_idx, self.log_probabilities[language][buckets], len(words)
            )
            # Average over n-gram sizes, since they carry redundant information about the word.
            np.copyto(
                scores[language], sums / len(_NGRAM_SIZES), where=candidates[language]
            )
        return scores, np.diff(offsets), np.diff(offsets) * is_known_script


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Label each sequence to maximise the sum of ``scores`` (label, word) minus switch penalties.

    Decoding is vectorised across sequences. Words are stored in time-major order, longest sequence
    first, so the active sequences at each step are a prefix of those at the previous step.
    """
    lengths = np.diff(offsets)
    seq_idx = offsets_to_parent_indices(offsets)
    step = np.arange(len(seq_idx)) - offsets[seq_idx]
    n_active = np.bincount(step)
    step_starts = lengths_to_offsets(n_active)
    packed_idx = (
        step_starts[step] + np.argsort(np.argsort(-lengths, kind="stable"))[seq_idx]
    )
    transitions = [
        (slice(prev, prev + count), slice(start, start + count))
        for prev, start, count in np.stack(
            [step_starts[:-2], step_starts[1:-1], n_active[1:]], 1
        )
    ]

    # Score of the best path to each label, relative to the best path to any label.
    path_scores = np.empty(scores.shape, scores.dtype)
    path_scores[:, packed_idx] = scores - scores.max(axis=0)
    for prev, curr in transitions:
        step_scores = path_scores[:, curr]
        step_scores += np.maximum(path_scores[:, prev], -switch_penalty)
        step_scores -= step_scores.max(axis=0)

    labels = path_scores.argmax(axis=0)
    keeps_label = path_scores >= -switch_penalty
    positions = np.arange(len(labels))
    for prev, curr in reversed(transitions):
        np.copyto(
            labels[prev], labels[curr], where=keeps_label[labels[curr], positions[prev]]
        )
    return labels[packed_idx]


def fit_languages(
    docs: DataFrame, samples_per_language: int = 1000, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on ``text`` for the ``max_languages`` most frequent values of ``lang``.

    Trains on at most ``samples_per_language`` distinct, untruncated texts per language. Words are
    weighted by log frequency to limit the effect of boilerplate and near-duplicates. Rows with a
    null in either column are ignored, as are languages whose sample contains no letters.
    """
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    language_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in language_counts.limit(max_languages).collect()]
    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )

    sample = sample_texts(
        labelled.filter(F.col("lang").isin(languages)), "lang", samples_per_language
    )
    word = F.explode(F.split(sanitise_text("text"), WORD_BREAK))
    words = repartition_evenly(sample).select(
        language_idx.alias("language"), word.alias("text")
    )
    weighted = words.groupBy("language", "text").agg(
        F.floor(F.log2(2 * F.count("*"))).alias("n")
    )

    alphabet = Alphabet.of_unicode()
    schema = "feature bigint, n double"
    partial_counts = weighted.mapInArrow(
        lambda batches: _count_features(batches, alphabet), schema
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _SCRIPTS + (1 << _BUCKET_BITS)), np.float32)
    counts.flat[totals["feature"].to_numpy()] = totals["n"].to_numpy()

    fitted_idx = np.flatnonzero(counts.any(axis=1))
    script_probs, ngram_probs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[fitted_idx], [_SCRIPTS])
    )
    return LanguageModel(
        tuple(languages[i] for i in fitted_idx),
        script_probs >= _MIN_SCRIPT_SHARE,
        np.log(ngram_probs + _UNSEEN_SHARE),
        alphabet,
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    """Count letters per script and n-grams per bucket, keyed by flat (language, feature) index."""
    for batch in split_batches(batches):
        letters, offsets, scripts = alphabet.spell(batch["text"])
        word_idx, buckets = character_ngrams(
            letters, offsets, _NGRAM_SIZES, _BUCKET_BITS
        )
        row_starts = batch["language"].to_numpy() * (_SCRIPTS + (1 << _BUCKET_BITS))
        weight = batch["n"].to_numpy() * (scripts != _NO_LETTER)
        flat_idx = np.concatenate(
            [row_starts + scripts, row_starts[word_idx] + _SCRIPTS + buckets]
        )
        features, inverse = np.unique(flat_idx, return_inverse=True)
        counts = np.bincount(
            inverse, np.concatenate([weight * np.diff(offsets), weight[word_idx]])
        )
        yield pa.record_batch({"feature": features, "n": counts})


def _span_bounds(
    texts: pa.Array, words: Words, first_word_idx: np.ndarray, span_text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end code point offsets of the spans beginning at ``first_word_idx``."""
    data, text_offsets = to_utf8_buffers(texts)
    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    last_word_idx = np.append(first_word_idx, len(words.ids))[1:] - 1
    text_starts = to_code_point_offsets(text_offsets[span_text_idx])
    return (
        to_code_point_offsets(words.byte_starts[first_word_idx]) - text_starts,
        to_code_point_offsets(words.byte_ends[last_word_idx]) - text_starts,
    )
