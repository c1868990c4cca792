"""Word-based language identification with character n-gram backoff (Jauhiainen et al. 2016).

A word is a lowercased run of letters and combining marks. Words in any language's vocabulary are
scored by their log frequency in each language. Out-of-vocabulary words are scored by the mean log
frequency of their longest known character n-grams. The language with the highest sum is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.llm.batches import (
    SLICE_BYTES,
    Batches,
    strings_to_buffers,
    replace_text_column,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    replace_text_field,
    split_batches_by_text_size,
    select_texts,
)
from faunaflow.llm.words import NOT_ALPHABETIC, TokenizedTexts
from faunaflow.session import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
SAMPLE_BYTES = 16 * 2**20
MAX_LANGUAGES = 2_000
MAX_NGRAM_ORDER = 5
MIN_SCORE = 0.5
MIN_PURITY = 0.65

# Sentinel order for whole-word features. An n-gram's order is its length in characters.
WHOLE_WORD_ORDER = 0
# Smoothing: a feature unseen in a language gets this count, relative to the largest language sample.
UNSEEN_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies relative to an unseen feature, stored as (feature, language, gain) rows.

    ``feature`` is the hash of a word or n-gram, and ``language`` is an index into ``languages``.
    """

    languages: list[str]
    gains: pd.DataFrame
    longest_ngram: int


def train(
    labelled_df: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    max_order: int = MAX_NGRAM_ORDER,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null in either or no letters.

    Distinct, untruncated texts are sampled in hash order until each language reaches its equal
    share of ``sample_bytes``. Every word and n-gram in the sample is retained, so the sample size
    bounds the model size.
    """

    def count_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches):
            for language in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for counts in _count_features(texts, max_order):
                    yield counts.append_column("lang", pa.repeat(language, len(counts)))

    counts = (
        _sample(labelled_df, sample_bytes)
        .mapInArrow(
            count_partition, "order long, feature long, count double, lang string"
        )
        .groupBy("order", "feature", "lang")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("feature")
        .to_pandas()
    )
    totals = counts.groupby(["order", "lang"])["count"].transform("sum")
    unseen_freq = UNSEEN_PSEUDOCOUNT / totals.groupby(counts["order"]).transform("max")
    language_idx, languages = pd.factorize(counts["lang"], sort=True)
    gains = {
        "feature": counts["feature"],
        "language": language_idx.astype(np.int16),
        "gain": np.log(counts["count"] / totals / unseen_freq).astype(np.float32),
    }
    return LanguageModel(list(languages), pd.DataFrame(gains), max_order)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score, purity) for each row, based only on its full ``text``.

    ``score`` (0 to 1) is the predicted language's normalized likelihood times the mean word
    coverage. Coverage is 1 for a known word and decreases with backoff to shorter n-grams.
    ``purity`` is the mean likelihood of the words in the predicted language, relative to each
    word's most likely language: near 1 for monolingual text and about 0.5 for an even mix of two.

    Ties go to the first language in sorted order. Null texts and texts without letters get ``und``
    with score and purity 0, as do all texts if the model has no languages. Duplicate rows are
    preserved, extra columns are ignored, and empty input returns an empty result.
    """
    return _predict(select_texts(documents), model)


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    min_purity: float = MIN_PURITY,
) -> DataFrame:
    """Filter to rows that ``identify_languages`` assigns a language with enough score and purity.

    Rows are returned unchanged. If the model has no languages, only texts without letters are
    dropped.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    predictions = _predict(select_texts(documents, with_row=True), model)
    is_confident = (F.col("score") >= min_score) & (F.col("purity") >= min_purity)
    return predictions.where(
        is_confident & (F.col("lang_pred") != UNDETERMINED)
    ).select("row.*")


def _sample(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Return a (lang, text) sample stratified by language.

    A hash-based prefilter first reduces each language to a small multiple of its byte budget.
    """
    texts = (
        labelled_df.selectExpr("string(lang) AS lang", "make_valid_utf8(text) AS text")
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .selectExpr(
            "*",
            "octet_length(text) AS size",
            "xxhash64(text) / pow(2, 64) + 0.5 AS draw",
        )
    )
    stats = (
        texts.drop("text")
        .distinct()
        .groupBy("lang")
        .agg(F.sum("size"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    budget = sample_bytes / max(1, len(stats))
    limits = labelled_df.sparkSession.createDataFrame(
        pa.table(
            {
                "lang": pa.array([lang for lang, _, _ in stats], pa.string()),
                "limit": pa.array(
                    [low + 2 * budget / size for _, size, low in stats], "double"
                ),
            }
        )
    )
    prefiltered = (
        texts.join(F.broadcast(limits), "lang").where("draw <= limit").distinct()
    )
    bytes_before = F.sum("size").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - F.col("size")
    sampled = prefiltered.withColumn("before", bytes_before).where(
        F.col("before") < budget
    )
    return sampled.select("lang", "text")


def _predict(rows: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_gains = rows.sparkSession.sparkContext.broadcast(model.gains)
    languages = model.languages or [UNDETERMINED]
    max_order = model.longest_ngram

    def predict_partition(batches: Batches) -> Batches:
        scorer = LanguageScorer(
            LanguageModel(languages, broadcast_gains.value, max_order)
        )
        # Limit the slice size to keep the score matrix (languages x distinct words) to about 100 MB.
        for batch in split_batches_by_text_size(
            batches, min(SLICE_BYTES, 2**26 // len(languages))
        ):
            yield replace_text_column(batch, **scorer.predict(batch["text"]))

    prediction_fields = "lang_pred string, score double, purity double"
    return rows.mapInArrow(
        predict_partition, replace_text_field(rows, prediction_fields)
    )


class LanguageScorer:
    """Scores texts against a ``LanguageModel`` indexed by feature hash."""

    def __init__(self, model: LanguageModel):
        self._model = model
        features = model.gains["feature"].to_numpy()
        self._bounds = run_offsets(features)
        self._features = pd.Index(features[self._bounds[:-1]])

    def predict(self, texts: pa.Array) -> dict[str, pa.Array]:
        words = _split_words(texts)
        word_ids, vocabulary = words.encoded()
        scores, word_coverage = self._score_words(vocabulary)
        text_idx = parent_indices(words.counts)
        totals = np.stack(
            [np.bincount(text_idx, row[word_ids], len(texts)) for row in scores]
        )
        posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        coverage = np.bincount(
            text_idx, word_coverage[word_ids], len(texts)
        ) / words.counts.clip(1)
        best_language = totals.argmax(axis=0)
        ratios = np.exp(scores - scores.max(axis=0))[best_language[text_idx], word_ids]
        purity = (
            np.bincount(text_idx, ratios, len(texts))
            / words.counts.clip(1)
            * (coverage > 0)
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        languages = pa.array(self._model.languages).take(best_language)
        return {
            "lang_pred": pc.if_else(has_letter, languages, UNDETERMINED),
            "score": pc.if_else(has_letter, posterior * coverage, 0.0),
            "purity": pc.if_else(has_letter, purity, 0.0),
        }

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the (language, word) score matrix and each word's coverage."""
        max_order = self._model.longest_ngram
        languages, gains = (
            self._model.gains[name].to_numpy() for name in ("language", "gain")
        )
        scores = np.zeros((len(self._model.languages), len(words)))
        coverage = np.zeros(len(words))
        pending = np.arange(len(words))
        for order in (WHOLE_WORD_ORDER, *range(max_order, 0, -1)):
            word_idx, features = _features(words.take(pending), order)
            feat_idx = self._features.get_indexer(features)
            word_idx = word_idx[feat_idx >= 0]
            feat_idx = feat_idx[feat_idx >= 0]
            n_known = np.bincount(word_idx, minlength=len(pending))
            sizes = self._bounds[feat_idx + 1] - self._bounds[feat_idx]
            word_idx = np.repeat(word_idx, sizes)
            rows = concat_ranges(self._bounds[feat_idx], sizes)
            np.add.at(
                scores,
                (languages[rows], pending[word_idx]),
                gains[rows] / n_known[word_idx],
            )
            coverage[pending[n_known > 0]] = (
                1 if order == WHOLE_WORD_ORDER else order / max_order
            )
            pending = pending[n_known == 0]
        return scores, coverage


def _split_words(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7F]+", " ")
    return TokenizedTexts(pc.utf8_lower(normalized), NOT_ALPHABETIC)


def _features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract the features of the given order as (word indices, feature hashes).

    For n-grams longer than one character, each word is padded with a space on both sides.
    """
    if order == WHOLE_WORD_ORDER:
        return np.arange(len(words)), TokenizedTexts(words, b" ").hashes().view(
            np.int64
        )
    padding = pa.scalar(b" " * (order > 1), words.type)
    padded = pc.binary_join_element_wise(padding, padding, words).cast(
        pa.large_string()
    )
    codepoints = np.frombuffer(
        strings_to_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    counts = (lengths - order + 1).clip(0)
    starts = concat_ranges(counts_to_offsets(lengths)[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(order):
        hashes = mix64(hashes + codepoints[starts + offset])
    return parent_indices(counts), hashes.view(np.int64)


def _count_features(texts: pa.Array, max_order: int) -> Iterator[pa.RecordBatch]:
    word_ids, vocabulary = _split_words(texts).encoded()
    word_counts = np.bincount(word_ids)
    for order in (WHOLE_WORD_ORDER, *range(1, max_order + 1)):
        word_idx, features = _features(vocabulary, order)
        feat_idx, features = pd.factorize(features)
        counts = np.bincount(feat_idx, word_counts[word_idx]).astype(np.float64)
        yield pa.record_batch(
            {
                "order": np.full(len(features), order),
                "feature": features,
                "count": counts,
            }
        )
