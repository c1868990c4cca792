"""Tests for language identification against a reference implementation and held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from faunaflow.llm import language_id, queries
from faunaflow.llm.corpus import read_table
from faunaflow.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    identify_languages,
    train,
)
from tests.llm.corpora import (
    TEXT_SCHEMA,
    read_corpus_rows,
    make_random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df

# Synthetic sentences written for these tests.
LABELLED_TEXTS = [
    ("The children were walking through the gardens, thinking of nothing.", "en"),
    ("Les enfants marchaient dans les jardins, à côté de l’école.", "fr"),
    ("Die Kinder gingen durch die Gärten und dachten an Überraschungen.", "de"),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        *LABELLED_TEXTS,
        *LABELLED_TEXTS,
        (None, "es"),
        ("1234", "it"),
        ("unlabelled", None),
    ]
    return train(
        with_conflicting_columns(
            make_df(spark, rows, "text string, lang string"), "size draw limit"
        )
    )


def extract_ngrams(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_language_id(text: str) -> tuple[str, float]:
    ngram_counts = defaultdict(lambda: defaultdict(Counter))
    for example, language in LABELLED_TEXTS:
        for word in regex.findall(r"\pL+", example.lower()):
            for order in range(6):
                ngram_counts[order][language].update(extract_ngrams(word, order))
    log_scores = Counter(de=0, en=0, fr=0)
    coverage_sum = 0
    words = regex.findall(r"\pL+", text.lower())
    for word in words:
        for order in (0, 5, 4, 3, 2, 1):
            tables = ngram_counts[order]
            if known_ngrams := [
                ngram
                for ngram in extract_ngrams(word, order)
                if any(ngram in t for t in tables.values())
            ]:
                unseen_prob = 0.1 / max(table.total() for table in tables.values())
                for language, table in tables.items():
                    log_probs = [
                        math.log(table[ngram] / table.total() or unseen_prob)
                        for ngram in known_ngrams
                    ]
                    log_scores[language] += sum(log_probs) / len(log_probs)
                coverage_sum += order / 5 or 1
                break
    best_language = max(log_scores, key=log_scores.get)
    return best_language, coverage_sum / len(words) / sum(
        math.exp(v - log_scores[best_language]) for v in log_scores.values()
    )


def test_backs_off_from_words_to_shorter_ngrams(spark, model):
    texts = [
        "THE",
        "talking",
        "chantaient",
        "ÜBUNGEN",
        "zç à",
        "xöqé",
        "die the les jardin",
        "Жук",
    ]
    expected = [reference_language_id(text) for text in texts]
    assert [language for language, _ in expected[:4]] == ["en", "en", "fr", "de"]
    predictions = (
        identify_languages(make_df(spark, enumerate(texts), TEXT_SCHEMA), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        language for language, _ in expected
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [score for _, score in expected], rel=1e-5
    )


def test_drops_unknown_scripts_and_texts_without_letters(spark, model):
    rows = [(1, "the gardens"), (1, "the gardens"), (None, "les jardins")]
    rows += [(2, None), (3, ""), (4, "12 ́ ?"), (5, "Жук ползёт")]
    documents_df = with_conflicting_columns(
        make_df(spark, rows, TEXT_SCHEMA), "row score lang_pred"
    )
    assert_rows_equal(
        drop_unidentified(documents_df, model), documents_df.filter("text LIKE '%ard%'")
    )
    empty_model = train(documents_df.withColumn("lang", F.lit(None)))
    assert drop_unidentified(documents_df, empty_model).count() == 4
    assert_rows_equal(
        identify_languages(documents_df, empty_model).drop("doc_id").distinct(),
        [("und", 0.0, 0.0)],
    )


def test_drops_evenly_mixed_languages_but_allows_short_quotations(spark, model):
    (english, _), (french, _), _ = LABELLED_TEXTS
    texts = [english, f"{english} Les jardins! {english}", f"{english} {french}"]
    documents_df = make_df(spark, enumerate(texts), TEXT_SCHEMA)
    english_purity, quotation_purity, mixed_purity = (
        row.purity for row in sorted(identify_languages(documents_df, model).collect())
    )
    assert english_purity == 1 and quotation_purity > 0.9 and 0.5 <= mixed_purity < 0.6
    assert_rows_equal(
        drop_unidentified(documents_df, model).select("doc_id"), [(0,), (1,)]
    )


def test_job_predicts_language_for_every_document(spark, corpus, corpora):
    documents_by_id = {row[0]: row for row in read_corpus_rows(corpus, "documents")}
    rows = queries.language_identification(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents_by_id)
    for doc_id, held_out, language, score in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert (language == "und") == (
            not regex.search(r"\pL", documents_by_id[doc_id][1] or "")
        )
        assert 0 <= score <= 1
    if corpus == corpora["medium"]:
        is_correct = [
            row.lang_pred == documents_by_id[row.doc_id][2]
            for row in rows
            if row.held_out
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct)


def test_training_excludes_held_out_labels(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(20)]
    rows = [
        (n, make_random_text(n, 20), "hidden" if held_out[n] else "en", None)
        for n in range(20)
    ]
    predictions_df = queries.language_identification(
        spark, write_corpus(tmp_path, {"documents": rows})
    )
    assert_rows_equal(predictions_df.select("lang_pred").distinct(), [("en",)])


def test_sampling_limits_model_size_and_covers_all_languages(spark, corpora):
    documents_df = read_table(spark, corpora["medium"], "documents")
    small_model = train(documents_df, sample_bytes=1)
    assert small_model.languages == ["de", "en", "es", "fr"]
    assert 2 * len(small_model.gains) < len(
        train(documents_df, sample_bytes=400_000).gains
    )


def test_train_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train(make_df(spark, LABELLED_TEXTS, "text string, lang string"))
