"""Test the quality, toxicity and language classifiers on held-out data. All toxic and low-quality text is synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, coalesce, col, expr, lit, when

from tests.llm.support import (
    TextGenerator,
    assert_adds_columns,
    collect_by_id,
    documents,
    labels,
    make_edge_case_documents,
)
from unspent.llm import queries
from unspent.llm.arrays import sigmoid
from unspent.llm.boosting import fit_trees
from unspent.llm.joins import labelled_sample
from unspent.llm.language import (
    fit_languages,
    identify_language,
    generate_letter_vectors,
    compute_text_profiles,
)
from unspent.llm.quality import (
    STATISTICS,
    fit_quality,
    score_quality,
    compute_text_statistics,
)
from unspent.llm.sparse import SparseRows
from unspent.llm.tables import is_label_holdout, read_corpus_table
from unspent.llm.text import TokenizedTexts, letters_and_digits
from unspent.llm.toxicity import fit_cumulative_link, fit_severity, score_severity

LANGUAGE_SYLLABLES = {
    "aa": "ba be bi ka ke ki",
    "bb": "scho ü ßen ach ung",
    "cc": "да не по ст ов",
}
SEVERITY_COLUMNS = ("severity", "grade", "toxic_probability", "toxic")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def share(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


def test_boosted_trees_match_naive_traversal_and_learn_feature_interaction():
    samples = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    targets = (samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.5)
    model = fit_trees(
        samples[:2000], targets[:2000], trees=40, depth=3, feature_share=1
    )

    def compute_margin(row):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return margin

    assert model.margins(samples[2000:]) == pytest.approx(
        [compute_margin(row) for row in samples[2000:]]
    )
    assert ((model.margins(samples[2000:]) > 0) == targets[2000:]).mean() > 0.97
    assert (
        fit_trees(samples[1999::-1], targets[1999::-1], 40, 3, feature_share=1).leaves
        == model.leaves
    ).all()


def test_text_statistics_match_hand_computed_values():
    statistics = dict(
        zip(
            STATISTICS,
            compute_text_statistics(["", "Go go go go\n#12 done.", "other"])[1],
        )
    )
    expected = {
        "capital_share": 1 / 21,
        "digit_share": 2 / 21,
        "symbol_share": 1 / 21,
        "mean_word_length": 16 / 6,
    }
    expected |= {
        "top_word_share": 4 / 6,
        "distinct_trigram_share": 3 / 4,
        "words_ending_with_letter": 4 / 6,
    }
    assert {name: statistics[name] for name in expected} == pytest.approx(expected)


def test_training_sample_respects_limit_and_is_independent_of_partitioning(spark):
    input_df = documents(spark, list(map(str, range(3000))))
    labels_df = labels(spark, "mark", [0, 1, None] * 2000)
    sample = sorted(labelled_sample(input_df, labels_df, "mark", 100).collect())
    assert len(sample) == 100 and all(int(text) % 3 == label for text, label in sample)
    assert sample == sorted(
        labelled_sample(
            input_df.repartition(5), labels_df.repartition(3), "mark", 100
        ).collect()
    )


def test_quality_on_held_out_labels(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    assert share(scored_df.filter("held_out AND quality = 1"), "predicted = 1") > 0.98
    assert share(scored_df.filter("held_out AND quality = 0"), "predicted = 0") > 0.95


def test_toxicity_on_held_out_labels(spark, data_dir):
    labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(is_label_holdout())
        .withColumnRenamed("toxic", "flag")
    )
    scored_df = queries.toxicity_severity(spark, data_dir).join(labels_df, "doc_id")
    assert share(scored_df.filter("flag = 1"), "toxic") > 0.9
    assert share(scored_df.filter("flag = 0"), "NOT toxic") > 0.99


def test_language_on_held_out_documents(spark, data_dir):
    labels_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "lang")
    predictions_df = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert share(predictions_df, "lang = lang_pred AND score BETWEEN 0 AND 1") > 0.99


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2, -1, 0])
    thresholds = np.array([-1, 0.5, 3])
    matrix = rng.normal(size=(20_000, 3))
    grades = (
        rng.random((len(matrix), 1)) < sigmoid(matrix @ weights[:, None] - thresholds)
    ).sum(axis=1)
    fitted_params = fit_cumulative_link(
        SparseRows(*np.nonzero(matrix), matrix.ravel(), matrix.shape), grades
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def test_expected_severity_matches_held_out_grades(spark):
    generator = TextGenerator(12)
    toxic_terms = ["", "grubble", "snarfwit", "vorpscum"]
    grades = [generator.choice([0, 0, 1, 2, 3]) for _ in range(500)]
    texts = [
        f"{generator.text(30)} {toxic_terms[grade]}{generator.choice(['', 's', 'ish'])}"
        for grade in grades
    ]
    input_df = documents(spark, texts)
    severities = collect_by_id(
        score_severity(
            input_df, fit_severity(input_df, labels(spark, "grade", grades[:400]))
        ),
        "severity",
    )
    assert [severities[doc_id] for doc_id in range(400, 500)] == pytest.approx(
        grades[400:], abs=0.3
    )


def test_every_term_in_large_toxic_vocabulary_has_positive_weight(spark):
    toxic_terms = [f"{i:04}grub" for i in range(1200)]
    texts = [" ".join(toxic_terms[group::20]) for group in range(20)] * 10 + [
        "kind words"
    ] * 800
    model = fit_severity(
        documents(spark, texts), labels(spark, "grade", [1] * 200 + [0] * 800)
    )
    weights = dict(zip(model.terms, model.weights))
    assert all(
        weights.get(term, 0) > 0
        for term in TokenizedTexts(toxic_terms, letters_and_digits()).hashes.view(
            np.int64
        )
    )


def test_text_profile_equals_sum_of_trigram_vectors():
    def encode_trigram(trigram):
        first, middle, last = generate_letter_vectors(
            np.array([ord(letter) for letter in trigram]), 256
        )
        return np.roll(first, 2) * np.roll(middle, 1) * last

    expected = sum(map(encode_trigram, ["\0éb", "éb\0", "\0c\0"]))
    assert (
        compute_text_profiles(["before", " Éb, 12 c!", "after"], 256)[1] == expected
    ).all()


def test_batched_profiles_match_individual_profiles_with_low_trigram_overlap():
    generator = TextGenerator(23)
    texts = [
        f"{generator.ideographs(generator.randint(0, 300))} {generator.text(generator.randint(0, 40))}"
        for _ in range(30)
    ]
    assert (
        compute_text_profiles(texts, 256)
        == np.vstack([compute_text_profiles([text], 256) for text in texts])
    ).all()


def test_language_identification_handles_multiple_scripts_and_text_without_letters(
    spark,
):
    generator = TextGenerator(13)
    languages = list(LANGUAGE_SYLLABLES) * 20
    texts = [
        generator.text(20, LANGUAGE_SYLLABLES[language].split())
        for language in languages
    ]
    training_rows = [
        *zip(texts[:30], languages),
        ("zzz", None),
        ("123", "dd"),
        (None, "ee"),
    ]
    profiles = fit_languages(
        spark.createDataFrame(training_rows, "text string, lang string")
    )
    predicted = collect_by_id(
        identify_language(
            documents(spark, [*texts[30:], None, "", "1 ❤\ufe0f"]), profiles
        ),
        "lang_pred",
    )
    assert profiles.names == tuple(LANGUAGE_SYLLABLES)
    assert predicted == dict(enumerate([*languages[30:], "und", "und", "und"]))


def test_all_classifiers_score_edge_case_rows(spark):
    input_df = make_edge_case_documents(spark).withColumn(
        "lang", when(col("doc_id") % 2 == 1, "aa")
    )
    labels_df = labels(spark, "mark", [0, 0, None, 0, 1, 1, 0, 1, 1, 1])
    labels_df = labels_df.union(labels_df).union(
        spark.createDataFrame([(None, 1)], labels_df.schema)
    )
    results = {
        ("score",): score_quality(input_df, fit_quality(input_df, labels_df, "mark")),
        SEVERITY_COLUMNS: score_severity(
            input_df, fit_severity(input_df, labels_df, "mark", grades_per_flag=3)
        ),
        ("score", "lang_pred"): identify_language(input_df, fit_languages(input_df)),
    }
    for added_columns, result_df in results.items():
        assert_adds_columns(result_df, input_df, *added_columns)
        text_scores = set(
            result_df.select(coalesce("text", lit("")), added_columns[0]).collect()
        )
        assert len(text_scores) == len(dict(text_scores)) and all(
            0 <= score <= 3 for _, score in text_scores
        )


def test_models_trained_on_empty_data_return_defaults(spark):
    empty_df = documents(spark, [])
    empty_labels_df = labels(spark, "mark", [])
    input_df = documents(spark, ["some text"])
    quality_model = fit_quality(empty_df, empty_labels_df, "mark")
    severity_model = fit_severity(empty_df, empty_labels_df, "mark")
    profiles = fit_languages(empty_df.withColumn("lang", lit("aa")))
    assert score_quality(input_df, quality_model).first().score == 0.5
    assert score_severity(input_df, severity_model).select(
        *SEVERITY_COLUMNS
    ).first() == (0, 0, 0, False)
    assert identify_language(input_df, profiles).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    assert (
        score_severity(
            score_quality(identify_language(empty_df, profiles), quality_model),
            severity_model,
        ).collect()
        == []
    )
