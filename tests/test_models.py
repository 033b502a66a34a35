"""Test the model jobs for held-out accuracy and data leakage. Complaints generated here are synthetic."""

import math
import random
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from fareground.frames import create_local_df
from fareground.operators.classifier import TextClassifier, metrics_per_label
from fareground.plans import (
    classification,
    common_sql,
    demand,
    demand_sql,
    durations,
    features_sql,
    loading_sql,
    topics,
)
from fareground.plans.corpus import load_corpus_and_fit_vocabulary, materialize_examples
from fareground.streaming import complaints
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query,
    trip,
    write_tables,
    write_text,
)

KEYWORDS_BY_LABEL = {
    "loan": ["mortgage", "escrow", "lender"],
    "card": ["purchase", "rewards", "limit"],
    "debt": ["collector", "calls", "owed"],
}


def make_labeled_complaints(n=120):
    """Generate complaints whose keywords determine their label, followed by edge-case rows."""
    rng = random.Random(8)
    labels = rng.choices(list(KEYWORDS_BY_LABEL), k=n)
    rows = [
        (
            rng.choice(["2015", "2018"]),
            label,
            " ".join(rng.choices(KEYWORDS_BY_LABEL[label], k=9)),
        )
        for label in labels
    ]
    rows += [
        ("2015", None, "escrow lender"),
        ("2015", "", "12 34"),
        ("2015", "loan", "?"),
        (None, "card", "limit"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def accuracy_over_majority_baseline(rows):
    """Return the accuracy minus the share of the majority class."""
    n_correct = sum(row.label == row.predicted_label for row in rows)
    return (n_correct - Counter(row.label for row in rows).most_common(1)[0][1]) / len(
        rows
    )


def test_text_classification_matches_sql_counts_and_beats_baseline(spark, sample_dir):
    result_df = classification.text_classification(spark, sample_dir)
    corpus_sql = common_sql.with_corpus(common_sql.COMPLAINT_LINES)
    unseen_sql = features_sql.UNSEEN_EXAMPLES.replace(
        common_sql.WITH_CORPUS, corpus_sql
    )
    counts_sql = f"""{corpus_sql}
        SELECT (SELECT count(*) FROM documents), (SELECT count(*) FROM vocabulary), count(*),
               count(DISTINCT label), count(*) FILTER (is_train), (SELECT count(*) FROM ({unseen_sql}))
        FROM examples"""
    (row,) = result_df.collect()
    assert [row[:6]] == query(sample_dir, counts_sql)[0]
    assert row.accuracy > row.majority_share
    assert "test rows" in result_df.schema["accuracy"].metadata["comment"]


def test_large_training_set_beats_baseline_by_wide_margin(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    row = classification.text_classification(spark, data_dir).first()
    assert row.n_train >= 5_000 and row.accuracy >= row.majority_share + 0.2
    assert (
        classification.whole_text_classification(spark, data_dir).first().accuracy
        > row.accuracy + 0.1
    )


@pytest.mark.parametrize(
    ("n_complaints", "n_terms", "hidden_units"), [(10, 9, 0), (600, 2, 0), (10, 9, 4)]
)
def test_stopping_criteria_are_independent_of_data_size(
    spark, tmp_path, n_complaints, n_terms, hidden_units
):
    data_dir = write_tables(tmp_path, complaints=make_labeled_complaints(n_complaints))
    documents_df, vocabulary = load_corpus_and_fit_vocabulary(spark, data_dir, n_terms)
    model = TextClassifier.fit(
        materialize_examples(documents_df, vocabulary), vocabulary, hidden_units
    ).model
    assert (model.getMaxIter(), model.getTol()) == (100, 1e-6)


def test_full_narratives_give_higher_accuracy_than_truncated(spark, sample_dir):
    full_text_result = classification.whole_text_classification(
        spark, sample_dir
    ).first()
    valid_count_sql = f"SELECT count(*) FROM ({loading_sql.QUOTED_COMPLAINT_RECORDS}) WHERE {common_sql.IS_VALID}"
    assert [(full_text_result.n_documents,)] == query(sample_dir, valid_count_sql)[0]
    assert (
        full_text_result.accuracy
        > classification.text_classification(spark, sample_dir).first().accuracy
    )


def test_metrics_per_label_on_known_predictions(spark):
    pairs = [("a", "a"), ("a", "a"), ("a", "b"), ("a", None), ("c", "a")]
    metrics_df = metrics_per_label(
        create_local_df(spark, pairs, "label string, predicted_label string")
    )
    expected = [
        ("a", 4, 3, 2, 2 / 3, 0.5, 4 / 7),
        ("b", 0, 1, 0, 0.0, None, 0.0),
        ("c", 1, 0, 0, None, 0.0, 0.0),
    ]
    assert_same_rows(metrics_df.collect(), expected)


def test_saved_classifier_scores_new_input_file(spark, tmp_path):
    model_path = str(tmp_path / "model")
    classification.classifier_fit(
        spark, write_tables(tmp_path, complaints=make_labeled_complaints()), model_path
    )
    input_path = write_text(
        tmp_path / "new.csv", ["2016,Loan,the collector calls", "no record"]
    )
    (prediction,) = classification.classify_delivery(
        spark, input_path, model_path
    ).collect()
    assert prediction[1:] == ("2016,Loan,the collector calls", "loan", 2, "debt")


def test_fitted_weights_separate_labels(spark, sample_dir):
    weights = {
        row[:2]: row.weight
        for row in classification.classifier_fit(spark, sample_dir).collect()
    }
    true_labels = {
        doc_id: label
        for doc_id, label, _ in query(sample_dir, features_sql.TRAINING_SPLIT)[0]
    }
    label_counts = Counter(true_labels.values())
    assert set(weights) == {
        (label, term_index) for label in label_counts for term_index in range(-1, 128)
    }
    assert all(map(math.isfinite, weights.values()))

    scores = defaultdict(lambda: {label: weights[label, -1] for label in label_counts})
    for doc_id, term_index, tfidf in query(sample_dir, features_sql.TFIDF_WEIGHTS)[0]:
        for label in label_counts:
            scores[doc_id][label] += tfidf * weights[label, term_index]
    n_correct = sum(
        max(score, key=score.get) == true_labels[doc_id]
        for doc_id, score in scores.items()
    )
    assert (n_correct - max(label_counts.values())) / len(true_labels) >= 0.35

    unlabelled_sql = f"""{common_sql.WITH_CORPUS}
        SELECT doc_id, term_index, coalesce(idf, 0) / count(*) OVER (PARTITION BY doc_id)
        FROM tokens JOIN vocabulary USING (term) WHERE coalesce(label, '') = ''"""
    for doc_id, term_index, tfidf in query(sample_dir, unlabelled_sql)[0]:
        for label in label_counts:
            scores[doc_id][label] += tfidf * weights[label, term_index]
    predictions = (
        classification.label_unlabelled_complaints(spark, sample_dir)
        .filter("n_known > 0")
        .collect()
    )
    matches = [
        row.predicted_label == max(label_counts, key=scores[row.doc_id].get)
        for row in predictions
    ]
    assert statistics.fmean(matches) >= 0.7


def test_confusion_matrix_and_metrics_match_held_out_predictions(spark, sample_dir):
    predictions = classification.classifier_predict(spark, sample_dir).collect()
    assert_same_rows(
        [row[:3] for row in predictions],
        query(sample_dir, features_sql.TRAINING_SPLIT)[0],
    )
    assert all(0 < row.probability <= 1 for row in predictions)
    held_out = [row for row in predictions if not row.is_train]
    assert accuracy_over_majority_baseline(held_out) >= 0.2

    label_counts = Counter(row.label for row in predictions)
    support = Counter(row.label for row in held_out)
    confusion = Counter((row.label, row.predicted_label) for row in held_out)
    accuracy = sum(confusion[label, label] for label in label_counts) / len(held_out)
    expected = [
        (
            label,
            pred,
            size,
            confusion[label, pred],
            confusion[label, pred] / support[label] if support[label] else None,
        )
        for label, size in label_counts.items()
        for pred in label_counts
    ]
    matrix = classification.classifier_confusion(spark, sample_dir).collect()
    assert_same_rows(matrix, [(*row, accuracy) for row in expected])
    summary = min(classification.classifier_accuracy(spark, sample_dir).collect())
    assert summary == (False, len(held_out), pytest.approx(accuracy))
    pred_counts = Counter(row.predicted_label for row in held_out)
    counts = [
        (label, support[label], pred_counts[label], confusion[label, label])
        for label in support | pred_counts
    ]
    assert_same_rows(
        [
            row[:4]
            for row in classification.classifier_label_scores(
                spark, sample_dir
            ).collect()
        ],
        counts,
    )


def test_label_absent_from_training_set_is_never_predicted(spark, tmp_path):
    rows = make_labeled_complaints()
    split, _ = query(
        write_tables(tmp_path / "first", complaints=rows), features_sql.TRAINING_SPLIT
    )
    held_out_ids = {doc_id for doc_id, _, is_train in split if not is_train}
    relabelled = [
        (row[0], "2015", "secret", "telltale") if row[0] in held_out_ids else row
        for row in rows
    ]
    predictions_df = classification.classifier_predict(
        spark, write_tables(tmp_path / "second", complaints=relabelled)
    )
    assert {row.predicted_label for row in predictions_df.collect()} == set(
        KEYWORDS_BY_LABEL
    )


def test_cross_validation_predicts_every_labelled_complaint(
    spark, sample_dir, tmp_path
):
    predictions = classification.classifier_cross_validation(
        spark, sample_dir, str(tmp_path)
    ).collect()
    fold = f"CAST(floor({common_sql.uniform_draw('narrative')} * 4) AS INT)"
    sql = f"{common_sql.WITH_CORPUS} SELECT doc_id, label, {fold} FROM documents WHERE label <> ''"
    assert_same_rows([row[:3] for row in predictions], query(sample_dir, sql)[0])
    assert accuracy_over_majority_baseline(predictions) >= 0.2

    fold_matches = [
        [row.label == row.predicted_label for row in predictions if row.fold == fold]
        for fold in range(4)
    ]
    mean = statistics.fmean(map(statistics.fmean, fold_matches))
    expected = [
        (fold, len(matches), statistics.fmean(matches), mean)
        for fold, matches in enumerate(fold_matches)
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "accuracy")).collect(), expected)


def test_validation_fold_does_not_leak_into_vocabulary(spark, tmp_path):
    duplicate_complaints = [(1000 + i, "2015", "form", "telltale") for i in range(60)]
    data_dir = write_tables(
        tmp_path, complaints=make_labeled_complaints() + duplicate_complaints
    )
    predictions = classification.classifier_cross_validation(spark, data_dir).collect()
    assert {row.predicted_label for row in predictions if row.label == "form"} == {None}
    assert sum(row.predicted_label == row.label for row in predictions) == 120


def test_grid_search_saves_best_classifier(spark, sample_dir, tmp_path):
    grid = sorted(
        classification.classifier_grid_search(
            spark, sample_dir, str(tmp_path)
        ).collect()
    )
    count_sql = f"""{common_sql.WITH_CORPUS}
        SELECT count(DISTINCT doc_id) FROM tokens JOIN ranked USING (term) WHERE label <> '' AND term_index < """
    doc_counts = {
        size: query(sample_dir, f"{count_sql} {size}")[0][0][0]
        for size in (32, 128, 512)
    }
    assert [row[:3] for row in grid] == [
        (size, units, n) for size, n in doc_counts.items() for units in (0, 64)
    ]

    (best,) = (row for row in grid if row.is_best)
    label_counts = [n for _, _, n in query(sample_dir, features_sql.LABEL_INDEX)[0]]
    assert best == max(grid, key=lambda row: row.accuracy)
    assert best.accuracy >= max(label_counts) / sum(label_counts) + 0.3
    loaded_classifier = TextClassifier.load(spark, str(tmp_path))
    assert len(loaded_classifier.vocabulary) == best.vocabulary_size
    assert loaded_classifier.model.hasParam("layers") == (best.hidden_units > 0)


def test_later_years_are_predicted_and_reported(spark, sample_dir, tmp_path):
    predictions = classification.classifier_later_years(
        spark, sample_dir, str(tmp_path)
    ).collect()
    assert accuracy_over_majority_baseline(predictions) >= 0.15
    report = spark.read.parquet(str(tmp_path / "accuracy")).collect()
    assert {row.year_received: row.n_scored for row in report} == Counter(
        row.year_received for row in predictions
    )
    assert {row.year_received for row in report} == {2018, 2019}


def test_later_years_do_not_leak_into_vocabulary_or_labels(spark, tmp_path):
    unseen = [
        (1000, "2019-01-01", "crypto", "wallet wallet"),
        (1001, "2019-01-01", "crypto", "wallet escrow lender"),
    ]
    data_dir = write_tables(tmp_path, complaints=make_labeled_complaints() + unseen)
    predictions = classification.classifier_later_years(spark, data_dir).collect()
    assert [row for row in predictions if row.label == "crypto"] == [
        (1001, 2019, "crypto", "loan")
    ]


def test_unlabelled_complaints_are_classified_only_with_in_vocabulary_terms(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, complaints=make_labeled_complaints())
    output = str(tmp_path / "suggestions")
    classification.label_unlabelled_complaints(spark, data_dir, output)
    in_vocab_row, out_of_vocab_row = sorted(spark.read.parquet(output).collect())
    assert (
        in_vocab_row[:3] == (120, 2, "loan") and 1 / 3 < in_vocab_row.probability <= 1
    )
    assert out_of_vocab_row == (121, 0, None, None)


def test_single_label_gives_finite_weights(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, complaints=[(1, "2015", "loan", "fee"), (2, "2015", "LOAN", "rate")]
    )
    weights = classification.classifier_fit(spark, data_dir).collect()
    assert sorted(row[:2] for row in weights) == [
        ("loan", -1),
        ("loan", 0),
        ("loan", 1),
    ]
    assert all(math.isfinite(row.weight) for row in weights)


def test_stream_classifies_each_valid_line_exactly_once(spark, sample_dir):
    predictions = complaints.stream_classify_complaints(spark, sample_dir).collect()
    sql = f"""{common_sql.WITH_CORPUS}
        SELECT line_id, {common_sql.lower("product")},
               (SELECT count(*) FROM unnest({common_sql.WORDS}) AS words(term) JOIN vocabulary USING (term))
        FROM {common_sql.COMPLAINT_LINES} WHERE {common_sql.IS_VALID}"""
    assert_same_rows([row[:3] for row in predictions], query(sample_dir, sql)[0])
    assert all(
        (row.predicted_label is None) == (row.n_known == 0) for row in predictions
    )
    matches = [
        row.predicted_label == row.filed_label
        for row in predictions
        if row.predicted_label and row.filed_label
    ]
    assert statistics.fmean(matches) >= 0.3


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    data_dir = write_tables(tmp_path, complaints=make_labeled_complaints())
    topic_rows = topics.complaint_topics(
        spark, data_dir, n_topics=3, n_words=3
    ).collect()
    assert {
        row.leading_label: set(row.leading_words.split()) for row in topic_rows
    } == {label: set(words) for label, words in KEYWORDS_BY_LABEL.items()}
    assert sum(row.n_complaints for row in topic_rows) == 121
    assert {row.leading_label_share for row in topic_rows} == {1.0}


def test_duration_model_beats_median_baseline_on_held_out_trips(
    spark, sample_dir, tmp_path
):
    predictions = durations.trip_duration_model(
        spark, sample_dir, str(tmp_path)
    ).collect()
    valid = f"{common_sql.TRIP_METRICS} WHERE distance_km > 0 AND distance_km <= 100 AND duration_s BETWEEN 1 AND 10800"
    held_out_sql = f"SELECT id, start_ts, distance_km, duration_s FROM {valid} AND start_ts >= '2015-03-01'"
    assert_same_rows(
        [row[:4] for row in predictions], query(sample_dir, held_out_sql)[0]
    )

    ((median_s,),), _ = query(
        sample_dir,
        f"SELECT median(duration_s) FROM {valid} AND start_ts < '2015-03-01'",
    )
    model_mae = statistics.fmean(
        abs(row.predicted_s - row.duration_s) for row in predictions
    )
    baseline_mae = statistics.fmean(
        abs(median_s - row.duration_s) for row in predictions
    )
    assert model_mae <= 0.6 * baseline_mae
    report = spark.read.parquet(str(tmp_path / "errors")).collect()
    assert_same_rows(report, [(len(predictions), model_mae, baseline_mae)])


def test_duration_model_has_no_target_leakage(spark, tmp_path):
    train = [
        trip(start="2015-02-02 08:00:00", seconds=60 * n, dropoff=(-74.0, 40 + n / 100))
        for n in range(1, 30)
    ]
    held_out = [
        trip(str(n), "2015-03-02 08:00:00", seconds, cost=float(n))
        for n, seconds in enumerate([1, 9000] * 40)
    ]
    predictions = durations.trip_duration_model(
        spark, write_tables(tmp_path, trips=train + held_out)
    ).collect()
    assert list({row.predicted_s for row in predictions}) == [
        pytest.approx(600, rel=0.2)
    ]


@pytest.mark.parametrize(("size", "max_ratio"), [("sf0.01", 1.15), ("sf0.1", 0.7)])
def test_demand_forecast_improves_with_more_training_data(
    spark, sample_dir, tmp_path, size, max_ratio
):
    data_dir = str(Path(sample_dir).with_name(size))
    forecast_df = demand.pickup_demand_forecast(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        forecast_df.drop("predicted_pickups"),
        data_dir,
        demand_sql.BUSY_CELL_MARCH_PICKUPS,
    )
    model_mse, baseline_mse = spark.read.parquet(str(tmp_path / "errors")).first()
    assert model_mse <= max_ratio * baseline_mse


def test_demand_forecast_captures_weekly_seasonality_without_leakage(spark, tmp_path):
    monday_trips = [
        trip(start=f"2015-02-{day:02} 08:10:00") for day in (2, 9, 16, 23)
    ] * 15
    data_dir = write_tables(
        tmp_path, trips=monday_trips + [trip(start="2015-03-03 05:00:00")] * 99
    )
    forecast = (
        demand.pickup_demand_forecast(spark, data_dir)
        .filter("predicted_pickups > 0")
        .collect()
    )
    assert {
        (row.hour_start.strftime("%u %H"), row.predicted_pickups) for row in forecast
    } == {("1 08", 15.0)}


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "n_rows_without_data"),
    [
        (classification.text_classification, 1),
        (classification.whole_text_classification, 1),
        (classification.classifier_fit, 0),
        (classification.classifier_label_scores, 0),
        (classification.classifier_confusion, 0),
        (classification.classifier_cross_validation, 0),
        (classification.classifier_grid_search, 6),
        (classification.classifier_later_years, 0),
        (classification.label_unlabelled_complaints, 0),
        (complaints.stream_classify_complaints, 0),
        (topics.complaint_topics, 0),
        (durations.trip_duration_model, 0),
    ],
)
def test_model_jobs_handle_edge_case_and_empty_input(
    spark, request, tables, job, n_rows_without_data
):
    rows = job(spark, request.getfixturevalue(tables)).collect()
    assert len(rows) == n_rows_without_data if tables == "empty_dir" else rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
