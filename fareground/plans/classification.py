"""Training, evaluation and inference jobs for the classifier that predicts a complaint's product from its text.

Most jobs fit the vocabulary and IDF values on all complaints before the train/test split, so test data
leaks into the features, although the network is not trained on it. ``classifier_cross_validation`` and
``classifier_later_years`` report accuracy without this leakage.
"""

import itertools
import logging
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    substring,
    try_divide,
    when,
)

from fareground.frames import collect_bounded, create_local_df, run_concurrently
from fareground.operators.classifier import (
    MAX_LABELS,
    TextClassifier,
    accuracy_by,
    count_labels,
    metrics_per_label,
)
from fareground.operators.documents import (
    parse_complaint_fields,
    english_stop_words,
    is_labelled,
    filter_labelled,
    to_documents,
)
from fareground.operators.sampling import (
    SEED,
    TRAIN_FRACTION,
    exclude_training_examples,
    with_fold,
    with_split,
)
from fareground.operators.vocabulary import (
    VOCABULARY_SIZE,
    Vocabulary,
    compute_term_statistics,
)
from fareground.plans.corpus import (
    build_delivery_examples,
    load_corpus_and_fit_vocabulary,
    load_documents,
    materialize_examples,
    materialize_examples_per_vocabulary,
)
from fareground.plans.reporting import publish_report
from fareground.scratch import materialize, new_scratch_path
from fareground.sources.lines import read_lines
from fareground.sources.tables import read_stop_words, stage, table_path

_log = logging.getLogger(__name__)

LEAKAGE_NOTE = (
    "Vocabulary, idf values and label numbers were fitted on the test rows too."
)


def train_classifier(
    documents: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> TextClassifier:
    """Fit the vocabulary, IDF values and a softmax regression using only ``documents``."""
    vocabulary = Vocabulary.fit(documents, vocabulary_size)
    return TextClassifier.fit(materialize_examples(documents, vocabulary), vocabulary)


def classify_text(
    spark: SparkSession,
    complaints_path: str,
    stop_words: Collection[str] | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    quoted: bool = False,
) -> DataFrame:
    """Train and evaluate on raw complaint text, returning one row of per-step counts and test ``accuracy``.

    The test set is the distinct labelled vectors absent from the training set. ``majority_share`` is its
    majority-class baseline accuracy. Features are fitted before the split; this leakage is logged and
    recorded in the ``accuracy`` column's comment.

    Lines are split on every comma unless the files are read as ``quoted`` CSV, which preserves full narratives.
    ``stop_words`` defaults to a general English list.
    """
    stop_words = english_stop_words() if stop_words is None else stop_words
    examples, vocabulary = build_delivery_examples(
        spark, complaints_path, stop_words, vocabulary_size, quoted
    )
    split = with_split(examples, train_share, seed)
    label_counts = split.groupBy("label").agg(
        count("*").alias("n_all"), count_if("is_train").alias("n_train")
    )
    labels = sorted(
        collect_bounded(label_counts, MAX_LABELS, "labels"),
        key=lambda row: (-row.n_all, row.label),
    )
    train_counts = {row.label: row.n_train for row in labels}
    classifier = TextClassifier.fit(
        split.filter("is_train"), vocabulary, seed=seed, label_counts=train_counts
    )

    test_predictions = classifier.predict(
        exclude_training_examples(split, ["label", "features"])
    )
    per_label = test_predictions.groupBy("label").agg(
        count("*").alias("n_rows"),
        count_if(col("predicted_label") == col("label")).alias("n_right"),
    )
    n_test = F.sum("n_rows")
    _log.warning(LEAKAGE_NOTE)
    return per_label.agg(
        lit(vocabulary.n_documents).cast("long").alias("n_documents"),
        lit(len(vocabulary)).alias("n_terms"),
        lit(sum(row.n_all for row in labels)).cast("long").alias("n_vectors"),
        lit(len(labels)).alias("n_labels"),
        lit(sum(train_counts.values())).cast("long").alias("n_train"),
        coalesce(n_test, lit(0)).alias("n_test"),
        (F.sum("n_right") / n_test).alias(
            "accuracy", metadata={"comment": LEAKAGE_NOTE}
        ),
        (F.max("n_rows") / n_test).alias("majority_share"),
    )


def text_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on TF-IDF features from the raw complaint lines and report its test accuracy."""
    return classify_text(
        spark, table_path(data_dir, "complaint_lines"), read_stop_words(spark, data_dir)
    )


def whole_text_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``text_classification`` on full quoted narratives to measure the effect of truncating them at a comma."""
    complaints_path = table_path(data_dir, "complaint_lines")
    return classify_text(
        spark, complaints_path, read_stop_words(spark, data_dir), quoted=True
    )


def classifier_fit(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Train on all examples, save the classifier to ``model_path`` and return the reloaded model's weights."""
    model_path = model_path or new_scratch_path(spark, "classifier")
    train_classifier(load_documents(spark, data_dir), vocabulary_size).save(
        spark, model_path
    )
    return TextClassifier.load(spark, model_path).weights(spark)


def predict_lines(lines: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Predict the product for each valid complaint line in a batch or streaming DataFrame.

    Each prediction includes ``line_id`` if present, otherwise all input columns. ``filed_label`` is passed
    through for comparison and is not a model input.
    """
    id_columns = ["line_id"] if "line_id" in lines.columns else lines.columns
    scored = classifier.classify(
        to_documents(parse_complaint_fields(lines), stop_words=())
    )
    return scored.select(
        *id_columns, col("label").alias("filed_label"), "n_known", "predicted_label"
    )


def classify_delivery(
    spark: SparkSession, complaints_path: str, model_path: str
) -> DataFrame:
    """Predict the product for raw complaint lines using the classifier saved at ``model_path``."""
    return predict_lines(
        read_lines(spark, complaints_path), TextClassifier.load(spark, model_path)
    )


def classifier_predict(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train on a random fraction of the examples and predict the product for both training and test examples."""
    documents, vocabulary = load_corpus_and_fit_vocabulary(spark, data_dir)
    split = with_split(materialize_examples(documents, vocabulary), train_share, seed)
    classifier = TextClassifier.fit(split.filter("is_train"), vocabulary, seed=seed)
    return classifier.predict(split).select(
        "doc_id", "label", "is_train", "predicted_label", "probability"
    )


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test accuracy; a large gap indicates overfitting."""
    return accuracy_by(classifier_predict(spark, data_dir), "is_train")


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix on the test set, with one row for every pair of labels."""
    predictions = classifier_predict(spark, data_dir)
    label_counts = count_labels(predictions)
    all_labels = explode(lit(list(label_counts)).cast("array<string>"))
    zero_counts = create_local_df(
        spark, label_counts.items(), "label string, n_examples bigint"
    ).withColumn("n_test", lit(0))
    test_predictions = predictions.filter(~col("is_train")).select(
        "label", "predicted_label", lit(1).alias("n_test")
    )
    matrix = (
        zero_counts.withColumn("predicted_label", all_labels)
        .unionByName(test_predictions, allowMissingColumns=True)
        .groupBy("label", "predicted_label")
        .agg(F.max("n_examples").alias("n_examples"), F.sum("n_test").alias("n_test"))
    )
    matrix = materialize(matrix, "confusion").dropna(subset="predicted_label")
    n_correct = F.sum(when(col("label") == col("predicted_label"), col("n_test")))
    return matrix.withColumns(
        {
            "label_share": try_divide(
                "n_test", F.sum("n_test").over(Window.partitionBy("label"))
            ),
            "accuracy": matrix.agg(try_divide(n_correct, F.sum("n_test"))).scalar(),
        }
    )


def classifier_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test precision, recall and F1 per product, since overall accuracy hides errors on rare classes."""
    return metrics_per_label(
        classifier_predict(spark, data_dir).filter(~col("is_train"))
    )


def classifier_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folds: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Return out-of-fold predictions for labelled complaints, refitting the vocabulary, IDF and model per fold.

    Identical narratives share a fold, so duplicates cannot leak between training and test sets. Writes the
    ``predictions`` and the per-fold ``accuracy``, with the mean across folds, under ``output``.
    """
    output = output or new_scratch_path(spark, "cross-validation")
    documents_with_fold = with_fold(
        filter_labelled(load_documents(spark, data_dir)), "narrative", folds, seed
    )
    documents = materialize(
        documents_with_fold.select("doc_id", "label", "fold", "tokens"), "folds"
    )
    # Counts are additive, so one pass over the tokens yields the vocabularies for all folds.
    statistics = materialize(
        compute_term_statistics(documents, by=["fold"]), "fold-terms"
    )

    def predict_fold(fold: int) -> DataFrame:
        is_test = col("fold") == fold
        sums = [F.sum(name).alias(name) for name in ("term_count", "doc_freq")]
        vocabulary = Vocabulary.from_statistics(
            statistics.filter(~is_test).groupBy("term").agg(*sums)
        )
        classifier = TextClassifier.fit(
            materialize_examples(documents.filter(~is_test), vocabulary), vocabulary
        )
        return classifier.classify(documents.filter(is_test)).select(
            "doc_id", "label", "fold", "predicted_label"
        )

    fold_predictions = run_concurrently(spark, predict_fold, range(folds))
    predictions = stage(
        reduce(DataFrame.unionByName, fold_predictions), f"{output}/predictions"
    )
    report = accuracy_by(predictions, "fold").withColumn(
        "mean_accuracy", avg("accuracy").over(Window.partitionBy())
    )
    publish_report(report, f"{output}/accuracy", "Cross-validation")
    return predictions


def classifier_grid_search(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    vocabulary_sizes: Sequence[int] = (32, 128, 512),
    hidden_units: Sequence[int] = (0, 64),
) -> DataFrame:
    """Run a grid search over vocabulary and hidden layer sizes on one holdout split and save the best classifier.

    Accuracy ties are broken by smallest vocabulary, then fewest hidden units.
    """
    documents, full_vocabulary = load_corpus_and_fit_vocabulary(
        spark, data_dir, max(vocabulary_sizes)
    )
    sizes = sorted(set(vocabulary_sizes))
    example_tables = materialize_examples_per_vocabulary(
        documents, [full_vocabulary.head(size) for size in sizes]
    )
    splits = dict(zip(sizes, map(with_split, example_tables)))

    def evaluate(params: tuple[int, int]) -> tuple[TextClassifier, int, float | None]:
        size, units = params
        split = splits[size]
        classifier = TextClassifier.fit(
            split.filter("is_train"), full_vocabulary.head(size), units
        )
        holdout_metrics = accuracy_by(
            classifier.predict(split.filter(~col("is_train")))
        ).first()
        return classifier, split.count(), holdout_metrics.accuracy

    param_grid = list(itertools.product(sizes, sorted(set(hidden_units))))
    classifiers, counts, accuracies = zip(
        *run_concurrently(spark, evaluate, param_grid)
    )
    best_index = max(range(len(param_grid)), key=lambda i: accuracies[i] or 0.0)
    classifiers[best_index].save(
        spark, model_path or new_scratch_path(spark, "classifier")
    )
    rows = [
        (*params, counts[i], accuracies[i], i == best_index)
        for i, params in enumerate(param_grid)
    ]
    schema = "vocabulary_size int, hidden_units int, n_examples bigint, accuracy double, is_best boolean"
    return create_local_df(spark, rows, schema)


def classifier_later_years(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    later_years: Sequence[int] = (2018, 2019),
) -> DataFrame:
    """Measure model drift by testing on ``later_years`` after fitting the whole pipeline on all other years.

    Writes the ``predictions`` and the per-year ``accuracy`` under ``output``.
    """
    output = output or new_scratch_path(spark, "later-years")
    year = substring("date_received", 1, 4)
    is_test = year.isin([str(test_year) for test_year in later_years])
    documents = load_documents(spark, data_dir)
    classifier = train_classifier(documents.filter(~is_test))
    scored = classifier.predict(
        classifier.vocabulary.examples(documents.filter(is_test))
    )
    scored = scored.select(
        "doc_id", year.cast("int").alias("year_received"), "label", "predicted_label"
    )
    predictions = stage(scored, f"{output}/predictions")
    publish_report(
        accuracy_by(predictions, "year_received"), f"{output}/accuracy", "Later years"
    )
    return predictions


def label_unlabelled_complaints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a product for each unlabelled complaint and write the predictions to ``output``.

    Complaints with no vocabulary term get no prediction.
    """
    documents = load_documents(spark, data_dir)
    scored = train_classifier(documents).classify(documents.filter(~is_labelled()))
    predictions = scored.select("doc_id", "n_known", "predicted_label", "probability")
    return stage(predictions, output or new_scratch_path(spark, "suggestions"))
