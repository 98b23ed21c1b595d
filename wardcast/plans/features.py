"""Feature engineering jobs: imputation, encoding, splitting, scaling and class weighting."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.hospital import (
    CATEGORICAL_FEATURES,
    SOURCE_ROW_NUMBER,
    FEATURES,
    NUMERIC_FEATURES,
    OUTCOME,
    PATIENT_ID,
    ENCOUNTER_ID,
)
from wardcast.models.preparation import Preprocessor
from wardcast.operators import balance, columns, encoding, missing, sampling, scaling
from wardcast.operators.balance import ClassCounts
from wardcast.operators.dedup import get_first_per_key
from wardcast.operators.encoding import CategoryEncoder
from wardcast.operators.oversampling import smote
from wardcast.operators.sampling import TEST, TRAIN, ClassSizes
from wardcast.operators.scaling import scaled_names
from wardcast.plans.cohort import build_cohort, clean_values, load_labelled_cohort
from wardcast.scratch import materialize, releases_scratch
from wardcast.session import create_small_df
from wardcast.sources.tables import read_table
from wardcast.sources.versions import publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded and standardised rows with a ``split`` column, plus the fitted preprocessor."""

    rows: DataFrame
    preparation: Preprocessor
    class_sizes: ClassSizes

    @property
    def features(self) -> list[str]:
        """The feature names, in order."""
        return self.preparation.features

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.filter(F.col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The test split."""
        return self.rows.filter(F.col("split") == TEST)


@dataclass(frozen=True)
class ModelCohort:
    """The cohort's ID, label and feature columns, materialized for reuse across passes.

    Uses whichever of the 16 features are present in the source.
    """

    rows: DataFrame

    @classmethod
    def of(cls, raw_df: DataFrame) -> ModelCohort:
        """Clean and materialize raw encounters so they are not read again.

        Falls back to source row numbers if there is no encounter ID column.
        """
        cohort = build_cohort(raw_df).withColumnRenamed(OUTCOME, "label")
        if ENCOUNTER_ID not in cohort.columns:
            cohort = cohort.withColumnRenamed(SOURCE_ROW_NUMBER, ENCOUNTER_ID)
        return cls(
            materialize(
                columns.select_existing_columns(
                    cohort, [ENCOUNTER_ID, "label", *FEATURES]
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> ModelCohort:
        """Build the cohort from the ``encounters`` table in ``data_dir``."""
        return cls.of(read_table(spark, data_dir, "encounters"))

    @property
    def features(self) -> list[str]:
        """The available feature names, in order."""
        return columns.get_existing_columns(self.rows, FEATURES)

    @property
    def categorical(self) -> list[str]:
        """The available categorical feature names."""
        return columns.get_existing_columns(self.rows, CATEGORICAL_FEATURES)

    @property
    def complete(self) -> DataFrame:
        """Rows with no missing numeric features. Numeric features are never imputed."""
        return self.rows.filter(
            missing.is_complete(
                columns.get_existing_columns(self.rows, NUMERIC_FEATURES)
            )
        )

    @property
    def incomplete(self) -> DataFrame:
        """Rows excluded from modelling, with the names of their missing numeric features."""
        numeric_cols = columns.get_existing_columns(self.rows, NUMERIC_FEATURES)
        return missing.incomplete_rows(self.rows, [ENCOUNTER_ID], numeric_cols)

    def encoder(self) -> CategoryEncoder:
        """Fit a category encoder (modes and codes) on the whole cohort."""
        return CategoryEncoder.fit(self.rows, self.categorical)

    def preparation(self) -> Preprocessor:
        """Fit the preprocessor for a final model, with no holdout set."""
        return Preprocessor.fit(
            self.complete, self.features, self.categorical, self.rows
        )

    def training_set(
        self, folds: int | None = None, train_only: bool = False
    ) -> TrainingSet:
        """Build a stratified 80/20 split of complete rows, standardised with training statistics.

        Modes and codes are fitted on the whole cohort, causing slight test set leakage, unless
        ``train_only`` is set. If ``folds`` is given, training rows are also assigned a ``fold``.
        The split itself does not depend on the arguments.
        """
        split_df, class_sizes = sampling.stratified_split_with_counts(
            self.complete, ENCOUNTER_ID, folds=folds
        )
        train_df = split_df.filter(F.col("split") == TRAIN)
        encoder_fit_df = train_df if train_only else self.rows
        preprocessor = Preprocessor.fit(
            train_df, self.features, self.categorical, encoder_fit_df
        )
        log.info(
            "Using %d of %d features: %s",
            len(self.features),
            len(FEATURES),
            self.features,
        )
        return TrainingSet(preprocessor.transform(split_df), preprocessor, class_sizes)


def load_new_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, deduplicate and clean the encounters to be scored."""
    raw_df = read_table(spark, data_dir, "new_encounters")
    return clean_values(get_first_per_key(raw_df, [ENCOUNTER_ID], [ENCOUNTER_ID]))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each patient's label and whichever of the 16 features exist, before encoding."""
    return columns.select_existing_columns(
        load_labelled_cohort(spark, data_dir), [ENCOUNTER_ID, "label", *FEATURES]
    )


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode used to impute each categorical feature, and its patient count."""
    return encoding.column_modes(
        load_labelled_cohort(spark, data_dir), CATEGORICAL_FEATURES
    )


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in each of the five categorical features with its mode."""
    cohort = materialize(
        load_labelled_cohort(spark, data_dir).select(
            ENCOUNTER_ID, *CATEGORICAL_FEATURES
        )
    )
    n_non_null = sum(
        F.col(name).isNotNull().cast("int") for name in CATEGORICAL_FEATURES
    )
    imputed_df = encoding.mode_impute(
        cohort.withColumn("n_given", n_non_null), CATEGORICAL_FEATURES
    )
    return imputed_df.withColumn("n_filled", n_non_null - F.col("n_given")).drop(
        "n_given"
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's codes and mode as a table for reuse at scoring time."""
    encoder = CategoryEncoder.fit(
        load_labelled_cohort(spark, data_dir), CATEGORICAL_FEATURES
    )
    return encoder.vocabulary(spark)


def coded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each patient's five categorical features as integers, imputing nulls with the mode."""
    cohort = materialize(
        load_labelled_cohort(spark, data_dir).select(
            ENCOUNTER_ID, *CATEGORICAL_FEATURES
        )
    )
    return (
        CategoryEncoder.fit(cohort, CATEGORICAL_FEATURES)
        .transform(cohort)
        .drop("n_unseen")
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and ordered, unscaled feature vector for each complete cohort row."""
    cohort = ModelCohort.load(spark, data_dir)
    encoded_df = cohort.encoder().transform(cohort.complete)
    return encoded_df.select(
        ENCOUNTER_ID,
        "label",
        scaling.assemble_features(cohort.features).alias("features"),
    )


def standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for each complete cohort row, as input to the final linear model."""
    cohort = ModelCohort.load(spark, data_dir)
    scaled_df = cohort.preparation().transform(cohort.complete)
    return scaled_df.select(ENCOUNTER_ID, "label", *scaled_names(cohort.features))


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patients excluded from modelling and their missing numeric features."""
    cohort = load_labelled_cohort(spark, data_dir)
    return missing.incomplete_rows(cohort, [ENCOUNTER_ID, PATIENT_ID], NUMERIC_FEATURES)


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's centre and scale as a table for reuse at scoring time."""
    cohort = ModelCohort.load(spark, data_dir)
    return scaling.scaler_statistics(
        cohort.encoder().transform(cohort.complete), cohort.features
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deterministic, stratified 80/20 split of the whole cohort with exact class counts."""
    return sampling.stratified_split(_materialize_labels(spark, data_dir), ENCOUNTER_ID)


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split as in ``stratified_split`` and assign the training rows to five stratified folds."""
    return sampling.stratified_split(
        _materialize_labels(spark, data_dir), ENCOUNTER_ID, folds=sampling.NUM_FOLDS
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and class balance of the training and test sets.

    Both follow from the class counts, so the split itself does not need to be computed.
    """
    complete_df = load_labelled_cohort(spark, data_dir).filter(
        missing.is_complete(NUMERIC_FEATURES)
    )
    counts = ClassCounts.of(complete_df)
    return _class_balance_by_split(spark, {0: counts.negative, 1: counts.positive})


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and positive-class weights to offset the readmission class imbalance."""
    cohort = _materialize_labels(spark, data_dir)
    counts = ClassCounts.of(cohort)
    return cohort.withColumns(
        {
            "balanced_weight": balance.balanced_class_weights(counts),
            "positive_weight": balance.positive_class_weights(counts),
        }
    )


def training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the cohort, split it 80/20 and standardise it with training set statistics.

    Writes the fitted ``vocabulary`` and ``scaling``, the excluded ``incomplete_rows``,
    and each split's size and positive rate as ``splits``.
    """
    cohort = ModelCohort.load(spark, data_dir)
    dataset = cohort.training_set()
    tables = {
        **dataset.preparation.tables(spark),
        "incomplete_rows": cohort.incomplete,
        "splits": _class_balance_by_split(spark, dataset.class_sizes),
    }
    with publish(spark, output, "training-set") as version:
        for row in version.write_all(tables)["splits"].collect():
            log.info(
                "Split %s: %s", row.split, ClassCounts(row.n_negative, row.n_positive)
            )
    features = dataset.features
    return dataset.rows.select(
        ENCOUNTER_ID, "label", "split", *features, *scaled_names(features)
    )


def train_only_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``training_set`` without leakage by fitting modes and codes on training rows only."""
    cohort = ModelCohort.load(spark, data_dir)
    df = cohort.training_set(train_only=True).rows
    return df.select(
        ENCOUNTER_ID,
        "label",
        "split",
        *cohort.categorical,
        *scaled_names(cohort.features),
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the standardised training set with SMOTE instead of class weights."""
    dataset = ModelCohort.load(spark, data_dir).training_set()
    features_col = scaling.assemble_features(scaled_names(dataset.features)).alias(
        "features"
    )
    return smote(
        dataset.train.select(ENCOUNTER_ID, "label", features_col), ENCOUNTER_ID
    )


@releases_scratch
def prepare_new_encounters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a preprocessor on historical data, save it and use it to standardise new encounters."""
    with publish(spark, output, "preparation") as version:
        version.write_all(ModelCohort.load(spark, data_dir).preparation().tables(spark))
    preprocessor = Preprocessor.load(version)
    scaled_cols = scaled_names(preprocessor.features)
    return preprocessor.transform(load_new_stays(spark, data_dir)).select(
        ENCOUNTER_ID,
        *scaled_cols,
        "n_unseen",
        missing.is_complete(scaled_cols).alias("is_complete"),
    )


def _class_balance_by_split(spark: SparkSession, class_sizes: ClassSizes) -> DataFrame:
    sizes = {0: 0, 1: 0, **class_sizes}
    n_train = sampling.train_class_sizes(sizes)
    counts = [
        (TRAIN, n_train[0], n_train[1]),
        (TEST, sizes[0] - n_train[0], sizes[1] - n_train[1]),
    ]
    counts_df = create_small_df(
        spark, counts, "split string, n_negative bigint, n_positive bigint"
    )
    return balance.balance_from_counts(counts_df, ["split"])


def _materialize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_labelled_cohort(spark, data_dir).select(ENCOUNTER_ID, "label")
    )
