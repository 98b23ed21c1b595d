"""Leave-one-site-out validation of how well a model generalises across hospitals."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import hospital
from wardcast.hospital import OUTCOME, PATIENT_ID
from wardcast.models.fitting import Scorer
from wardcast.models.learners import Logistic
from wardcast.models.preparation import Preprocessor
from wardcast.operators import missing, roc
from wardcast.operators.balance import ClassCounts
from wardcast.operators.joins import lookup_join
from wardcast.plans.exploration import exploration_tables
from wardcast.plans.ingest import exported_lines, site_cohorts, validate_sources
from wardcast.scratch import materialize, releases_scratch
from wardcast.session import run_concurrently, create_small_df
from wardcast.sources.versions import Version, publish

log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = (
    "source_id bigint, n_features int, n_train bigint, n_test bigint, n_test_positive bigint, "
    "mean_score double, auc double, accuracy double, f1 double"
)


@releases_scratch
def site_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Logistic = Logistic(),
) -> DataFrame:
    """Evaluate the linear model on each site after training only on the other sites.

    Each model uses the features the holdout site exports. That site's patients are excluded from
    training, including their encounters at other sites. Writes the ``features`` used, the
    ``comparison``, and ``site_n_scores`` and exploration tables for each site n.
    """
    lines = materialize(exported_lines(spark, data_dir))
    cohorts = materialize(site_cohorts(lines).withColumnRenamed(OUTCOME, "label"))
    accepted_df = (
        validate_sources(spark, data_dir)
        .filter("accepted")
        .select("source_id", "features")
    )
    with publish(spark, output, "sites") as report:
        actions = {}
        for site, features_csv in report.write(
            "features", accepted_df
        ).toLocalIterator():
            features = features_csv.replace(hospital.A1C_HEADER, hospital.A1C).split(
                ","
            )
            actions[site] = partial(
                _evaluate_holdout_site, report, cohorts, site, features, learner
            )
        rows = run_concurrently(spark, actions).values()
        return report.write(
            "comparison", create_small_df(spark, rows, _COMPARISON_SCHEMA)
        )


def _evaluate_holdout_site(
    report: Version,
    cohorts: DataFrame,
    site: int,
    features: Sequence[str],
    learner: Logistic,
) -> tuple:
    log.info("Site %d is tested with %d features: %s", site, len(features), features)
    site_df = cohorts.filter(cohorts.source_id == site)
    other_sites_df = cohorts.filter(cohorts.source_id != site)
    for name, table in exploration_tables(site_df, with_outliers=True).items():
        report.write(f"site_{site}_{name}", table)

    is_complete = missing.is_complete(
        [c for c in features if c in hospital.NUMERIC_FEATURES]
    )
    site_patients = site_df.select(PATIENT_ID, F.lit(True).alias("is_known")).distinct()
    joined_df = lookup_join(
        other_sites_df.filter(is_complete),
        site_patients,
        PATIENT_ID,
        spread_by="line_id",
    )
    train_df = materialize(joined_df.filter(F.col("is_known").isNull()))
    test_df = site_df.filter(is_complete)
    train_counts = ClassCounts.of(train_df)
    test_counts = ClassCounts.of(test_df)
    site_summary = (
        site,
        len(features),
        train_counts.total,
        test_counts.total,
        test_counts.positive,
    )
    if not (test_counts.total and train_counts.negative and train_counts.positive):
        log.warning(
            "Site %d cannot be tested: training has %s, the site %s",
            site,
            train_counts,
            test_counts,
        )
        return (*site_summary, None, None, None, None)

    categorical_cols = [
        name for name in features if name in hospital.CATEGORICAL_FEATURES
    ]
    scorer = Scorer.fit(
        learner,
        Preprocessor.fit(train_df, features, categorical_cols),
        train_df,
        "line_id",
    )
    scored_df = scorer.score(test_df).select("line_id", "label", "score", "prediction")
    scores = report.write(f"site_{site}_scores", scored_df)
    metrics = roc.evaluate(scores).select("auc", "accuracy", "f1").first()
    return (*site_summary, scores.agg(F.avg("score")).first()[0], *metrics)
