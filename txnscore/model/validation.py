"""Model evaluation on held-out data: cross-validation, backtesting and sampling comparisons."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
)

from txnscore.frames import create_small_df, union_all
from txnscore.functions.draws import DEFAULT_SEED, random_group
from txnscore.functions.metrics import OUTCOMES, confusion_counts, metric
from txnscore.model.mllib import ForestSettings
from txnscore.model.scoring import score, score_with_each
from txnscore.model.training import fit_concurrently, fit_model
from txnscore.operators.evaluation import confusion_by_model
from txnscore.operators.sampling import balance_classes, count_classes


def cross_validate(
    df: DataFrame,
    tree_counts: Sequence[int],
    depths: Sequence[int],
    fold_count: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid search tree count and depth by cross-validated weighted F1; ``chosen`` marks the best.

    Every combination is fitted on every fold. Ties are broken by fewer trees, then lower depth.
    """
    fold_col = random_group("fold", fold_count, seed)

    def evaluate_fold(trial: tuple[int, int, int]) -> tuple:
        tree_count, depth, fold = trial
        settings = ForestSettings(tree_count, depth, seed=seed)
        model = fit_model(df.filter(fold_col != fold), settings=settings)
        counts = (
            score(df.filter(fold_col == fold), model).agg(*confusion_counts()).first()
        )
        return tree_count, depth, *counts

    spark = df.sparkSession
    trials = product(tree_counts, depths, range(fold_count))
    schema = ", ".join(
        ["tree_count int", "max_depth int", *(f"{n} bigint" for n in OUTCOMES)]
    )
    confusion_df = create_small_df(
        spark, fit_concurrently(spark, evaluate_fold, trials), schema
    )
    f1 = metric("weighted_f1")
    # Sum in sorted order so the floating-point mean does not depend on fold arrival order.
    f1_sum = aggregate(array_sort(collect_list(f1)), lit(0.0), lambda acc, x: acc + x)
    mean_f1 = f1_sum / count(f1)
    rank_window = Window.orderBy(desc("mean_f1"), "tree_count", "max_depth")
    return (
        confusion_df.groupBy("tree_count", "max_depth")
        .agg(
            least(greatest(mean_f1, F.min(f1)), F.max(f1)).alias("mean_f1"),
            F.min(f1).alias("min_f1"),
            F.max(f1).alias("max_f1"),
        )
        .withColumn("chosen", row_number().over(rank_window) == 1)
    )


def backtest(df: DataFrame, cutoff_steps: Sequence[int]) -> DataFrame:
    """Score each period between ascending cutoffs with a model trained only on earlier rows.

    The last period is open-ended. Periods whose training data is missing a class are skipped.
    """
    spark, step = df.sparkSession, col("step")
    empty_df = create_small_df(
        spark,
        [],
        "row_id bigint, cutoff_step int, is_fraud int, fraud_prediction double,"
        " fraud_probability double",
    )

    def score_period(period: tuple[int, int | None]) -> DataFrame:
        cutoff, end = period
        train_df = df.filter(step < cutoff)
        test_df = df.filter(step >= cutoff)
        class_counts = count_classes(train_df)
        if not class_counts.has_both:
            return empty_df
        model = fit_model(
            balance_classes(train_df, classes=class_counts, keep_both=True)
        )
        scored_df = score(test_df if end is None else test_df.filter(step < end), model)
        return scored_df.withColumn("cutoff_step", lit(cutoff)).select(empty_df.columns)

    periods = zip(cutoff_steps, [*cutoff_steps[1:], None])
    return union_all([empty_df, *fit_concurrently(spark, score_period, periods)])


def compare_sampling_ratios(
    train_df: DataFrame, test_df: DataFrame, ratios: Sequence[int]
) -> DataFrame:
    """Fit a model per legit-to-fraud sampling ratio and return its test set confusion counts."""
    spark = train_df.sparkSession
    class_counts = count_classes(train_df)

    def fit_with_ratio(ratio: int) -> tuple:
        sampled_df = balance_classes(train_df, ratio, classes=class_counts)
        model = fit_model(sampled_df, f"{ratio} per fraud")
        counts = count_classes(sampled_df)
        return model, (model.name, ratio, counts.legit, counts.fraud)

    models, sample_sizes = zip(*fit_concurrently(spark, fit_with_ratio, ratios))
    confusion_df = confusion_by_model(
        score_with_each(test_df, models), [m.name for m in models]
    )
    schema = "model_name string, legit_per_fraud int, train_legit_rows bigint, train_fraud_rows bigint"
    return (
        create_small_df(spark, sample_sizes, schema)
        .join(confusion_df, "model_name")
        .selectExpr(
            "legit_per_fraud",
            "train_fraud_rows",
            "train_legit_rows",
            "tp + fn AS test_fraud_rows",
            "fp + tn AS test_legit_rows",
            *OUTCOMES,
        )
    )
