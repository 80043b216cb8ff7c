"""Class counts, undersampling and random splits, all deterministic given ``row_id`` and a seed."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from txnscore.errors import TrainingError
from txnscore.functions.draws import DEFAULT_SEED, uniform_draw
from txnscore.functions.features import is_fraud, is_labelled, is_legit

TRAIN_SHARE = 0.8
FRAUD_SAMPLE_SIZE = 100


class ClassCounts(NamedTuple):
    """Counts of legit, fraud and unlabelled rows."""

    legit: int
    fraud: int
    unlabelled: int

    @property
    def labelled(self) -> int:
        """The total row count of both classes."""
        return self.legit + self.fraud

    @property
    def has_both(self) -> bool:
        """Whether both classes have at least one row."""
        return self.legit > 0 and self.fraud > 0

    def require_both(self) -> None:
        """Raise ``TrainingError`` if either class is empty."""
        if not self.has_both:
            raise TrainingError(
                "Training needs complete rows of both classes,"
                f" but found {self.legit} legit and {self.fraud} fraud"
            )


def class_count_aggregates() -> list[Column]:
    """Build one aggregate expression per ``ClassCounts`` field."""
    is_unlabelled = ~coalesce(is_labelled(), lit(False))
    conditions = is_legit(), is_fraud(), is_unlabelled
    return [
        count_if(cond).alias(name)
        for name, cond in zip(ClassCounts._fields, conditions)
    ]


def count_classes(df: DataFrame) -> ClassCounts:
    """Count both classes in one pass."""
    return ClassCounts(*df.agg(*class_count_aggregates()).first())


def is_sampled_legit(
    classes: ClassCounts, seed: int, legit_per_fraud: float = 1
) -> Column:
    """Return a predicate for the legit rows kept by undersampling."""
    fraction = legit_per_fraud * classes.fraud / classes.legit
    return (uniform_draw("balance", seed) < fraction) & is_legit()


def balance_classes(
    df: DataFrame,
    legit_per_fraud: float = 1,
    seed: int = DEFAULT_SEED,
    classes: ClassCounts | None = None,
    keep_both: bool = False,
) -> DataFrame:
    """Keep all fraud rows and undersample legit rows to about ``legit_per_fraud`` per fraud.

    Unlabelled rows are dropped. If either class is empty, the input is returned unchanged. Pass
    ``classes`` to reuse existing counts. With very few frauds the sample may contain no legit rows;
    ``keep_both`` then keeps the legit row with the lowest random draw.
    """
    classes = classes or count_classes(df)
    if not classes.has_both:
        return df
    is_sampled = is_sampled_legit(classes, seed, legit_per_fraud)
    if keep_both and df.filter(is_sampled).isEmpty():
        fallback_row = (
            df.filter(is_legit()).orderBy(uniform_draw("balance", seed)).first()
        )
        is_sampled = col("row_id") == fallback_row.row_id
    return df.filter(is_fraud() | is_sampled)


def with_split(
    df: DataFrame, train_share: float = TRAIN_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name``: "train" with probability ``train_share``, otherwise "test"."""
    split_name = when(uniform_draw("split", seed) < train_share, "train").otherwise(
        "test"
    )
    return df.withColumn("split_name", split_name)


def split_at_step(df: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``step`` and rows at or after it, for out-of-time validation."""
    return df.filter(col("step") < step), df.filter(col("step") >= step)


def sample_frauds(
    df: DataFrame, size: int = FRAUD_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` fraud rows. Runs as a per-partition top-k instead of a full sort."""
    return (
        df.filter(is_fraud())
        .orderBy(uniform_draw("fraud sample", seed), "row_id")
        .limit(size)
    )
