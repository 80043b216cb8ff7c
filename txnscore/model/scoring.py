"""Transaction scoring. All transforms are stateless and shuffle-free, so they support streaming.

Input must include the derived features (see ``operators.transactions.with_features``). Rows with a
missing numeric input are dropped. Filter before scoring: later filters are not pushed down past it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, posexplode_outer

from txnscore.frames import literal_array
from txnscore.functions.features import is_complete
from txnscore.model.forest import FraudModel
from txnscore.model.leaf_table import LeafTable
from txnscore.operators.messages import scorable_transactions

# A probability must exceed this to raise an alert; an exact tie counts as legit.
ALERT_THRESHOLD = 0.5


def fraud_probability(model: FraudModel) -> Column:
    """Return an expression for the model's fraud probability on complete rows."""
    table = LeafTable(model)
    return table.sum_over_trees([path.leaf.share for path in table.paths]) / len(
        model.trees
    )


def exceeds_threshold(probability: str) -> Column:
    """Return whether the named probability column exceeds the alert threshold."""
    return col(probability) > ALERT_THRESHOLD


def score(df: DataFrame, model: FraudModel) -> DataFrame:
    """Add ``model_name``, ``fraud_probability`` and ``fraud_prediction`` (1.0 for an alert)."""
    columns = {
        "model_name": lit(model.name),
        "fraud_probability": fraud_probability(model),
    }
    return _with_prediction(df.filter(is_complete()).withColumns(columns))


def score_messages(messages_df: DataFrame, model: FraudModel) -> DataFrame:
    """Decode raw messages, drop those that are not scorable and ``score`` the rest."""
    return score(scorable_transactions(messages_df), model)


def score_side_by_side(df: DataFrame, **models: FraudModel) -> DataFrame:
    """Add a ``<keyword>_probability`` column for each model."""
    columns = {
        f"{role}_probability": fraud_probability(model)
        for role, model in models.items()
    }
    return df.filter(is_complete()).withColumns(columns)


def score_with_each(df: DataFrame, models: Sequence[FraudModel]) -> DataFrame:
    """Like ``score``, but return one row per transaction and model.

    Rows are exploded after scoring, so each input row is read and serialized to Python only once.
    """
    names = literal_array((model.name for model in models), "string")
    scored_df = _explode_scores(df, array(*map(fraud_probability, models)), "model_no")
    named_df = scored_df.withColumn("model_name", get(names, "model_no")).drop(
        "model_no"
    )
    return _with_prediction(named_df)


def score_variants(
    df: DataFrame, model: FraudModel, variants: Sequence[tuple[str, Column]]
) -> DataFrame:
    """Score each transaction once per variant; ``variant_no`` is the variant's index.

    Each variant is a ``(name, value)`` pair that overrides one model input.
    """
    table = LeafTable(model)
    probability_sums = table.sums_of_variants(
        [path.leaf.share for path in table.paths], variants
    )
    mean_probability = col("fraud_probability") / len(model.trees)
    scored_df = _explode_scores(df, probability_sums, "variant_no")
    return _with_prediction(scored_df.withColumn("fraud_probability", mean_probability))


def _explode_scores(df: DataFrame, scores: Column, index_col: str) -> DataFrame:
    exploded = posexplode_outer("scores").alias(index_col, "fraud_probability")
    return (
        df.filter(is_complete())
        .withColumn("scores", scores)
        .select("*", exploded)
        .drop("scores")
    )


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    prediction = exceeds_threshold("fraud_probability").cast("double")
    return scored_df.withColumn("fraud_prediction", prediction)
