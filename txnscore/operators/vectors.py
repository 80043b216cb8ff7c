"""The model's feature encoding as tables, for inspection and downstream tools.

Transaction types are free text with unbounded cardinality, so they stay in a DataFrame. There are
only four party pairs.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    get,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from txnscore.frames import literal_array, create_small_df
from txnscore.functions.metrics import sums
from txnscore.model.encoding import CONSTANT_SLOT_VALUE, Encoding, Summary, summarise
from txnscore.operators.joins import lookup_join
from txnscore.operators.ranking import with_global_rank
from txnscore.operators.transactions import complete
from txnscore.schema import CATEGORY_INPUTS, NUMERIC_INPUTS
from txnscore.workspace import Stored, materialize_with_size

# Label tables up to this measured size are ranked on the driver to avoid a distributed sort.
_SMALL_LABEL_TABLE_BYTES = 4 * 1024 * 1024


class SlotEncoding(NamedTuple):
    """A fitted encoding that stores transaction type labels in a lookup table."""

    # txn_type, type_slot, and whether that slot varies among the complete rows.
    types: Stored
    # Numeric inputs and party pairs, indexed without the type slots between them.
    others: Encoding

    def place(self, other_slot: int | Column) -> Column:
        """Map a slot index in ``others`` to its index in the full feature vector."""
        slot = lit(other_slot)
        return when(slot < len(NUMERIC_INPUTS), slot).otherwise(
            slot + self.types.row_count
        )


def index_categories(df: DataFrame) -> DataFrame:
    """Index each feature's categories by descending frequency, with null and unseen values last."""
    observed = df.groupBy(*CATEGORY_INPUTS).agg(count("*").alias("row_count"))
    unseen = create_small_df(
        df.sparkSession,
        [(0, name, None) for name in CATEGORY_INPUTS],
        "row_count bigint, feature string, category string",
    )
    counts = materialize_with_size(
        observed.unpivot("row_count", None, "feature", "category")
        .unionByName(unseen)
        .groupBy("feature", "category")
        .agg(*sums("row_count"))
    ).frame
    is_type = col("feature") == "txn_type"
    order_by = is_type, isnull("category"), desc("row_count"), "category"
    index = (
        col("rank") - 1 - when(is_type, counts.filter(~is_type).count()).otherwise(0)
    )
    return with_global_rank(counts, order_by)[0].select(
        "feature", index.cast("int").alias("category_index"), "category", "row_count"
    )


def fit_slot_encoding(df: DataFrame) -> SlotEncoding:
    """Fit labels on all rows (by descending count, then label) and ranges on complete rows."""
    groups = materialize_with_size(
        summarise(df).filter("category = 'from_to' OR label IS NOT NULL")
    )
    is_type = col("category") == "txn_type"
    is_small = groups.byte_count <= _SMALL_LABEL_TABLE_BYTES
    collected = groups.frame.filter(~is_type | is_small).collect()
    pair_summary = Summary(
        [group for group in collected if group.category == "from_to"]
    )
    if is_small:
        label_ranks = [
            (*label, n)
            for n, label in enumerate(Summary(collected).labels("txn_type"), 1)
        ]
        schema = "label string, row_count bigint, complete_count bigint, rank int"
        ranked = create_small_df(df.sparkSession, label_ranks, schema)
    else:
        counts = groups.frame.filter(is_type).select(
            "label", "row_count", "complete_count"
        )
        ranked, _ = with_global_rank(counts, [desc("row_count"), "label"])
    types = ranked.selectExpr(
        "label AS txn_type",
        f"int(rank) + {len(NUMERIC_INPUTS) - 1} AS type_slot",
        f"complete_count NOT IN (0, {pair_summary.complete_count}) AS varies",
    )
    type_count = groups.row_count - len(pair_summary.groups)
    return SlotEncoding(
        Stored(types, type_count, groups.byte_count), pair_summary.encoding()
    )


def vector_entries(df: DataFrame, slots: SlotEncoding, key: str) -> DataFrame:
    """Return one row per non-zero unscaled vector entry of each complete transaction."""
    values = [*map(col, NUMERIC_INPUTS), lit(1.0), lit(1.0)]
    slot_count = slots.place(len(slots.others.slot_inputs)).alias("slot_count")
    return _explode_slots(df, key, slots, values).select("*", slot_count)


def scaled_entries(df: DataFrame, slots: SlotEncoding, key: str) -> DataFrame:
    """Return one row per non-zero scaled vector entry of each complete transaction.

    Only a row's nine active slots and the constant slots can be non-zero, so the cost scales with
    the output size rather than the number of labels.
    """
    encoding, constant_types = slots.others, slots.types.frame.filter("NOT varies")
    if not encoding.slot_min:
        df, constant_types = df.limit(0), constant_types.limit(0)
        encoding = Encoding((), (), *[(0.0,) * len(NUMERIC_INPUTS)] * 2)
    slot_varies = [
        low != high for low, high in zip(encoding.slot_min, encoding.slot_max)
    ]
    scaled_inputs = [
        encoding.scale(slot, col(name)) if slot_varies[slot] else lit(None)
        for slot, name in enumerate(NUMERIC_INPUTS)
    ]
    pair_varies = get(literal_array(slot_varies, "boolean"), _pair_slot(encoding))
    values = [*scaled_inputs, col("varies").cast("double"), pair_varies.cast("double")]
    constant_slots = concat(
        literal_array(
            (row.type_slot for row in constant_types.select("type_slot").collect()),
            "int",
        ),
        array(
            *(
                slots.place(slot)
                for slot, varies in enumerate(slot_varies)
                if not varies
            )
        ),
    )
    entries = _explode_slots(df, key, slots, values, constant_slots)
    return entries.withColumnRenamed("slot_value", "scaled_value")


def _pair_slot(encoding: Encoding) -> Column:
    index = encoding.category_index("from_to", col("from_to"))
    return when(index < len(encoding.pair_labels), index + len(NUMERIC_INPUTS))


def _explode_slots(
    df: DataFrame,
    key: str,
    slots: SlotEncoding,
    values: list[Column],
    constant_slots: Column | None = None,
) -> DataFrame:
    """Explode the nine active slots with their ``values``, followed by ``constant_slots``."""
    numeric_slots = map(lit, range(len(NUMERIC_INPUTS)))
    active_slots = array(
        *numeric_slots, "type_slot", slots.place(_pair_slot(slots.others))
    )
    output_slots = (
        active_slots if constant_slots is None else concat(active_slots, constant_slots)
    )
    value = f"if(position < {len(values)}, get(own_values, position), {CONSTANT_SLOT_VALUE}D)"
    return (
        lookup_join(complete(df), slots.types, ["txn_type"])
        .withColumn("own_values", array(*values))
        .select(
            key, "own_values", posexplode_outer(output_slots).alias("position", "slot")
        )
        .selectExpr(key, "slot", f"{value} AS slot_value")
        .filter("slot IS NOT NULL AND slot_value != 0")
    )
