"""Feature encoding for transactions: category indexing, one-hot encoding and min-max scaling.

Equivalent to an MLlib pipeline of ``StringIndexer``, ``OneHotEncoder``, ``VectorAssembler`` and
``MinMaxScaler``, but fitting takes one aggregation instead of three passes, and the transform uses
built-in expressions that Catalyst can optimize.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
)

from txnscore.frames import literal_array, lookup_index
from txnscore.functions.features import is_complete
from txnscore.schema import CATEGORY_INPUTS, NUMERIC_INPUTS

# Scaled value of a slot that was constant in the training data.
CONSTANT_SLOT_VALUE = 0.5


@dataclass(frozen=True)
class Encoding:
    """Fitted category labels and the training range of each feature vector slot.

    Slots are ordered as the seven numeric inputs, one per transaction type, then one per party
    pair. The ranges are empty if the training data had no complete rows.
    """

    type_labels: tuple[str, ...]
    pair_labels: tuple[str, ...]
    slot_min: tuple[float, ...]
    slot_max: tuple[float, ...]

    def labels(self, category: str) -> tuple[str, ...]:
        """Return the fitted labels for ``txn_type`` or ``from_to``."""
        return {"txn_type": self.type_labels, "from_to": self.pair_labels}[category]

    @property
    def slot_inputs(self) -> tuple[str, ...]:
        """The name of the source model input for each slot."""
        return (
            *NUMERIC_INPUTS,
            *(name for name in CATEGORY_INPUTS for _ in self.labels(name)),
        )

    def slots(self, input_name: str) -> list[int]:
        """Return the slot indexes for a model input."""
        return [
            slot for slot, name in enumerate(self.slot_inputs) if name == input_name
        ]

    def scale(self, slot: int, value: float | Column) -> float | Column:
        """Min-max scale a value to [0, 1]. Values outside the training range are not clamped."""
        low = self.slot_min[slot]
        high = self.slot_max[slot]
        return CONSTANT_SLOT_VALUE if high == low else (value - low) / (high - low)

    def category_index(self, category: str, value: Column) -> Column:
        """Return a value's label index. Null and unseen values map to ``len(labels)``."""
        labels = self.labels(category)
        return coalesce(lookup_index(labels, value), lit(len(labels)))

    def scaled_vector(self) -> Column:
        """Return the scaled feature vector as an array column."""
        numeric = [
            lit(self.scale(slot, col(name))) for slot, name in enumerate(NUMERIC_INPUTS)
        ]
        return concat(array(*numeric), *map(self._scaled_one_hot, CATEGORY_INPUTS))

    def _scaled_one_hot(self, category: str) -> Column:
        slots = self.slots(category)
        index = self.category_index(category, col(category))
        off, on = (
            literal_array((self.scale(slot, bit) for slot in slots), "double")
            for bit in (0, 1)
        )
        return concat(
            F.slice(off, 1, index),
            F.slice(on, index + 1, 1),
            F.slice(off, index + 2, len(slots)),
        )


class Label(NamedTuple):
    """A category value with its total and complete row counts."""

    text: str
    row_count: int
    complete_count: int


@dataclass(frozen=True)
class Summary:
    """The collected output of ``summarise``, roughly one row per feature slot."""

    groups: list[Row]

    @property
    def parts(self) -> list[Row]:
        """The few disjoint groups that cover all complete rows, with ranges and aggregates."""
        return [group for group in self.groups if group.complete]

    @property
    def complete_count(self) -> int:
        """The number of complete rows."""
        return sum(part.row_count for part in self.parts)

    def labels(self, category: str) -> list[Label]:
        """Return the non-null labels, sorted by descending frequency and then by text."""
        counts: dict[str, tuple[int, int]] = {}
        for group in self.groups:
            if group.category == category and group.label is not None:
                total, complete = counts.get(group.label, (0, 0))
                counts[group.label] = (
                    total + group.row_count,
                    complete + group.complete_count,
                )
        labels = (Label(text, *label_counts) for text, label_counts in counts.items())
        return sorted(labels, key=lambda label: (-label.row_count, label.text))

    def encoding(self) -> Encoding:
        """Build an encoding with labels from all rows and ranges from complete rows."""
        types, pairs = map(self.labels, CATEGORY_INPUTS)
        label_texts = (
            tuple(label.text for label in labels) for labels in (types, pairs)
        )
        if not (complete_count := self.complete_count):
            return Encoding(*label_texts, (), ())
        slot_min = [*map(min, zip(*(part.lows for part in self.parts)))]
        slot_max = [*map(max, zip(*(part.highs for part in self.parts)))]
        slot_min += (
            float(label.complete_count == complete_count) for label in types + pairs
        )
        slot_max += (float(label.complete_count > 0) for label in types + pairs)
        return Encoding(*label_texts, tuple(slot_min), tuple(slot_max))


def fit_encoding(df: DataFrame) -> Encoding:
    """Fit labels on all rows (by descending frequency, then text) and ranges on complete rows."""
    return Summary(summarise(df).collect()).encoding()


def summarise(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the encoding statistics per ``category`` and ``label`` in a single pass.

    Returns one row per transaction type. Each party pair has one row for its ``complete`` records,
    which also holds the numeric ranges, and one for the rest. Keyword arguments add aggregates
    alongside the ranges, saving the caller a second scan.
    """
    aggregates |= {
        "lows": aggregate_numeric_inputs("min"),
        "highs": aggregate_numeric_inputs("max"),
    }
    return (
        df.withColumns({"complete": is_complete(), "counts": is_complete()})
        .groupingSets(
            [["txn_type"], ["from_to", "complete"]], *CATEGORY_INPUTS, "complete"
        )
        .agg(
            count("*").alias("row_count"),
            count_if("counts").alias("complete_count"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .selectExpr(
            "if(complete IS NULL, 'txn_type', 'from_to') AS category",
            "coalesce(txn_type, from_to) AS label",
            "complete",
            "row_count",
            "complete_count",
            *(f"if(complete, {name}, NULL) AS {name}" for name in aggregates),
        )
    )


def aggregate_numeric_inputs(agg_func: str) -> Column:
    """Apply the named SQL aggregate to each numeric input and return the results as an array."""
    agg_exprs = ", ".join(f"double({agg_func}({name}))" for name in NUMERIC_INPUTS)
    return expr(f"array({agg_exprs})")
