"""Builds ``LeafLookup`` bitmask tables from a model's leaves and applies them to DataFrames."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from txnscore.kernels.leaf_lookup import CELLS_PER_WORD, WORD_BITS, LeafLookup, to_arrow
from txnscore.model.encoding import CONSTANT_SLOT_VALUE, Encoding
from txnscore.model.forest import FraudModel, LeafPath
from txnscore.schema import CATEGORY_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS

# Mask size is O(leaves * thresholds). Splitting into blocks that each store only their own
# thresholds keeps it linear in model size. The standard model fits in one 100 kB block.
WORDS_PER_BLOCK = 128

# A split on one slot along a leaf's path: (leaf bit index, threshold, whether the path went left).
_SplitCondition = tuple[int, float, bool]


class LeafTable:
    """Lookup table of a model's root-to-leaf paths, indexed by their position in ``paths``."""

    def __init__(self, model: FraudModel):
        self.paths: list[LeafPath] = []
        self._encoding = model.encoding
        self._word_count = 0
        bits: list[int] = []
        for tree in model.trees:
            paths = list(tree.leaf_paths())
            first_bit = self._word_count * WORD_BITS
            self.paths += paths
            bits += range(first_bit, first_bit + len(paths))
            self._word_count += -(-len(paths) // WORD_BITS)
        self._bits = np.array(bits)
        self._cells = self._bits // WORD_BITS * CELLS_PER_WORD + self._bits % WORD_BITS
        self._lookups = [
            self._block(word) for word in range(0, self._word_count, WORDS_PER_BLOCK)
        ]

    def sum_over_trees(self, path_values: Sequence) -> Column:
        """Sum the values of a complete row's decision paths across all trees.

        ``path_values`` holds one scalar or one fixed-length list of numbers per path.
        """
        blocks = self._with_values(path_values)

        def leaf_sum(*inputs: pa.Array) -> pa.Array:
            return to_arrow(
                sum(lookup.totals(inputs, values) for lookup, values in blocks)
            )

        return_type = "double" if np.ndim(path_values) == 1 else "array<double>"
        return _nondeterministic_udf(leaf_sum, return_type)(*self._inputs())

    def sums_of_variants(
        self, path_values: Sequence[float], variants: Sequence[tuple[str, Column]]
    ) -> Column:
        """Return an array of path value sums, one per variant. Each variant overrides one input."""
        blocks = self._with_values(path_values)
        override_indexes = [MODEL_INPUTS.index(name) for name, _ in variants]
        input_count = len(MODEL_INPUTS)

        def leaf_sums(*inputs: pa.Array) -> pa.Array:
            args = inputs[:input_count], list(
                zip(override_indexes, inputs[input_count:])
            )
            return to_arrow(
                sum(lookup.variant_totals(*args, values) for lookup, values in blocks)
            )

        override_cols = (self._encoded(*variant) for variant in variants)
        return _nondeterministic_udf(leaf_sums, "array<double>")(
            *self._inputs(), *override_cols
        )

    def count_visits(self, df: DataFrame, **conditions: Column) -> DataFrame:
        """Count the complete rows matching each condition per leaf (``tree_id``, ``node_pos``).

        Counts are pre-aggregated per partition, so each task shuffles only one row per leaf.
        """
        lookups = self._lookups
        cells = self._cells
        names = list(conditions)
        leaf_keys = {
            "tree_id": pa.array([path.tree_id for path in self.paths], pa.int64()),
            "node_pos": pa.array([path.node_pos for path in self.paths], pa.int32()),
        }

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = {name: np.zeros(len(cells), dtype=np.int64) for name in names}
            for batch in batches:
                for name in names:
                    inputs = batch.filter(batch[name]).drop_columns(names)
                    visits = [lookup.visits(inputs.columns) for lookup in lookups]
                    counts[name] += np.concatenate(visits)[cells]
            yield pa.record_batch(leaf_keys | counts)

        schema = "tree_id bigint, node_pos int, " + ", ".join(
            f"{name} bigint" for name in names
        )
        return (
            df.select(*self._inputs(), *conditions.values())
            .toDF(*MODEL_INPUTS, *names)
            .mapInArrow(count_partition, schema)
            .groupBy(*leaf_keys)
            .agg(*(F.sum(name).alias(name) for name in names))
        )

    def _with_values(
        self, path_values: Sequence
    ) -> list[tuple[LeafLookup, np.ndarray]]:
        values = np.asarray(path_values, dtype=np.float64)
        cell_values = np.zeros((self._word_count * CELLS_PER_WORD, *values.shape[1:]))
        cell_values[self._cells] = values
        step = WORDS_PER_BLOCK * CELLS_PER_WORD
        return list(
            zip(
                self._lookups,
                np.split(cell_values, range(step, len(cell_values), step)),
            )
        )

    def _inputs(self) -> list[Column]:
        return [self._encoded(name, col(name)) for name in MODEL_INPUTS]

    def _encoded(self, name: str, value: Column) -> Column:
        return (
            self._encoding.category_index(name, value)
            if name in CATEGORY_INPUTS
            else value
        )

    def _block(self, first_word: int) -> LeafLookup:
        word_count = min(WORDS_PER_BLOCK, self._word_count - first_word)
        first_bit = first_word * WORD_BITS
        block = slice(
            *self._bits.searchsorted([first_bit, first_bit + word_count * WORD_BITS])
        )
        leaf_mask = np.zeros(word_count * WORD_BITS, dtype=bool)
        splits: dict[int, list[_SplitCondition]] = defaultdict(list)
        for bit, path in zip(
            (self._bits[block] - first_bit).tolist(), self.paths[block]
        ):
            leaf_mask[bit] = True
            for step in path.moves:
                splits[step.parent.slot].append(
                    (bit, step.parent.threshold, step.went_left)
                )
        return _build_lookup(self._encoding, leaf_mask, splits)


def _build_lookup(
    encoding: Encoding, leaf_mask: np.ndarray, splits: dict[int, list]
) -> LeafLookup:
    """Build a block's lookup from bin upper bounds, as all values in a bin branch identically."""
    ranges = list(zip(encoding.slot_min[: len(NUMERIC_INPUTS)], encoding.slot_max))
    thresholds, masks = [], []
    for slot, (low, high) in enumerate(ranges):
        thresholds.append(np.unique([threshold for _, threshold, _ in splits[slot]]))
        upper_bounds = np.append(thresholds[-1], np.inf)
        values = (
            upper_bounds
            if high != low
            else np.full_like(upper_bounds, CONSTANT_SLOT_VALUE)
        )
        masks.append(_leaf_bitmasks(values, leaf_mask, splits[slot]))
    for name in CATEGORY_INPUTS:
        # Only labels used in a split need their own bin.
        split_slots = {
            i: slot for i, slot in enumerate(encoding.slots(name)) if slot in splits
        }
        thresholds.append(
            np.unique([bound for i in split_slots for bound in (i - 1, i)])
        )
        upper_bounds = np.append(thresholds[-1], np.inf)
        masks.append(_leaf_bitmasks(upper_bounds, leaf_mask, []))
        for i, slot in split_slots.items():
            values = np.where(
                upper_bounds == i, encoding.scale(slot, 1), encoding.scale(slot, 0)
            )
            masks[-1] &= _leaf_bitmasks(values, leaf_mask, splits[slot])
    return LeafLookup(ranges, thresholds, masks)


def _leaf_bitmasks(
    values: np.ndarray, leaf_mask: np.ndarray, splits: Sequence[_SplitCondition]
) -> np.ndarray:
    """For each scaled slot value, return a bitmask of leaves whose split conditions it meets."""
    reachable = np.tile(leaf_mask, (len(values), 1))
    if splits:
        bits, thresholds, went_left = map(np.array, zip(*splits))
        value_indexes, split_indexes = np.nonzero(
            (values[:, None] <= thresholds) != went_left
        )
        reachable[value_indexes, bits[split_indexes]] = False
    return np.packbits(reachable, axis=1, bitorder="little").view("<u4")


def _nondeterministic_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a nondeterministic Arrow UDF, so predicate pushdown cannot duplicate the call."""
    return arrow_udf(func, return_type).asNondeterministic()
