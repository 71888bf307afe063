"""Stateful folds in which each row's result depends on the previous result, which window functions cannot express."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType


def with_running_state(
    rows: DataFrame,
    advance: Callable,
    state_type: str,
    group: Sequence[str],
    inputs: Sequence[str],
) -> DataFrame:
    """Add a ``state`` column computed per row as ``advance(state, *inputs)``, starting from ``None`` in each group.

    Rows are ordered by the first input column. Spark partitions and sorts them, and Python processes one Arrow
    batch at a time, so a group never has to fit in memory. Pass only the rows that can change the state.
    """
    # Pickle the module by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[advance.__module__])
    state_field = StructField("state", DataType.fromDDL(state_type))
    arrow_type = to_arrow_type(state_field.dataType)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, state = None, None
        for batch in batches:
            group_keys = zip(*(batch[column].to_pylist() for column in group))
            input_values = zip(*(batch[column].to_pylist() for column in inputs))
            states = []
            for group_key, values in zip(group_keys, input_values):
                state = advance(state if group_key == current_key else None, *values)
                current_key = group_key
                states.append(state)
            yield batch.append_column("state", pa.array(states, arrow_type))

    sorted_rows = rows.repartition(*group).sortWithinPartitions(*group, inputs[0])
    return sorted_rows.mapInArrow(
        fold_partition, StructType([*rows.schema.fields, state_field])
    )
