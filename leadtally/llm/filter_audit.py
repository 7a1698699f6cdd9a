"""Audit how many rows each filter in a chain removes, for every possible filter order.

Spark counts the rows once per pass/fail pattern. With k filters, the counts for each ``part`` form a 2 x ... x 2 tensor
with one axis per filter. Every audit metric is a contraction of that tensor that selects passing, failing or all rows
along each axis, so no filter order is ever executed against the rows themselves.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.functions import ColumnOrName, as_column

PASS, FAIL, ALL = np.array([[1, 0], [0, 1], [1, 1]])
AUDIT_METRICS = ("kept", "removed", "redundant", "unique_fails")


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_col: ColumnOrName,
    losses: Mapping[str, Column] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and ``step``.

    ``part`` is the value of ``group_col``, ``filter_order`` is the filter names joined by ``separator``, and ``step``
    is 1-based. ``fail_conditions`` maps each filter name to the condition under which it rejects a row. Each output row
    names the step's ``filter`` and reports:

    - ``kept``: rows remaining after the step. ``removed``: rows removed by the step.
    - ``redundant``: rows that fail the filter but were removed earlier. ``unique_fails``: rows that fail only this one.
    - One column per entry in ``losses``: removed rows that meet that condition, such as having a good label.
    - ``shapley``: the filter's ``removed`` summed over all orders, i.e. its Shapley value times the number of orders.

    Null conditions are treated as false, and a null ``group_col`` as the empty string. Duplicate rows are each counted,
    steps that remove nothing are reported with zeros, and empty input gives empty output. No other columns are read.
    With k filters, each ``part`` has k * k! rows.
    """
    losses = losses or {}
    columns = [
        "part",
        "filter_order",
        "step",
        *AUDIT_METRICS,
        *losses,
        "shapley",
        "filter",
    ]
    if not fail_conditions or len(set(columns)) < len(columns):
        raise InputError(
            "an audit needs a filter, and its losses need names that its other columns do not have"
        )

    flags = (
        F.array(*(cond.eqNullSafe(True).cast("int") for cond in conditions.values()))
        for conditions in (fail_conditions, losses)
    )
    flagged = df.select(
        F.coalesce(as_column(group_col).cast("string"), F.lit("")), *flags
    ).toDF("part", "fails", "marks")
    counts = F.array(
        F.count("*"), *(F.sum(F.col("marks")[i]) for i in range(len(losses)))
    )
    pattern_counts = flagged.groupBy("part", "fails").agg(counts.alias("counts"))

    types = {
        "part": "string",
        "filter_order": "string",
        "step": "int",
        "filter": "string",
    }
    schema = ", ".join(f"`{name}` {types.get(name, 'bigint')}" for name in columns)
    audit = partial(
        _audit_part,
        names=list(fail_conditions),
        losses=list(losses),
        separator=separator,
    )
    return pattern_counts.groupBy("part").applyInArrow(
        lambda part_cells: audit(part_cells), schema
    )


def _audit_part(
    cells: pa.Table, names: Sequence[str], losses: Sequence[str], separator: str
) -> pa.Table:
    k = len(names)
    tensor = np.zeros((*[2] * k, 1 + len(losses)), np.int64)
    tensor[tuple(np.transpose(cells["fails"].to_pylist()))] = cells[
        "counts"
    ].to_pylist()

    # Masks indexed by (order, step, axis): whether the axis is the current step's filter or an earlier one.
    orders = np.array(list(permutations(range(k))))
    filter_position = orders.argsort()[:, None, :, None]
    step = np.arange(k)[:, None, None]
    is_current = filter_position == step
    is_earlier = filter_position < step
    passed_earlier = np.where(is_earlier, PASS, ALL)

    kept, removed, failing, unique_fails = (
        _contract_tensor(
            tensor, np.where(is_current, current_selector, other_selectors)
        )
        for current_selector, other_selectors in (
            (PASS, passed_earlier),
            (FAIL, passed_earlier),
            (FAIL, ALL),
            (FAIL, PASS),
        )
    )
    shapley = np.einsum("os,osf->f", removed[0], is_current[..., 0].astype(np.int64))
    metrics = [
        kept[0],
        removed[0],
        failing[0] - removed[0],
        unique_fails[0],
        *removed[1:],
        shapley[orders],
    ]
    return pa.table(
        {
            "part": pa.repeat(cells["part"][0], orders.size),
            "filter_order": [
                separator.join(names[axis] for axis in order)
                for order in orders
                for _ in order
            ],
            "step": np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders)),
            **{
                name: values.ravel()
                for name, values in zip(
                    [*AUDIT_METRICS, *losses, "shapley"], metrics, strict=True
                )
            },
            "filter": [names[axis] for axis in orders.ravel()],
        }
    )


def _contract_tensor(tensor: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Contract each filter axis with ``selectors[order, step, axis]``. The result's axes are (measure, order, step)."""
    *axes, measure, order, step = range(tensor.ndim + 2)
    operands = (
        operand
        for axis in axes
        for operand in (selectors[:, :, axis], [order, step, axis])
    )
    return np.einsum(tensor, [*axes, measure], *operands, [measure, order, step])
