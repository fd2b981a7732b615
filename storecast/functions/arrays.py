"""Expressions for short series stored in array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from storecast.functions.sql_text import to_sql_literals

_BLOCK_STEPS = 64


def collect_ordered_list(value: Column | str, order_by: Column | str) -> Column:
    """Collect a group's values, including nulls, sorted ascending by ``order_by``. Use only for bounded groups."""
    value, order_by = (
        F.col(column) if isinstance(column, str) else column
        for column in (value, order_by)
    )
    return F.sort_array(
        F.collect_list(F.struct(order_by.alias("position"), value.alias("value")))
    )["value"]


def double_array(*values: float) -> Column:
    """Return a literal array of doubles, which may be empty."""
    return F.expr(f"cast(array({to_sql_literals(values)}) as array<double>)")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), body)[0]


def dot(weights: Column, values: Column) -> Column:
    """Return the dot product of ``weights`` and ``values``, ignoring extra trailing values."""
    products = F.zip_with(
        weights,
        F.slice(values, 1, F.size(weights)),
        lambda weight, value: weight * value,
    )
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def linear_recursion(weights: Column, history: Column, shocks: Column) -> Column:
    """Evaluate the recurrence x(t) = weights . (x(t-1), x(t-2), ...) + shock(t), one step per shock.

    ``history`` holds prior values, newest first. Returns the new values, oldest first. Each step copies the
    accumulator array, so steps run in blocks that start from only the required lags.
    """

    def step(acc: Column, shock: Column) -> Column:
        return F.concat(F.array(dot(weights, acc) + shock), acc)

    def evaluate_blocks(all_shocks: Column) -> Column:
        def apply_block(acc: Column, start: Column) -> Column:
            block = F.slice(all_shocks, start, _BLOCK_STEPS)
            extended = F.aggregate(block, F.slice(acc, 1, F.size(weights)), step)
            return F.concat(F.slice(extended, 1, F.size(block)), acc)

        starts = F.sequence(F.lit(1), F.size(all_shocks) + 1, F.lit(_BLOCK_STEPS))
        return F.reverse(
            F.slice(
                F.aggregate(starts, history.cast("array<double>"), apply_block),
                1,
                F.size(all_shocks),
            )
        )

    return let(shocks, evaluate_blocks)


def running_sum(values: Column) -> Column:
    """Return the cumulative sum of an array."""
    return linear_recursion(double_array(1), double_array(0), values)


def repeat_to_length(pattern: Column, length: Column) -> Column:
    """Repeat ``pattern`` and truncate the result to ``length`` elements."""
    repeats = F.ceil(length / F.size(pattern)).cast("int")
    return F.slice(F.flatten(F.array_repeat(pattern, repeats)), 1, length)
