"""Column expressions for positional arrays and arrays of type versions."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from faunaflow.functions.text import digits_to_long

VERSIONS_SCHEMA = "array<struct<first_generation:bigint,types:array<string>>>"


def array_to_columns(values: Column | str, names: Sequence[str]) -> list[Column]:
    """Return one named column per array position; out-of-bounds positions are null."""
    return [F.get(values, position).alias(name) for position, name in enumerate(names)]


def row_total(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the named columns, or null if any of them is null."""
    return reduce(operator.add, map(F.col, columns))


def or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(values, F.array())


def format_id_set(ids: Column | str) -> Column:
    """Format an array of ids as a single label in ascending order, such as ``2+11``."""
    return F.array_join(F.sort_array(ids).cast("array<string>"), "+")


def versions_from_map(types_by_generation: Column) -> Column:
    """Convert a map keyed by digit strings to (first_generation, types) pairs in ascending order.

    Entries whose keys are not digit strings are dropped.
    """
    pairs = F.transform(
        F.map_entries(types_by_generation),
        lambda entry: _version_struct(digits_to_long(entry["key"]), entry["value"]),
    )
    return F.sort_array(
        F.filter(pairs, lambda pair: F.isnotnull(pair["first_generation"]))
    )


def versions_from_past(
    last_generations: Column, past_types: Column, current_types: Column
) -> Column:
    """Convert type lists dated by their last generation to sorted (first_generation, types) pairs.

    The first version starts at 0, meaning "since the species appeared". Each later version starts
    one generation after the previous one ends, and the last has the current types. Versions are
    processed in input order; if two start in the same generation, the later one is kept.
    """
    starts = F.array_prepend(
        F.transform(last_generations, lambda g: F.try_add(g, F.lit(1))), 0
    )
    pairs = F.zip_with(
        starts, F.concat(past_types, F.array(current_types)), _version_struct
    )

    def upsert_version(acc: Column, pair: Column) -> Column:
        others = F.filter(
            acc, lambda old: old["first_generation"] != pair["first_generation"]
        )
        return F.array_append(others, pair)

    return F.sort_array(
        F.aggregate(pairs, F.array().cast(VERSIONS_SCHEMA), upsert_version)
    )


def _version_struct(first_generation: Column, types: Column) -> Column:
    return F.struct(first_generation.alias("first_generation"), types.alias("types"))
