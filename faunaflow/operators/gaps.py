"""Differences between adjacent values in a global sort order, without a window over all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def neighbour_gaps_sql(source: str, value_col: str, tiebreakers: Sequence[str]) -> str:
    """Build SQL selecting ``tiebreakers``, ``value_col``, ``diff_previous`` and ``diff_next``.

    Equivalent to ``lag`` and ``lead`` over all source rows ordered by ``value_col`` and then
    ``tiebreakers``, ascending with nulls last. Among tied rows, only the first and last can have a
    nonzero gap, so the window only needs the distinct values. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values. Returns SQL text so that it can be used in view definitions.
    """
    columns = ", ".join(tiebreakers)
    sort_key = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in tiebreakers
    )
    return f"""
        WITH members AS (
            SELECT {columns}, {value_col}, struct({sort_key}) AS place, count(*) AS copies
            FROM {source}
            GROUP BY {columns}, {value_col}
        ), levels AS (
            SELECT {value_col}, min(place) AS first_place, max(place) AS last_place,
                   {value_col} - lag({value_col}) OVER (ORDER BY {value_col} NULLS LAST) AS gap_below,
                   {value_col} - lead({value_col}) OVER (ORDER BY {value_col} NULLS LAST) AS gap_above
            FROM members
            GROUP BY {value_col}
        )
        SELECT {columns}, {value_col},
               if(place <> first_place OR copy > 1, {value_col} - {value_col}, gap_below) AS diff_previous,
               if(place <> last_place OR copy < copies, {value_col} - {value_col}, gap_above) AS diff_next
        FROM (SELECT *, explode(sequence(1, copies)) AS copy FROM members)
        LEFT JOIN levels USING ({value_col})
    """


def neighbour_gaps(
    df: DataFrame, value_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Apply ``neighbour_gaps_sql`` to a DataFrame."""
    return df.sparkSession.sql(
        neighbour_gaps_sql("{rows}", value_col, tiebreakers), rows=df
    )
