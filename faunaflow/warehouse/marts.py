"""The four data marts, defined in Spark SQL so that they can be registered as catalog views.

Placeholders in braces refer to a warehouse table or the session's shuffle partition count.
Each mart also includes its dimension key to distinguish members with the same name.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from faunaflow.operators.gaps import neighbour_gaps_sql
from faunaflow.schemas import STATS, WAREHOUSE_SCHEMAS

REPORTED_GENERATIONS = range(1, 9)
# Ids with more than CROWDED_ROWS rows use a salted join. The list of skewed ids is broadcast, so it
# is capped at the CROWDED_IDS most frequent; the rest use the regular join.
CROWDED_ROWS, CROWDED_IDS = 1000, 100_000
COPIES_PER_RUN = 4096


@dataclass(frozen=True)
class Mart:
    """A mart definition: view name, item name column, additive measure columns and SQL query."""

    name: str
    item: str
    measures: tuple[str, ...]
    sql: str

    @property
    def tables(self) -> list[str]:
        return sorted(
            {field for _, field, _, _ in Formatter().parse(self.sql)}
            & set(WAREHOUSE_SCHEMAS)
        )

    def over(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Run the mart query on DataFrames with the warehouse schemas, without a catalog."""
        sources = {name: tables[name] for name in self.tables}
        spark = next(iter(sources.values())).sparkSession
        return spark.sql(self.sql_for(spark), **sources)

    def sql_for(self, spark: SparkSession) -> str:
        return self.sql.replace(
            "{partitions}", spark.conf.get("spark.sql.shuffle.partitions")
        )


def _ranked_by_count_sql(counts_sql: str, name_col: str, key_col: str) -> str:
    """Build SQL that sorts members by descending count, with differences to adjacent rows."""
    return f"""
        SELECT {key_col}, {name_col}, creature_amount, diff_previous, diff_next
        FROM ({neighbour_gaps_sql(f"({counts_sql})", "creature_amount", [name_col, key_col])})
        ORDER BY creature_amount DESC NULLS FIRST,
                 diff_previous NULLS LAST, diff_next NULLS LAST, {name_col} NULLS LAST
    """


def type_by_generation(generations: Iterable[int] = REPORTED_GENERATIONS) -> Mart:
    """Build a mart that counts type history rows by type and starting generation.

    Conditional aggregation needs one shuffle, whereas a pivot needs two.
    """
    generation_ids = [int(generation) for generation in generations]
    counts_sql = ", ".join(
        f"count_if(first_generation = {n}) AS gen_{n}" for n in generation_ids
    )
    coalesce_sql = ", ".join(f"coalesce(gen_{n}, 0) AS gen_{n}" for n in generation_ids)
    return Mart(
        "creature_amount_by_type_for_each_generation",
        "type_name",
        tuple(f"gen_{n}" for n in generation_ids),
        f"""
        SELECT type_id, type_name, {coalesce_sql}
        FROM {{types}}
        LEFT JOIN (SELECT type_id, {counts_sql} FROM {{type_history}} GROUP BY type_id) USING (type_id)
        """,
    )


# Types with no current creatures get a count of 0.
_CURRENT_TYPE_COUNTS_SQL = """
    SELECT type_id, type_name, coalesce(holders, 0) AS creature_amount
    FROM {types}
    LEFT JOIN (
        SELECT type_id, count(*) AS holders
        FROM {type_history}
        LEFT SEMI JOIN (
            SELECT creature_id, max(first_generation) AS first_generation
            FROM {type_history}
            GROUP BY creature_id
        ) USING (creature_id, first_generation)
        GROUP BY type_id
    ) USING (type_id)
"""

# Moves with no linked creatures get a NULL count.
_MOVE_COUNTS_SQL = """
    SELECT move_id, move_name, creature_amount
    FROM {moves}
    LEFT JOIN (
        SELECT move_id, count(*) AS creature_amount FROM {creature_moves} GROUP BY move_id
    ) USING (move_id)
"""

# An id duplicated on both sides causes a join explosion that adaptive query execution misses
# because the input is small. Identical rows are collapsed into counts, joined with a salt (tile),
# then repartitioned before being exploded back. Sorting on the copy number keeps the duplicates
# from landing in one partition again.
_TOTAL_STATS_SQL = f"""
    WITH totals AS (
        SELECT creature_id, {" + ".join(STATS)} AS total_stats FROM {{stats}}
    ), crowded AS (
        SELECT creature_id, ceil(sqrt(count(*))) AS tiles
        FROM (SELECT creature_id FROM {{creatures}} UNION ALL SELECT creature_id FROM {{stats}})
        GROUP BY creature_id HAVING count(*) > {CROWDED_ROWS}
        ORDER BY tiles DESC, creature_id LIMIT {CROWDED_IDS}
    ), ordinary AS (
        SELECT creature_id, creature_name, total_stats, 0L AS copy
        FROM (
            SELECT /*+ BROADCAST(crowded) */ *
            FROM {{creatures}} ANTI JOIN crowded USING (creature_id)
        ) LEFT JOIN (
            SELECT /*+ BROADCAST(crowded) */ *
            FROM totals ANTI JOIN crowded USING (creature_id)
        ) USING (creature_id)
    ), tiled_names AS (
        SELECT /*+ BROADCAST(crowded), REPARTITION({{partitions}}, creature_id, tile) */
            creature_id, pmod(xxhash64(creature_name), tiles) AS tile, creature_name, count(*) AS n
        FROM {{creatures}} JOIN crowded USING (creature_id)
        GROUP BY ALL
    ), tiled_totals AS (
        SELECT creature_id, explode(sequence(0, tiles - 1)) AS tile, total_stats, m
        FROM (
            SELECT /*+ BROADCAST(crowded) */ creature_id, tiles, total_stats, count(*) AS m
            FROM totals JOIN crowded USING (creature_id)
            GROUP BY ALL
        )
    ), runs AS (
        SELECT /*+ MERGE(tiled_totals), REPARTITION({{partitions}}) */
            creature_id, creature_name, total_stats, n * coalesce(m, 1) AS copies,
            explode(sequence(1, n * coalesce(m, 1), {COPIES_PER_RUN})) AS first_copy
        FROM tiled_names LEFT JOIN tiled_totals USING (creature_id, tile)
    )
    SELECT creature_id, creature_name, total_stats
    FROM (
        SELECT * FROM ordinary
        UNION ALL
        SELECT creature_id, creature_name, total_stats,
            explode(sequence(first_copy, least(first_copy + {COPIES_PER_RUN - 1}, copies)))
        FROM runs
    )
    ORDER BY total_stats DESC NULLS FIRST, creature_name NULLS LAST, creature_id, copy
"""

COUNT_BY_TYPE = Mart(
    "creature_amount_for_each_type",
    "type_name",
    ("creature_amount",),
    _ranked_by_count_sql(_CURRENT_TYPE_COUNTS_SQL, "type_name", "type_id"),
)
COUNT_BY_MOVE = Mart(
    "creature_amount_for_each_move",
    "move_name",
    ("creature_amount",),
    _ranked_by_count_sql(_MOVE_COUNTS_SQL, "move_name", "move_id"),
)
TOTAL_STATS = Mart(
    "creature_total_stats_rating", "creature_name", ("total_stats",), _TOTAL_STATS_SQL
)
TYPE_BY_GENERATION = type_by_generation()

MARTS = (COUNT_BY_TYPE, COUNT_BY_MOVE, TOTAL_STATS, TYPE_BY_GENERATION)
