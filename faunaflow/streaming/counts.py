"""Streaming versions of the marts, updated incrementally from the change stream."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from faunaflow.functions.arrays import array_to_columns, or_empty, row_total
from faunaflow.operators.flatten import flatten_array
from faunaflow.operators.joins import union_all, anti_join_existing
from faunaflow.operators.keys import last_per_key
from faunaflow.schemas import LONG, STATS, STRING, TIMESTAMP_NTZ, struct_of
from faunaflow.sources.records import FEED_ORDER, parse_staged_creatures
from faunaflow.storage.folder import Folder
from faunaflow.storage.table import KeyedTable, Table
from faunaflow.streaming.job import AggregatingJob

LEADERBOARD_SIZE = 100

MOVE_COUNT_SCHEMA = struct_of(
    move_name=STRING,
    creature_amount=LONG,
    first_seen=TIMESTAMP_NTZ,
    last_seen=TIMESTAMP_NTZ,
)
TYPE_COUNT_SCHEMA = struct_of(type_name=STRING, creature_amount=LONG)
CURRENT_TYPES_SCHEMA = struct_of(creature_id=LONG, types=ArrayType(STRING))
TOTAL_STATS_SCHEMA = struct_of(creature_id=LONG, creature_name=STRING, total_stats=LONG)


class CountByMove(AggregatingJob):
    """Counts distinct creatures per move across all staged records.

    Deduplication state is keyed by move and creature, which avoids skew from popular moves.
    The aggregation state, keyed by move alone, holds only a count and two timestamps.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.counts = KeyedTable(folder / "counts", MOVE_COUNT_SCHEMA, ["move_name"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        records_df = parse_staged_creatures(stream_df, ["moves"])
        moves_df = flatten_array(
            records_df, ["creature_id", "amnd_date"], "moves", "move_name"
        )
        distinct_pairs_df = moves_df.select("move_name", "creature_id").dropDuplicates()
        return (
            distinct_pairs_df.unionByName(
                moves_df.drop("creature_id"), allowMissingColumns=True
            )
            .groupBy("move_name")
            .agg(
                F.count("creature_id").alias("creature_amount"),
                F.min("amnd_date").alias("first_seen"),
                F.max("amnd_date").alias("last_seen"),
            )
        )

    def write(self, batch_df: DataFrame, batch: int) -> None:
        self.counts.upsert(batch_df, batch)

    def result(self) -> DataFrame:
        return self.counts.read()


class CountByType(AggregatingJob):
    """Counts creatures per current type. An update decrements the creature's previous types."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.creatures = KeyedTable(
            folder / "creatures", CURRENT_TYPES_SCHEMA, ["creature_id"]
        )
        self.counts = Table(folder / "counts", TYPE_COUNT_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        records_df = parse_staged_creatures(stream_df, ["types_by_generation"])
        types_col = _latest_types(F.col("types_by_generation")).alias("types")
        types_df = records_df.select("creature_id", types_col, *FEED_ORDER)
        return last_per_key(types_df, ["creature_id"], FEED_ORDER)

    def write(self, batch_df: DataFrame, batch: int) -> None:
        current_df = self.creatures.upsert(batch_df, batch)
        previous_df = self.creatures.read(
            matching=current_df.select("creature_id"), before=batch
        )
        increments_df, decrements_df = (
            flatten_array(df, [], "types", "type_name").withColumn(
                "creature_amount", F.lit(delta)
            )
            for df, delta in ((current_df, 1), (previous_df, -1))
        )
        counts_df = (
            union_all([self.counts.read(), increments_df, decrements_df])
            .groupBy("type_name")
            .agg(F.sum("creature_amount").alias("creature_amount"))
        )
        self.counts.replace(counts_df.filter("creature_amount > 0"), batch)

    def result(self) -> DataFrame:
        return self.counts.read()


class TopTotalStats(AggregatingJob):
    """Maintains a top-N leaderboard by total stats, using each creature's latest record.

    The leaderboard is normally recomputed from its existing rows and the current batch. A full
    scan of all creatures is needed only when a ranked creature's total decreases or becomes null.
    """

    def __init__(self, folder: Folder, size: int = LEADERBOARD_SIZE):
        super().__init__(folder)
        self.size = size
        self.totals = KeyedTable(folder / "totals", TOTAL_STATS_SCHEMA, ["creature_id"])
        self.board = Table(
            folder / "board", struct_of(struct_of(place=LONG), TOTAL_STATS_SCHEMA)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        records_df = parse_staged_creatures(stream_df, ["name", "stats"])
        totals_df = records_df.select("*", *array_to_columns("stats", STATS)).select(
            "creature_id",
            F.col("name").alias("creature_name"),
            row_total(STATS).alias("total_stats"),
            *FEED_ORDER,
        )
        return last_per_key(totals_df, ["creature_id"], FEED_ORDER)

    def write(self, batch_df: DataFrame, batch: int) -> None:
        updates_df = self.totals.upsert(batch_df, batch)
        leaderboard_df = self.board.read().drop("place")
        decreased_df = updates_df.join(
            leaderboard_df.selectExpr("creature_id", "total_stats AS old_total"),
            "creature_id",
        ).filter("total_stats IS NULL OR total_stats < old_total")
        if decreased_df.isEmpty():
            candidates_df = anti_join_existing(
                leaderboard_df, updates_df, ["creature_id"]
            ).unionByName(updates_df)
        else:
            candidates_df = self.totals.read()
        order_by = [F.desc("total_stats"), "creature_id"]
        top_n_df = (
            candidates_df.filter("total_stats IS NOT NULL")
            .orderBy(*order_by)
            .limit(self.size)
        )
        rank_col = F.row_number().over(Window.orderBy(*order_by))
        self.board.replace(top_n_df.withColumn("place", rank_col), batch)

    def result(self) -> DataFrame:
        return self.board.read().orderBy("place")


def _latest_types(versions: Column) -> Column:
    """Return the latest generation's type names. ``versions`` must be sorted in ascending order."""
    latest_generation = F.try_element_at(versions, F.lit(-1))["first_generation"]
    latest_versions = F.filter(
        versions, lambda version: version["first_generation"] == latest_generation
    )
    return F.flatten(F.transform(latest_versions["types"], or_empty))
