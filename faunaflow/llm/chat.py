"""Format chat logs as ChatML training text, dropping logs that are prefixes of longer ones.

A chat service logs the full conversation on every request, so most logs are prefixes of others.
Each turn gets a 128-bit rolling hash of the preceding turns. A conversation whose final hash
matches one of another conversation's prefix hashes is removed with an anti-join.

Only built-in DataFrame functions are used. Deduplication shuffles only hashes, and text is
shuffled once, to render the retained conversations. Long conversations are processed in segments
at every stage, so none has to fit in a single task, regardless of how its turns are numbered.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.storage.scratch import materialize, materialized

SEGMENT_TURNS = 512
UNKNOWN_ROLE = "unknown"
TRAINED_ROLE = "assistant"
OPENING, CLOSING = "<|im_start|>", "<|im_end|>"
CHATML_MARKER_PATTERN = r"<(\|im_(?:start|end)\|>)"

SEGMENT_KEYS = ["conv_id", "segment"]
HASH_COLUMNS = ["high", "low"]
TURN_ORDER = ["turn", *HASH_COLUMNS]


def format_chats(turns_df: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Return (conv_id, part, n_turns, n_copies, text, trained_spans) for non-prefix conversations.

    ``turns_df`` has the columns conv_id, turn, role and text. Identical conversations are
    deduplicated to the smallest id and counted in ``n_copies``. A conversation of up to
    ``segment_turns`` turns produces one row. A longer one is split into rows of bounded size, which
    form its full text when concatenated in ``part`` order. ``trained_spans`` holds the
    ``[start, end)`` character ranges of the assistant's content in the row's text, including the
    closing markers. ChatML markers inside a turn are escaped by inserting a space.

    Only the order of turn numbers matters, and ties are broken by content hash. A null turn number
    defaults to -1, a null role to ``unknown`` and null text to an empty string. Duplicate rows count
    once. Rows with a null conv_id and extra columns are ignored. Empty input gives empty output.
    """
    cleaned_df = _clean_and_hash_turns(turns_df)
    hashed = materialize(cleaned_df.select("conv_id", *TURN_ORDER).distinct())
    with_segment = _build_segmenter(hashed, segment_turns)
    return (
        with_segment(cleaned_df)
        .groupBy(*SEGMENT_KEYS)
        .agg(F.collect_set(F.struct(*TURN_ORDER, "role", "text")).alias("turns"))
        .join(_maximal_segments(with_segment(hashed)), SEGMENT_KEYS)
        .withColumn("turns", F.transform(F.sort_array("turns"), _render_turn))
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            "n_copies",
            F.array_join("turns.text", "").alias("text"),
            _trained_spans(F.col("turns")).alias("trained_spans"),
        )
    )


def _clean_and_hash_turns(turns_df: DataFrame) -> DataFrame:
    cleaned_df = turns_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return cleaned_df.withColumns(
        {name: F.xxhash64(F.lit(name), "role", "text") for name in HASH_COLUMNS}
    )


def _build_segmenter(
    hashed: DataFrame, segment_turns: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that assigns an order-preserving ``segment`` to the turns in ``hashed``.

    ``hashed`` must be deduplicated. A short conversation is one segment, and a long one is bucketed
    by turn number range. Buckets skewed by tied turn numbers are split further by approximate
    position, estimated from the tie-breaking hash.
    """
    turn_counts_df = (
        hashed.groupBy("conv_id").count().filter(F.col("count") > segment_turns)
    )
    long_convs_df = materialize(
        turn_counts_df.select("conv_id", F.lit(True).alias("is_long"))
    )
    turn_bucket = F.expr(f"turn DIV {segment_turns}")
    bucket_window = Window.partitionBy("conv_id", turn_bucket)
    skewed_df = materialize(
        hashed.join(long_convs_df, "conv_id", "left_semi")
        .groupBy("conv_id", "turn")
        .agg(F.count("*").alias("ties"))
        .withColumn(
            "before", F.sum("ties").over(bucket_window.orderBy("turn")) - F.col("ties")
        )
        .withColumn("in_range", F.sum("ties").over(bucket_window))
        .filter(F.col("in_range") >= 2 * segment_turns)
    )
    approx_position = F.expr("coalesce(before + ties * (high / pow(2, 64) + 0.5), 0)")
    segment = F.struct(
        F.when(F.col("is_long"), turn_bucket).otherwise(0).alias("range"),
        F.floor(approx_position / segment_turns).alias("cut"),
    )

    def with_segment(turns_df: DataFrame) -> DataFrame:
        joined_df = turns_df.join(long_convs_df, "conv_id", "left").join(
            skewed_df, ["conv_id", "turn"], "left"
        )
        return joined_df.select(*turns_df.columns, segment.alias("segment"))

    return with_segment


@materialized
def _maximal_segments(hashed: DataFrame) -> DataFrame:
    """Return (conv_id, segment, part, n_copies) for conversations that are not a proper prefix.

    The rolling hash is the XOR of one term per turn, each a hash of its content and position.
    """
    counted_df = hashed.withColumn("turns", F.lit(1))
    numbered_df = _with_prefix_aggregates(
        counted_df, ["turns"], F.sum, lambda a, b: a + b
    )
    terms_df = materialize(
        numbered_df.withColumns(
            {f"{name}_term": F.xxhash64("turns_before", name) for name in HASH_COLUMNS}
        )
    )
    term_cols = [f"{name}_term" for name in HASH_COLUMNS]
    prefixes_df = (
        _with_prefix_aggregates(
            terms_df, term_cols, F.bit_xor, lambda a, b: a.bitwiseXOR(b)
        )
        .select(*(F.col(f"{name}_before").alias(name) for name in term_cols))
        .distinct()
    )
    maximal_df = (
        terms_df.groupBy("conv_id")
        .agg(*(F.bit_xor(name).alias(name) for name in term_cols))
        .groupBy(*term_cols)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(prefixes_df, term_cols, "left_anti")
    )
    part = F.row_number().over(Window.partitionBy("conv_id").orderBy("segment")) - 1
    segments_df = terms_df.select(*SEGMENT_KEYS).distinct().withColumn("part", part)
    return segments_df.join(maximal_df.drop(*term_cols), "conv_id")


def _with_prefix_aggregates(
    turns_df: DataFrame,
    value_cols: list[str],
    agg_func: Callable[[str], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``<name>_before`` for each column: ``agg_func`` over the conversation's preceding turns.

    Uses two windows: one within each segment and one over the per-segment aggregates.
    """

    def aggregate_preceding(
        name: str, partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(agg_func(name).over(window), F.lit(0))

    segment_totals_df = turns_df.groupBy(*SEGMENT_KEYS).agg(
        *(agg_func(name).alias(name) for name in value_cols)
    )
    segment_prefixes_df = segment_totals_df.select(
        *SEGMENT_KEYS,
        *(
            aggregate_preceding(name, ["conv_id"], ["segment"]).alias(f"{name}_before")
            for name in value_cols
        ),
    )
    return turns_df.join(segment_prefixes_df, SEGMENT_KEYS).withColumns(
        {
            f"{name}_before": merge_func(
                F.col(f"{name}_before"),
                aggregate_preceding(name, SEGMENT_KEYS, TURN_ORDER),
            )
            for name in value_cols
        }
    )


def _render_turn(turn: Column) -> Column:
    """Render a turn as ChatML. For assistant turns, ``trained_from`` is the header length."""
    role, content = (
        F.regexp_replace(turn[name], CHATML_MARKER_PATTERN, "< $1")
        for name in ("role", "text")
    )
    header = F.concat(F.lit(OPENING), F.translate(role, "\n", " "), F.lit("\n"))
    return F.struct(
        F.concat(header, content, F.lit(f"{CLOSING}\n")).alias("text"),
        F.when(turn["role"] == TRAINED_ROLE, F.length(header)).alias("trained_from"),
    )


def _trained_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start, end = (
            acc["at"] + offset
            for offset in (turn["trained_from"], F.length(turn["text"]))
        )
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), (end - 1).alias("end"))
        )
        spans = F.when(start.isNull(), acc["spans"]).otherwise(extended_spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    initial_value = F.expr(
        "struct(0 AS at, array()::array<struct<start: int, end: int>> AS spans)"
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]
