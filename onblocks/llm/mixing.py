"""Mix sources to target weights with proportionate-fair scheduling, using only DataFrame operations.

Each source is shuffled and split into blocks. For a source with weight share w, block k (zero-based) is released at
slot floor(k / w) and due before slot ceil((k + 1) / w). Each slot goes to the released block with the earliest
deadline, which keeps every source less than one block from its target after any number of slots (Baruah et al., 1996).

Weights are integers of any size, so the schedule repeats with a period equal to their sum. One period is computed in
parallel over intervals of slots (Dekel and Sahni, 1983), and every block's slot is derived from it arithmetically.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_min,
    arrays_zip,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from onblocks.errors import JobError
from onblocks.llm.corpus import materialize, get_shuffle_partitions
from onblocks.operators.joins import broadcast_if_small

BLOCK_ROWS = 4

# These only affect how work is split: child intervals per parent interval, and blocks generated per source chunk.
_PARTS = 128
_BLOCKS_AT_ONCE = 1024

# Skew threshold: rows with the same key are ranked by multiple tasks if they exceed both this and one task's share.
_TIED_ROWS = 2**18

SCHEDULE_COLUMNS = (
    "target_share",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)


def build_fixed_weights(
    spark: SparkSession, weights: Mapping[str | None, int]
) -> DataFrame:
    """Build a weights DataFrame from a mapping of source to integer weight. None covers all unlisted sources."""
    rows = [
        struct(lit(source).cast("string"), lit(weight))
        for source, weight in weights.items()
    ]
    return spark.range(1).select(inline(array(*rows))).toDF("source", "weight")


def compute_capped_weights(
    documents: DataFrame, max_share: float = 0.05, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute weights proportional to source size, capping each source at `max_share` of all input rows.

    If there are too few sources for that, the cap is an equal share. Sources smaller than a block are pooled with the
    null source, unless it exceeds the cap. A weight is the number of blocks needed for a source's quota, so a source
    within the cap has all its rows in the mixture. Its last block may be partial.
    """
    source_counts = materialize(
        documents.groupBy(col("source").cast("string").alias("source")).count()
    )
    null_count = F.sum(when(col("source").isNull(), col("count")))
    n_rows, n_sources, n_null_rows = (
        source_counts.agg(F.sum("count"), F.count("*"), null_count).fillna(0).first()
    )
    row_cap = max(int(n_rows * max_share), -(-n_rows // max(n_sources, 1)))
    quotas = source_counts.withColumn("quota", least("count", lit(row_cap)))
    keep_separate = (col("count") >= block_rows) | lit(n_null_rows > row_cap)
    pooled = quotas.groupBy(when(keep_separate, col("source")).alias("source"))
    return pooled.agg(_blocks(F.sum("quota"), block_rows).alias("weight"))


def interleave_sources(
    documents: DataFrame,
    weights: DataFrame,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
    key: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add SCHEDULE_COLUMNS to every row. Filter on `in_mix` and sort by `position` to get the mixture.

    `weights` has a `source` and an integer `weight`; its null source row, if any, covers all unlisted sources. The
    mixture ends at the first slot whose source is exhausted. Later rows keep their slots, allowing a longer mixture
    that deviates from the target weights. Rows without a positive weight get nulls and are excluded from the mixture.
    A partial block leaves its trailing positions unused.

    Within a source, rows are ordered by a hash of the seed and the nullable `key` columns, regardless of partitioning.
    Duplicate rows get consecutive ranks. All input columns are preserved, but any in SCHEDULE_COLUMNS are overwritten.
    """
    if block_rows < 1:
        raise JobError("a block needs a row at least")
    streams, period, default_stream = _build_source_streams(weights)
    lookup = broadcast_if_small(streams)

    # Range-partition each source's sort order into buckets, so that no single task ranks a whole large source.
    sort_hash = shiftrightunsigned(xxhash64(lit(seed), *key), 1)
    bucket = shiftright(
        shiftright("lot", 32) * (8 * get_shuffle_partitions(documents.sparkSession)), 31
    )
    rows = documents.drop(*SCHEDULE_COLUMNS).select(
        col("source").cast("string").alias("source"),
        sort_hash.alias("lot"),
        struct("*").alias("row"),
    )
    rows = rows.join(lookup.select("source", "stream"), "source", "left").select(
        coalesce("stream", lit(default_stream)).alias("stream"),
        bucket.alias("bucket"),
        "lot",
        "row",
    )
    buckets = _bucket_counts(rows)
    n_rows, max_bucket_rows = (
        buckets.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    skew_threshold = max(
        _TIED_ROWS, n_rows // get_shuffle_partitions(documents.sparkSession)
    )
    if max_bucket_rows > skew_threshold:
        rows = _split_skewed_buckets(rows, skew_threshold)
        buckets = _bucket_counts(rows)

    stream_counts = streams.join(
        buckets.groupBy("stream").agg(F.sum("count").alias("count")), "stream", "left"
    )
    stream_ends = stream_counts.withColumn(
        "block", _blocks(coalesce("count", lit(0)), block_rows)
    )
    max_deadline = (
        stream_ends.agg(
            F.max(_deadline_slot(col("block"), col("weight"), period))
        ).first()[0]
        or 0
    )
    schedule = broadcast_if_small(
        materialize(_build_edf_schedule(streams, period, min(max_deadline, period)))
    )
    end_slot = (
        _with_slot(stream_ends.select("stream", "block"), lookup, schedule, period)
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )

    bucket_window = Window.partitionBy("stream", "bucket").orderBy(
        "lot", col("row")[key[0]]
    )
    ranked = rows.join(buckets, ["stream", "bucket"])
    ranked = ranked.select(
        "stream",
        "row",
        (col("before") + row_number().over(bucket_window) - 1).alias("rank"),
    )
    block = when(col("stream") >= 0, _int_divide(col("rank"), lit(block_rows)))
    return _with_slot(
        ranked.withColumn("block", block), lookup, schedule, period
    ).select(
        "row.*",
        (col("weight") / max(period, 1)).alias("target_share"),
        "block",
        _release_slot(col("block"), col("weight"), period).alias("release"),
        _deadline_slot(col("block"), col("weight"), period).alias("deadline"),
        "slot",
        (col("slot") * block_rows + col("rank") % block_rows).alias("position"),
        coalesce(col("slot") < end_slot, lit(False)).alias("in_mix"),
    )


def build_mixture(
    documents: DataFrame,
    weights: DataFrame,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows in the mixture, sorted by position, with SCHEDULE_COLUMNS added."""
    return (
        interleave_sources(documents, weights, block_rows, seed)
        .where("in_mix")
        .orderBy("position")
    )


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _widen_integer(value: Column) -> Column:
    """Cast an integer to decimal so that multiplying it by another integer cannot overflow."""
    return value.cast("decimal(19, 0)")


def _blocks(rows: Column, block_rows: int) -> Column:
    return _int_divide(rows + block_rows - 1, lit(block_rows))


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return _int_divide(_widen_integer(block) * period, weight)


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return _int_divide(_widen_integer(block + 1) * period + weight - 1, weight)


def _bucket_counts(rows: DataFrame) -> DataFrame:
    """Count rows per stream and bucket. `before` is the number of rows in the stream's preceding buckets."""
    row_offset = F.sum("count").over(
        Window.partitionBy("stream").orderBy("bucket")
    ) - col("count")
    return materialize(
        rows.groupBy("stream", "bucket").count().withColumn("before", row_offset)
    )


def _split_skewed_buckets(rows: DataFrame, threshold: int) -> DataFrame:
    """Split buckets around hot keys (`lot` hashes with over `threshold` rows), salting each by input partition ID.

    Hash order is preserved. The threshold is at least one task's share of rows, so there are fewer hot keys than tasks.
    """
    hot_keys = (
        rows.groupBy("stream", "bucket", "lot").count().where(col("count") > threshold)
    )
    hot_keys = materialize(
        hot_keys.groupBy("stream", "bucket").agg(collect_list("lot").alias("hot"))
    )
    n_preceding = size(F.filter("hot", lambda hot_key: hot_key < col("lot")))
    # Nulls sort first, so unsalted rows with a smaller hash precede the hot key's salted buckets.
    salt = when(array_contains("hot", col("lot")), spark_partition_id())
    bucket = struct("bucket", n_preceding.alias("passed"), salt.alias("part"))
    with_hot_keys = rows.join(broadcast(hot_keys), ["stream", "bucket"], "left")
    return materialize(with_hot_keys.withColumn("bucket", bucket).drop("hot"))


def _build_source_streams(weights: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the weighted sources with `stream` IDs, the period, and the stream for unlisted sources (-1 if none)."""
    source_weights = weights.where(col("weight") > 0).groupBy(
        col("source").cast("string").alias("source")
    )
    source_weights = materialize(source_weights.agg(F.sum("weight").alias("weight")))
    period, n_fractional, n_null_sources = source_weights.agg(
        F.sum("weight"),
        count_if(col("weight") % 1 != 0),
        count_if(col("source").isNull()),
    ).first()
    if n_fractional:
        raise JobError("weights must be whole numbers")
    sorted_sources = source_weights.agg(
        sort_array(collect_list(struct("source", "weight"))).alias("all")
    )
    indexed = sorted_sources.select(posexplode("all").alias("stream", "entry"))
    streams = indexed.select(
        "stream", "entry.source", col("entry.weight").cast("long").alias("weight")
    )
    # Nulls sort first, so the null source, if present, is stream 0.
    return materialize(streams), int(period or 0), 0 if n_null_sources else -1


def _build_edf_schedule(streams: DataFrame, period: int, n_slots: int) -> DataFrame:
    """Build an earliest-deadline-first schedule: the `stream` and deadline (`due`) for each `offset` below `n_slots`.

    Each block is encoded as one integer that sorts by deadline, then by stream, so ties are broken by source name.
    """
    spark = streams.sparkSession
    n_streams = max(streams.count(), 1)
    weight = col("weight")
    last_block = _int_divide(_widen_integer(weight) * n_slots - 1, lit(max(period, 1)))
    chunks = streams.withColumn(
        "first", explode(sequence(lit(0), last_block, lit(_BLOCKS_AT_ONCE)))
    )
    block_idx = explode(
        sequence("first", least(col("first") + _BLOCKS_AT_ONCE - 1, last_block))
    )
    stream_blocks = chunks.repartition(get_shuffle_partitions(spark)).withColumn(
        "turn", block_idx
    )
    encoded_blocks = stream_blocks.select(
        _release_slot(col("turn"), weight, period).alias("stretch"),
        (_deadline_slot(col("turn"), weight, period) * n_streams + col("stream")).alias(
            "block"
        ),
    )
    slots = encoded_blocks.unionByName(
        spark.range(n_slots).toDF("stretch"), allowMissingColumns=True
    ).groupBy("stretch")
    slots = slots.agg(sort_array(collect_list("block")).alias("released")).select(
        "stretch",
        lit(1).cast("long").alias("free"),
        F.slice("released", 1, 1).alias("rivals"),
        _drop_first(col("released"), lit(1)).alias("deferred"),
    )
    scheduled_block = array_min(concat("waiting", "rivals"))
    return _build_interval_queues(slots, 1, n_slots, n_streams).select(
        col("stretch").alias("offset"),
        (scheduled_block % n_streams).cast("int").alias("stream"),
        _int_divide(scheduled_block, lit(n_streams)).alias("due"),
    )


def _build_interval_queues(
    intervals: DataFrame, length: int, n_slots: int, n_streams: int
) -> DataFrame:
    """Return the `rivals` and incoming `waiting` queue of each `length`-slot interval, identified by `stretch`.

    Blocks both released and due within an interval are always scheduled there, leaving some `free` slots. Of its other
    blocks, the `deferred` ones would not fit even with an empty queue. The rest (`rivals`) compete with queued blocks
    for the free slots, earliest deadline first. Adjacent intervals merge into a parent with the same structure, so
    queues are propagated top-down from the longest intervals to the shortest. A queue holds at most one block per
    stream and is truncated to the number of blocks its interval could schedule.
    """
    parent_id = _int_divide(col("stretch"), lit(_PARTS)).alias("stretch")
    parents = intervals.select(
        parent_id, struct("stretch", "free", "rivals", "deferred").alias("part")
    ).groupBy("stretch")
    parents = parents.agg(sort_array(collect_list("part")).alias("parts"))
    if length * _PARTS >= n_slots:
        parents = parents.withColumn("waiting", array().cast("array<long>"))
    else:
        parents = materialize(parents)
        parent_queues = _build_interval_queues(
            _merge_intervals(parents, length * _PARTS, n_slots, n_streams),
            length * _PARTS,
            n_slots,
            n_streams,
        )
        parents = parents.join(parent_queues.select("stretch", "waiting"), "stretch")

    def propagate_queue(acc: Column, child: Column) -> Column:
        queues = array_append(
            acc["queues"], F.slice(acc["queue"], 1, min(length, n_streams))
        )
        return struct(
            _advance_queue(acc["queue"], child).alias("queue"), queues.alias("queues")
        )

    initial_state = struct(
        col("waiting").alias("queue"),
        array().cast("array<array<long>>").alias("queues"),
    )
    child_queues = parents.select(
        "parts",
        aggregate("parts", initial_state, propagate_queue)["queues"].alias("waiting"),
    )
    return child_queues.select(inline(arrays_zip("parts", "waiting"))).select(
        "parts.stretch", "parts.rivals", "waiting"
    )


def _merge_intervals(
    parents: DataFrame, length: int, n_slots: int, n_streams: int
) -> DataFrame:
    """Merge each row's child intervals (`parts`) into a single interval of `length` slots."""
    end_slot = least((col("stretch") + 1) * length, lit(n_slots))
    blocks = flatten(concat("parts.rivals", "parts.deferred"))
    free_slots = aggregate("parts.free", lit(0).cast("long"), lambda acc, x: acc + x)
    merged = parents.select(
        "stretch",
        (free_slots - size(blocks)).alias("free"),
        F.filter(blocks, lambda block: block >= (end_slot + 1) * n_streams).alias(
            "due_later"
        ),
        aggregate("parts", array().cast("array<long>"), _advance_queue).alias(
            "deferred"
        ),
    )
    candidates = array_except("due_later", "deferred").alias("rivals")
    return merged.select(
        "stretch",
        (col("free") + size("due_later")).alias("free"),
        candidates,
        "deferred",
    )


def _advance_queue(queue: Column, stretch: Column) -> Column:
    """Return the blocks still queued after an interval, sorted by deadline, given its incoming `queue`."""
    unscheduled = _drop_first(
        sort_array(concat(queue, stretch["rivals"])), stretch["free"]
    )
    return sort_array(concat(unscheduled, stretch["deferred"]))


def _drop_first(blocks: Column, count: Column) -> Column:
    # Wrap `blocks` in a single-element array so that it is evaluated once, however often it is referenced.
    return transform(
        array(blocks), lambda arr: F.slice(arr, count.cast("int") + 1, size(arr))
    )[0]


def _with_slot(
    blocks: DataFrame, streams: DataFrame, schedule: DataFrame, period: int
) -> DataFrame:
    weighted = blocks.join(streams.select("stream", "weight"), "stream", "left")
    deadline = _deadline_slot(col("block") % col("weight"), col("weight"), period)
    scheduled = weighted.withColumn("due", deadline).join(
        schedule, ["stream", "due"], "left"
    )
    return scheduled.withColumn(
        "slot", _int_divide(col("block"), col("weight")) * period + col("offset")
    )
