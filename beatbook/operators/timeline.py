"""Looking back and ahead along the events of a key.

A window over a whole key would send a busy key to one task, and a range join would pair all its events.
Here, a busy key's events at one instant are first counted together, windows only span one slice of time,
and a summary with one row per slice carries what is needed from slice to slice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from beatbook.functions.dates import to_wall_clock_seconds

# A key with more events than this is too busy for one window.
MAX_WINDOW_EVENTS = 200_000
# Busy keys are listed by hash bucket, which bounds the size of the list however many there are.
_KEY_BUCKETS = 2**20

_SPANS_PER_SLICE = 4
_LOOK_AHEAD_SLICE_SECONDS = 60


def _key_bucket(key: str) -> Column:
    return pmod(xxhash64(key), _KEY_BUCKETS).alias("_bucket")


def _find_hot_key_buckets(
    rows: DataFrame, key: str, max_window_events: int
) -> DataFrame:
    busy_keys = rows.groupBy(key).count().filter(col("count") > max_window_events)
    return broadcast(busy_keys.select(_key_bucket(key)).distinct())


def _count_prior_events(span_seconds: int, *partition: str) -> Column:
    """The events in the span before a row. Two running sums take linear time; a sliding frame doesn't."""
    timeline = Window.partitionBy(*partition).orderBy("_second")

    def more_than_ago(seconds: int) -> Column:
        frame = timeline.rangeBetween(Window.unboundedPreceding, -seconds - 1)
        return coalesce(F.sum("_events").over(frame), lit(0))

    return more_than_ago(0) - more_than_ago(span_seconds)


def _history(span_seconds: int, *partition: str) -> dict[str, Column]:
    """What precedes a row in its partition, where each row stands for ``_events`` events of one ``_kind``."""
    earlier = (
        Window.partitionBy(*partition)
        .orderBy("_second")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    same_kind = _count_prior_events(span_seconds, *partition, "_kind")
    return {
        "n_prior": _count_prior_events(span_seconds, *partition),
        "n_prior_same_kind": when(col("_kind.value").isNotNull(), same_kind).otherwise(
            0
        ),
        "_previous": F.max("_second").over(earlier),
    }


def _with_history_by_slices(
    events: DataFrame, key: str, span_seconds: int
) -> DataFrame:
    """Add the :func:`_history` of each event's key without ever holding that key in one task."""
    slice_seconds = _SPANS_PER_SLICE * span_seconds
    second = col("_second")
    instant = [key, "_second", "_kind"]
    home = floor(second / slice_seconds)
    reached = floor((second + span_seconds) / slice_seconds)
    instants = events.groupBy(*instant).agg(count("*").alias("_events"))

    # Each slice also gets the last span of the slice before it.
    sliced = instants.withColumn("_slice", explode(sequence(home, reached)))
    counted = sliced.withColumns(_history(span_seconds, key, "_slice")).filter(
        col("_slice") == home
    )

    # Taking the whole last instant keeps all columns in use, so that the shuffle of the instants is shared.
    last_instant = F.max(struct(second, "_kind", "_events"))
    slice_ends = instants.groupBy(key, home.alias("_slice")).agg(
        last_instant["_second"].alias("_end")
    )
    carried = slice_ends.withColumn(
        "_end", lag("_end").over(Window.partitionBy(key).orderBy("_slice"))
    )
    history = counted.join(carried, [key, "_slice"]).withColumn(
        "_previous", coalesce("_previous", "_end")
    )
    return events.join(history.drop("_events", "_slice", "_end"), instant)


def with_event_history(
    events: DataFrame,
    key: str,
    time: str,
    kind: str,
    span_seconds: int,
    max_window_events: int = MAX_WINDOW_EVENTS,
    census: DataFrame | None = None,
) -> DataFrame:
    """Describe the strictly earlier events of each event's key. Keys and times aren't null.

    Adds ``n_prior``, those at most ``span_seconds`` earlier; ``n_prior_same_kind``, those among them with
    the same non-null ``kind``; and ``seconds_since`` the latest one, however long ago. Times count in
    whole seconds.

    Keys of up to ``max_window_events`` events take one shuffle; only busier ones are sliced. To find those,
    the keys are counted in ``census`` if given, such as the raw table that the events come from.
    """
    bucket = _key_bucket(key)
    busy_buckets = _find_hot_key_buckets(
        events if census is None else census, key, max_window_events
    )

    # Wrapped in a struct, a null kind can be joined on.
    helpers = {
        "_bucket": bucket,
        "_second": to_wall_clock_seconds(col(time)),
        "_kind": struct(col(kind).alias("value")),
    }
    events = events.withColumns(helpers)
    quiet = events.join(busy_buckets, "_bucket", "left_anti").withColumn(
        "_events", lit(1)
    )
    quiet = quiet.withColumns(_history(span_seconds, key)).drop("_events")
    busy = _with_history_by_slices(
        events.join(busy_buckets, "_bucket", "left_semi"), key, span_seconds
    )
    seconds_since = col("_second") - col("_previous")
    return (
        quiet.unionByName(busy)
        .withColumn("seconds_since", seconds_since)
        .drop(*helpers, "_previous")
    )


def _asof_join_by_window(
    events: DataFrame, targets: DataFrame, key: str, time: str
) -> DataFrame:
    soonest = F.min("_target").over(Window.partitionBy(key).orderBy(desc(time)))
    marks = events.unionByName(targets, allowMissingColumns=True).withColumn(
        "upcoming", soonest
    )
    return marks.filter(col("_target").isNull()).drop("_target")


def _asof_join_by_slices(
    events: DataFrame, targets: DataFrame, key: str, time: str
) -> DataFrame:
    def soonest(*partition: str, order: str) -> Column:
        backwards = Window.partitionBy(*partition).orderBy(desc(order))
        return F.min("_target").over(
            backwards.rowsBetween(Window.unboundedPreceding, -1)
        )

    marks = targets.unionByName(events.select(key, time), allowMissingColumns=True)
    instants = marks.groupBy(key, time).agg(F.min("_target").alias("_target"))
    instants = instants.withColumn(
        "_slice", floor(to_wall_clock_seconds(col(time)) / _LOOK_AHEAD_SLICE_SECONDS)
    )

    slices = instants.groupBy(key, "_slice").agg(F.min("_target").alias("_target"))
    carried = slices.select(
        key, "_slice", soonest(key, order="_slice").alias("_beyond")
    )
    answers = (
        instants.withColumn("_later", soonest(key, "_slice", order=time))
        .join(carried, [key, "_slice"])
        .select(key, time, coalesce("_target", "_later", "_beyond").alias("upcoming"))
    )
    return events.join(answers, [key, time])


def asof_join_forward(
    events: DataFrame,
    targets: DataFrame,
    key: str,
    time: str,
    tie_break: str,
    max_window_events: int = MAX_WINDOW_EVENTS,
) -> DataFrame:
    """An as-of join: add the struct ``upcoming``, the key's first target at or after each event.

    It holds the target's ``time`` and ``tie_break``, of which the smaller wins at equal times, and is null
    where no target follows. Keys and times aren't null.

    The keys are counted first. Those of up to ``max_window_events`` rows take one shuffle; only busier ones are sliced.
    """
    sides = events, targets.select(key, time, struct(time, tie_break).alias("_target"))
    busy_buckets = _find_hot_key_buckets(
        events.select(key).union(targets.select(key)), key, max_window_events
    )
    if busy_buckets.isEmpty():
        return _asof_join_by_window(*sides, key, time)
    quiet, busy = (
        [
            side.select("*", _key_bucket(key))
            .join(busy_buckets, "_bucket", how)
            .drop("_bucket")
            for side in sides
        ]
        for how in ("left_anti", "left_semi")
    )
    return _asof_join_by_window(*quiet, key, time).unionByName(
        _asof_join_by_slices(*busy, key, time)
    )
