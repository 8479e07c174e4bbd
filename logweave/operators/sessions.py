"""Sessions of each visitor: a new session starts wherever the gap to the
visitor's previous event exceeds ``gap_seconds``.

A plain ``Window.partitionBy("id").orderBy(time)`` would sort every event of
a visitor in one task; a crawler holding a third of the log would then run
on one core.  Instead events are ordered only within (visitor, time chunk)
partitions.  Each chunk is cut into *pieces* at inner gaps, and the pieces --
at most one per chunk plus one per session -- are stitched per visitor in a
second, much smaller window.  The hot visitor's events are spread over as
many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timefmt import utc_date, window_start_seconds

DEFAULT_GAP_SECONDS = 1800
# Events are ordered within (visitor, chunk) partitions.  For sparse visitors the piece
# table has about one row per event whatever the chunk; for a hot visitor a short chunk
# keeps each partition small.
DEFAULT_CHUNK_SECONDS = 60


def _keyed(events: DataFrame, tie: str, chunk_seconds: int) -> DataFrame:
    return events.select(
        "id", "page", F.unix_micros("event_time").alias("_t"), F.col(tie).alias("_tie"),
        window_start_seconds("event_time", chunk_seconds).alias("_c"),
    )


def _within_chunk(events: DataFrame, tie: str, gap_seconds: int, chunk_seconds: int) -> DataFrame:
    """Events with ``_prev_t``/``_prev_page`` (previous event in the same chunk) and ``_piece``
    (number of inner gaps so far in the chunk)."""
    w = Window.partitionBy("id", "_c").orderBy("_t", "_tie")
    gap_us = int(gap_seconds) * 1_000_000
    keyed = _keyed(events, tie, chunk_seconds)
    return keyed.select(
        "*",
        F.lag("_t").over(w).alias("_prev_t"),
        F.lag("page").over(w).alias("_prev_page"),
    ).withColumn(
        "_piece",
        F.sum(F.when((F.col("_t") - F.col("_prev_t")) > gap_us, 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )


def _piece_pages(ordered: DataFrame) -> DataFrame:
    """One row per (visitor, chunk, piece, page): first and last event time and events.
    The input is already hash-partitioned by (visitor, chunk), so this needs no further shuffle."""
    return ordered.groupBy("id", "_c", "_piece", "page").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_n"),
    )


def _numbered_pieces(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """Pieces with their global ``session_no`` per visitor (a window over pieces, not events)."""
    gap_us = int(gap_seconds) * 1_000_000
    w = Window.partitionBy("id").orderBy("_c", "_piece")
    prev_end = F.lag("_end").over(w)
    new = F.when(prev_end.isNull() | ((F.col("_start") - prev_end) > gap_us), 1).otherwise(0)
    return pieces.withColumn("_new", new).withColumn(
        "session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )


def sessionize(events: DataFrame, tie: str = "line_id", gap_seconds: int = DEFAULT_GAP_SECONDS,
               chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Sessions per visitor: ``id, session_no, session_start, session_end, page_views, pages``.

    ``events`` needs ``id``, ``event_time``, ``page`` and the tie-break column ``tie``.
    Only the pieces' times pass through the per-visitor window; the session
    numbers are joined back to the pages.  Both sides of that join start from
    the same shuffled events, so Spark reads the events once.
    """
    sessions = session_pages(events, tie, gap_seconds, chunk_seconds).groupBy("id", "session_no").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("page_views"),
        F.countDistinct("page").alias("pages"),
    )
    return sessions.select(
        "id", "session_no",
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        F.col("page_views").cast("bigint").alias("page_views"),
        F.col("pages").cast("bigint").alias("pages"),
    )


def _piece_numbers(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    return _numbered_pieces(pieces, gap_seconds).select(
        F.col("id").alias("_id"), F.col("_c").alias("_chunk"), F.col("_piece").alias("_part"), "session_no")


def _same_piece() -> Column:
    # A plain comparison of the chunks would filter the events of one side only, and they would be read once for each side.
    return (F.col("id").eqNullSafe(F.col("_id")) & F.col("_c").eqNullSafe(F.col("_chunk"))
            & (F.col("_piece") == F.col("_part")))


def session_pages(events: DataFrame, tie: str = "line_id", gap_seconds: int = DEFAULT_GAP_SECONDS,
                  chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """The pages of each session: ``id, session_no, page``, once or more each, with the times and number of views of that part."""
    pages = _piece_pages(_within_chunk(events, tie, gap_seconds, chunk_seconds))
    pieces = pages.groupBy("id", "_c", "_piece").agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"))
    return pages.join(_piece_numbers(pieces, gap_seconds), _same_piece()).select("id", "session_no", "page", "_start", "_end", "_n")


def funnel(events: DataFrame, pages: Sequence[str], tie: str = "line_id", gap_seconds: int = DEFAULT_GAP_SECONDS,
           chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``step, page, sessions, share``: how many sessions view ``pages`` in this order, other views between them allowed.

    Each piece of a session is reduced to a small table: a session that enters
    the piece after step ``i`` leaves it after step ``table[i]``.  The tables are
    chained, first within days and then over the session, so a long session
    needs no task of its own.  There is a row for every step, also without any
    session; ``share`` compares with the first step and is null if nobody took it.
    """
    steps = len(pages)
    ordered = _within_chunk(events, tie, gap_seconds, chunk_seconds)
    pieces = ordered.groupBy("id", "_c", "_piece").agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"))

    # reached[i, j]: the first moment at which a session that entered after step i has taken step j.
    moment, piece = F.struct("_t", "_tie"), Window.partitionBy("id", "_c", "_piece")
    views = ordered.where(F.col("page").isin(list(pages))).select("id", "_c", "_piece", "_t", "_tie", "page")
    for step in range(1, steps + 1):
        on_page = F.col("page") == pages[step - 1]
        views = views.select("*", *[
            F.min(F.when(on_page if start == step - 1 else on_page & (moment > F.col(f"_r{start}_{step - 1}")), moment)).over(piece)
            .alias(f"_r{start}_{step}") for start in range(step)])
    left_after = F.array(*[
        F.coalesce(*[F.when(F.first(f"_r{start}_{step}").isNotNull(), step) for step in range(steps, start, -1)], F.lit(start))
        for start in range(steps)], F.lit(steps))
    tables = views.groupBy("id", "_c", "_piece").agg(left_after.alias("_table"))
    tables = tables.join(_piece_numbers(pieces, gap_seconds), _same_piece())

    def chained(part: Column | str, *keys: Column | str) -> DataFrame:
        in_order = F.array_sort(F.collect_list(F.struct(part, "_piece", "_table")))
        whole = F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda start: F.aggregate(
            in_order, start, lambda at, table: F.element_at(table["_table"], at + 1)))
        return tables.groupBy("id", "session_no", *keys).agg(whole.alias("_table"))

    tables = chained("_c", F.floor(F.col("_c") / 86400).alias("_day")).withColumn("_piece", F.lit(0))
    reached = F.element_at("_table", 1)
    counts = chained("_day").agg(F.array(*[F.count(F.when(reached >= step, 1)) for step in range(1, steps + 1)]).alias("_counts"))
    named = F.arrays_zip(F.sequence(F.lit(1), F.lit(steps)).alias("step"), F.array(*map(F.lit, pages)).alias("page"), F.col("_counts").alias("sessions"))
    return counts.select(F.inline(named), "_counts").select(
        "step", "page", "sessions", (F.col("sessions") / F.nullif(F.col("_counts")[0], F.lit(0))).alias("share"))


def page_transitions(events: DataFrame, tie: str = "line_id", gap_seconds: int = DEFAULT_GAP_SECONDS,
                     chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Counts of direct moves ``from_page -> to_page`` between consecutive events of one session.

    1. Per (visitor, chunk), each event gets the previous event of the chunk.
    2. Events collapse to (visitor, chunk, from, to) counts, keeping the first
       and last event -- no shuffle, the rows are already partitioned by
       (visitor, chunk).
    3. Moves inside a chunk go straight to the sum per (from, to).
    4. Each chunk's first and last event are ordered per visitor, which adds
       the move from one chunk to the next, when within the gap.

    Steps 3 and 4 share the shuffled events of step 1, so these are read once.
    """
    gap_us = int(gap_seconds) * 1_000_000
    w = Window.partitionBy("id", "_c").orderBy("_t", "_tie")
    ordered = _keyed(events, tie, chunk_seconds).select(
        "*", F.lag("_t").over(w).alias("_prev_t"), F.lag("page").over(w).alias("_prev_page"),
    )
    inner = F.col("_prev_t").isNotNull() & ((F.col("_t") - F.col("_prev_t")) <= gap_us)
    point = F.struct("_t", "_tie", "page")
    pairs = ordered.groupBy(
        "id", "_c", inner.alias("_inner"), F.col("_prev_page").alias("_from"), F.col("page").alias("_to")
    ).agg(F.count(F.lit(1)).alias("_n"), F.min(point).alias("_first"), F.max(point).alias("_last"))
    inside = pairs.filter("_inner").select("_from", "_to", "_n")
    chunks = pairs.groupBy("id", "_c").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    across = chunks.select("_first", F.lag("_last").over(Window.partitionBy("id").orderBy("_c")).alias("_before"))
    across = across.filter((F.col("_first._t") - F.col("_before._t")) <= gap_us).select(
        F.col("_before.page").alias("_from"), F.col("_first.page").alias("_to"), F.lit(1).cast("bigint").alias("_n"))
    return inside.unionByName(across).groupBy(F.col("_from").alias("from_page"), F.col("_to").alias("to_page")).agg(
        F.sum("_n").cast("bigint").alias("transitions")
    )


def sessions_by_day(sessions: DataFrame) -> DataFrame:
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0)
    return sessions.groupBy(utc_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(length).alias("mean_seconds"),
        F.avg("page_views").alias("mean_views"),
        (F.count(F.when(F.col("page_views") == 1, 1)) / F.count(F.lit(1))).alias("single_view_share"),
    )
