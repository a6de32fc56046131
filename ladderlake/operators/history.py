"""Type-2 history of price levels: seeding, rebuilding and merging versions.

The history rule, per level (ticker, side, numeric price) with open version
``o`` (the seed) and update rows ``u`` walked by ascending update id:

* rows with ``u.id <= o.id`` are dropped (a stale update never touches history);
* a row opens a version when its quantity differs from the last kept one (the
  seed counts as kept); an unchanged quantity opens nothing;
* each kept row is valid from its event time to the next kept row's event time,
  the last one stays open; the seed closes at the first kept row's event time;
* a level without a seed keeps all its rows, old ids included.

Because a dropped-as-unchanged row always repeats the last kept quantity,
"differs from the last kept" equals "differs from the previous row", so the
rule is a ``lag`` filter followed by a ``lead`` over the kept rows.

Skew.  One level may hold a large share of all updates (levels near the mid
price change most).  The ordered window is therefore taken per (level, chunk),
where a hot level is cut into contiguous id ranges of about ``target_rows``
rows each; a small per-chunk summary, ordered by chunk, carries the previous
quantity and the next kept row across chunk borders.  Cold levels are one chunk,
which has no borders and needs no summary.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.schemas import BOOK_COLUMNS, HISTORY_COLUMNS, LEVEL_KEY
from ladderlake.settings import materialize, open_end

# Rows per (level, chunk) window partition before a level is split.
TARGET_ROWS_PER_CHUNK = 1_000_000


def _min_struct_where(cond: Column, *fields: Column) -> Column:
    return F.min(F.when(cond, F.struct(*fields)))


def version_chain(rows: DataFrame, target_rows: int = TARGET_ROWS_PER_CHUNK, stored_input: bool = False) -> DataFrame:
    """Apply the history rule to seeds and update rows of many levels at once.

    ``rows`` has the level key, ``last_update_id``, ``quantity``, ``from_ts`` (the
    seed's start or the update's event time), ``is_seed`` and any payload.  A level
    has at most one seed, and update ids are unique per level.

    Returns the kept rows (every seed and every version-opening update) with
    ``scd_to_date`` (next kept row's ``from_ts`` or the open marker) and
    ``next_update_id`` (that row's id, null when open).  The input is read by
    several branches, so it is materialized first unless ``stored_input`` says
    it already comes straight from stored tables.
    """
    key = LEVEL_KEY
    if not stored_input:
        rows = materialize(rows)
    stats = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("last_update_id").alias("_min_id"),
        F.max("last_update_id").alias("_max_id"),
        F.max(F.when(F.col("is_seed"), F.col("last_update_id"))).alias("_seed_id"),
    )
    r = rows.join(stats, key, "inner")
    r = r.where(F.col("is_seed") | F.col("_seed_id").isNull() | (F.col("last_update_id") > F.col("_seed_id")))
    n_chunks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(float(target_rows))))
    span = (F.col("_max_id") - F.col("_min_id") + F.lit(1)).cast("double")
    offset = (F.col("last_update_id") - F.col("_min_id")).cast("double")
    chunk = F.when(n_chunks <= 1, F.lit(0)).otherwise(F.floor(offset * n_chunks / span)).cast("bigint")
    r = r.withColumn("_chunk", chunk).withColumn("_split", n_chunks > 1).drop("_n", "_min_id", "_max_id", "_seed_id")

    part = key + ["_chunk"]
    w = Window.partitionBy(*part).orderBy("last_update_id")
    r = r.withColumn("_rn", F.row_number().over(w)).withColumn("_before", F.lag("quantity").over(w))
    # Rows that repeat the quantity before them go at once: the next row in the same order is then the next kept one.
    r = r.where((F.col("_rn") == 1) | (F.col("quantity") != F.col("_before"))).drop("_before")
    r = r.withColumn("_next_local", F.lead(F.struct(F.col("last_update_id").alias("id"), F.col("from_ts").alias("ts"))).over(w))

    # Only levels of several chunks have borders to stitch.
    summary = r.where("_split").groupBy(*part).agg(
        F.min(F.struct("last_update_id", "quantity", "from_ts")).alias("_first"),
        F.max(F.struct("last_update_id", "quantity")).alias("_last"),
        _min_struct_where(F.col("_rn") > 1, F.col("last_update_id").alias("id"), F.col("from_ts").alias("ts"))
        .alias("_first_inner"),
    )
    sw = Window.partitionBy(*key).orderBy("_chunk")
    later = Window.partitionBy(*key).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    prev_last_q = F.lag(F.col("_last.quantity")).over(sw)
    summary = summary.withColumn(
        "_first_kept", prev_last_q.isNull() | (F.col("_first.quantity") != prev_last_q)
    )
    chunk_next = F.when(
        F.col("_first_kept"),
        F.struct(F.col("_first.last_update_id").alias("id"), F.col("_first.from_ts").alias("ts")),
    ).otherwise(F.col("_first_inner"))
    summary = summary.withColumn("_chunk_next", chunk_next).select(
        *part, "_first_kept",
        F.last("_chunk_next", ignorenulls=True).over(later).alias("_next_chunk"),
    )
    j = r.join(summary, part, "left")
    nxt = F.coalesce(F.col("_next_local"), F.col("_next_chunk"))
    out = j.where((F.col("_rn") > 1) | ~F.col("_split") | F.col("_first_kept"))
    out = out.withColumn("scd_to_date", F.coalesce(nxt["ts"], open_end())).withColumn("next_update_id", nxt["id"])
    return out.drop("_chunk", "_split", "_rn", "_next_local", "_first_kept", "_next_chunk")


def choose_open_seeds(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stored history into (seeds, rest).

    The seed of a level is its open version; when a dirty history holds several,
    the greatest update id, then the latest receive time (then any tie-break).
    Everything else, including other open versions, is ``rest`` and is kept as
    stored.  The ranking runs over open versions only: one or a few per level.
    """
    h = history.withColumn("_open", F.col("scd_to_date") == open_end())
    opened = h.where(F.col("_open"))
    w = Window.partitionBy(*LEVEL_KEY).orderBy(
        F.col("last_update_id").desc(), F.col("recv_ts").desc(), F.col("scd_from_date").desc(),
        F.col("quantity_text"), F.col("price_text"),
    )
    ranked = opened.withColumn("_rank", F.row_number().over(w))
    seeds = ranked.where(F.col("_rank") == 1).drop("_rank", "_open")
    rest = ranked.where(F.col("_rank") > 1).drop("_rank", "_open").unionByName(
        h.where(~F.col("_open")).drop("_open")
    )
    return seeds, rest


def chain_rows(seeds: DataFrame, updates: DataFrame, notes: tuple[str, ...] = ()) -> DataFrame:
    """Open versions and update rows as rows of one kind, told apart by ``is_seed``; updates keep their text columns ``notes``."""
    s = seeds.select(*HISTORY_COLUMNS, F.col("scd_from_date").alias("from_ts"), F.lit(True).alias("is_seed"),
                     *[F.lit(None).cast("string").alias(c) for c in notes])
    u = updates.select(
        *BOOK_COLUMNS, *notes,
        F.col("event_ts").alias("scd_from_date"),
        F.lit(None).cast("timestamp").alias("scd_to_date"),
        F.col("event_ts").alias("from_ts"),
        F.lit(False).alias("is_seed"),
    )
    return s.unionByName(u)


def merge_batch(seeds: DataFrame, updates: DataFrame, target_rows: int = TARGET_ROWS_PER_CHUNK,
                stored_input: bool = False) -> DataFrame:
    """Run one batch of update rows against open seeds.

    Returns kept rows in history columns plus ``is_seed`` and ``next_update_id``:
    seeds carry their (possibly new) end, updates are the versions they open.
    """
    chain = version_chain(chain_rows(seeds, updates), target_rows, stored_input)
    return chain.select(*HISTORY_COLUMNS[:-1], "scd_to_date", "is_seed", "next_update_id")


def merge_in_load_order(rows: DataFrame) -> DataFrame:
    """Merge files into open versions one at a time, in name order, however many there are.

    ``rows`` are :func:`chain_rows` with ``file_name``.  An update opens a version when its id is above that of its
    level's open version and its quantity differs.  Ids may go back from file to file, so what an update does depends on
    all that its level took before.  Each level is therefore read once in load order, and only its open version is held
    in memory.

    Returns all rows with ``opens`` (a seed or a version), ``closes`` (it ended the version before it) and the versions'
    ``scd_to_date``.
    """
    order = [F.desc("is_seed"), "file_name", "last_update_id"]
    first = F.row_number().over(Window.partitionBy(*LEVEL_KEY).orderBy(*order)) == 1
    rows = rows.withColumn("_first", first).withColumn("_units", (F.col("quantity") * 100_000_000).cast("bigint")).withColumn(
        "opens", F.lit(False))
    end, opens_at = rows.columns.index("scd_to_date"), rows.columns.index("opens")

    def merge(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        last = open_id = open_units = None
        for batch in batches:
            opens = []
            for first, update_id, units in zip(*[batch.column(c).to_pylist() for c in ("_first", "last_update_id", "_units")]):
                opens.append(first or (update_id > open_id and units != open_units))
                if opens[-1]:
                    open_id, open_units = update_id, units
            opens = pa.array(opens, pa.bool_())
            yield batch.filter(pc.invert(opens))
            versions = pa.Table.from_batches([batch.filter(opens)])
            versions = versions.set_column(opens_at, versions.field(opens_at), pa.array([True] * len(versions), pa.bool_()))
            if last is not None:
                versions = pa.concat_tables([last, versions])
            if len(versions) > 1:  # each ends with the next one of its level, so the last has to wait
                following = versions.slice(1)
                ends = pc.if_else(following["_first"], pa.scalar(None, following["from_ts"].type), following["from_ts"])
                yield from versions.slice(0, len(versions) - 1).set_column(end, versions.field(end), ends).combine_chunks().to_batches()
            last = versions.slice(max(0, len(versions) - 1)) if len(versions) else None
        if last is not None:
            yield from last.set_column(end, last.field(end), pa.nulls(len(last), last["from_ts"].type)).combine_chunks().to_batches()

    merged = rows.sortWithinPartitions(*LEVEL_KEY, *order).mapInArrow(merge, rows.schema)
    return merged.select(*HISTORY_COLUMNS[:-1], F.coalesce("scd_to_date", open_end()).alias("scd_to_date"), "file_name", "is_seed",
                         "opens", (F.col("opens") & ~F.col("_first")).alias("closes"))


def merge_history(history: DataFrame, updates: DataFrame, target_rows: int = TARGET_ROWS_PER_CHUNK) -> DataFrame:
    """Merge one batch of update rows into a stored history.

    Every stored row is returned (seeds with their new end) plus the new versions.
    """
    seeds, rest = choose_open_seeds(history)
    merged = merge_batch(seeds, updates, target_rows)
    return rest.select(*HISTORY_COLUMNS).unionByName(merged.select(*HISTORY_COLUMNS))


def closed_versions(merged: DataFrame) -> DataFrame:
    """Seeds that the batch closed, with their new end (from :func:`merge_batch`)."""
    return merged.where(F.col("is_seed") & (F.col("scd_to_date") != open_end()))


def opened_versions(merged: DataFrame) -> DataFrame:
    """Versions the batch opened (from :func:`merge_batch`)."""
    return merged.where(~F.col("is_seed"))


def build_history(seeds: DataFrame, updates: DataFrame, target_rows: int = TARGET_ROWS_PER_CHUNK) -> DataFrame:
    """Rebuild every version from seed versions and all update rows at once."""
    return merge_batch(seeds, updates, target_rows).select(*HISTORY_COLUMNS)


def merge_counts(merged: DataFrame) -> DataFrame:
    """Versions opened and closed per ticker, side and update id of a merge.

    A closed seed counts under the id of the update that closed it.
    """
    opened = opened_versions(merged).select("ticker", "side", F.col("last_update_id").alias("update_id"),
                                            F.lit(1).alias("o"), F.lit(0).alias("c"))
    closed = closed_versions(merged).select("ticker", "side", F.col("next_update_id").alias("update_id"),
                                            F.lit(0).alias("o"), F.lit(1).alias("c"))
    both = opened.unionByName(closed)
    return both.groupBy("ticker", "side", "update_id").agg(
        F.sum("o").cast("bigint").alias("opened"), F.sum("c").cast("bigint").alias("closed")
    ).where((F.col("opened") + F.col("closed")) > 0)


def backfill_history(history: DataFrame, updates: DataFrame, target_rows: int = TARGET_ROWS_PER_CHUNK) -> DataFrame:
    """Insert update rows into a stored history where their ids belong, late ones included.

    A merge only goes on from the open version of a level, so an update with a lower id leaves
    no trace.  Here stored versions and updates of a level are ordered together by id, and the history
    rule runs over all of them: a late update splits the version in force at its id, and a version
    that no longer changes the quantity disappears.  A stored version wins over an update of its id;
    updates below a version that came from a snapshot (no event time) are part of it already.

    Returns the history columns and ``source`` ('stored' or 'update').
    """
    rest = [c for c in HISTORY_COLUMNS if c not in (*LEVEL_KEY, "last_update_id", "recv_ts", "quantity", "scd_from_date")]
    order = F.struct("_stored", "recv_ts", "quantity", "scd_from_date", *rest)
    rows = history.select(*HISTORY_COLUMNS, F.lit(True).alias("_stored")).unionByName(
        updates.select(*BOOK_COLUMNS, F.col("event_ts").alias("scd_from_date"),
                       F.lit(None).cast("timestamp").alias("scd_to_date"), F.lit(False).alias("_stored")))
    one = materialize(rows.groupBy(*LEVEL_KEY, "last_update_id").agg(F.max(order).alias("_r")).select(
        *LEVEL_KEY, "last_update_id", "_r.*"))
    snapshot = one.where("_stored and event_ts is null").groupBy(*LEVEL_KEY).agg(F.max("last_update_id").alias("_snapshot"))
    known = one.join(snapshot, LEVEL_KEY, "left").where(
        F.col("_stored") | F.col("_snapshot").isNull() | (F.col("last_update_id") > F.col("_snapshot"))).drop("_snapshot")
    chain = version_chain(known.drop("scd_to_date").withColumn("from_ts", F.col("scd_from_date"))
                          .withColumn("is_seed", F.lit(False)), target_rows, stored_input=True)
    return chain.select(*HISTORY_COLUMNS, F.when(F.col("_stored"), "stored").otherwise("update").alias("source"))
