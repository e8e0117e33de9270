"""Deal rows into shards of equal size while keeping linked rows together.

Rows that share a link value are linked.  Balanced label propagation moves them
towards one another: each round finds how many members every link has in every
shard, and a row moves to the shard that holds most of its neighbours.  Quotas
limit the moves between each two shards, so no shard outgrows its size.

In the end every link settles where most of its members are, and the rows are
laid on one line: shard after shard, the rows of a link side by side, and rows
without links where a shard has room.  The line is cut into shards of equal
size.  So a cut splits one link at most, and a link that is larger than a shard
fills as few as it can, whatever share of the table is linked.

All work on rows is built-in joins and aggregates.  The driver sees one number
for each pair of shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.operators.materialize import stored
from masquerade.operators.numbering import number_rows

ROUNDS = 8
#: Propagation ends early when a round would move no more than this share of the rows.
SETTLED = 0.001
_DRAWS = 1 << 30
#: Homes of links that are larger than a shard, and of rows without links.
_LARGE, _FREE = -1, -2
#: Parts that a home's rows are sorted in, and members from which a link is sorted in parts of its own.
_PARTS, _HOT_ROWS = 1 << 10, 1 << 10


def _quotas(loads: list[float], wishes: dict[tuple[int, int], int], size: float) -> dict[tuple[int, int], float]:
    """The share of each wished move that can happen without a shard outgrowing ``size``."""
    shares = {pair: 1.0 for pair in wishes}
    for _ in range(200):
        coming, going = [0.0] * len(loads), [0.0] * len(loads)
        for (a, b), n in wishes.items():
            coming[b] += shares[a, b] * n
            going[a] += shares[a, b] * n
        over = {t for t in range(len(loads)) if coming[t] > 1e-9 and loads[t] + coming[t] - going[t] > size + 1e-6}
        if not over:
            break
        for a, b in wishes:
            if b in over:
                shares[a, b] *= max(0.0, size - loads[b] + going[b]) / coming[b]
    return shares


def _propagated(linked: DataFrame, shards: int, size: float, rounds: int) -> DataFrame:
    """_row and home of the rows of ``linked`` (_row, links) after the last round."""
    first = F.pmod(F.xxhash64("_row", F.lit("first")), F.lit(shards)).cast("int")
    state = stored(linked.withColumn("home", first), "shards")
    rows = max(1, state.count())
    for turn in range(rounds):
        loads = [0.0] * shards
        for row in state.groupBy("home").count().collect():
            loads[row["home"]] = row["count"]
        open_shards = [t for t in range(shards) if loads[t] < size] or list(range(shards))
        members = state.select("_row", "home", F.explode("links").alias("link"))
        counts = members.groupBy("link", "home").agg(F.count(F.lit(1)).alias("n"))
        # Of shards with equal counts a hash picks one, so that two neighbours don't just change places.
        place = F.struct("n", F.xxhash64("link", "home").alias("draw"), "home")
        # Stored, so that the join can split the rows of a link that very many share.
        presence = stored(counts.groupBy("link").agg(
            F.max(F.when(F.col("home").isin(open_shards), place)).alias("best"),
            F.map_from_entries(F.collect_list(F.struct("home", place.alias("place")))).alias("held"),
        ), "presence")
        seen = members.join(presence, "link").select(
            "_row", "home", "best", F.element_at("held", F.col("home")).alias("here"))
        wish = seen.groupBy("_row", "home").agg(F.max("best").alias("best"), F.max("here").alias("here"))
        to = F.when(F.col("best") > F.col("here"), F.col("best.home")).otherwise(F.col("home"))
        wished = stored(wish.select("_row", "home", to.alias("to")), "wishes")
        wishes = {(r["home"], r["to"]): r["count"] for r in wished.where("home <> to").groupBy("home", "to").count().collect()}
        if sum(wishes.values()) <= SETTLED * rows:
            break
        quotas = _quotas(loads, wishes, size)
        shares = [int(quotas.get((a, b), 0) * _DRAWS) for a in range(shards) for b in range(shards)]
        limit = _at(shares, F.col("home") * shards + F.col("to"))
        moves = F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(_DRAWS)) < limit
        moved = wished.select("_row", F.when(moves, F.col("to")).otherwise(F.col("home")).alias("home"))
        state = stored(state.drop("home").join(moved, "_row"), "shards")
    return state.select("_row", "home")


def _on_line(numbered: DataFrame, linked: DataFrame, homes: DataFrame, size: float) -> DataFrame:
    """_row, home and _place: each row's place from 0 among those of its home, linked rows side by side.

    A row goes with the largest of its links, to the shard that holds most of
    that link's members.  Links larger than a shard share a home of their own,
    and so do rows without links.
    """
    members = stored(linked.join(homes, "_row").select("_row", "home", F.explode("links").alias("link")), "members")
    held = members.groupBy("link", "home").agg(F.count(F.lit(1)).alias("n"))
    settled = stored(held.groupBy("link").agg(F.sum("n").alias("n"), F.max_by("home", F.struct("n", "home")).alias("home")), "settled")
    anchors = members.drop("home").join(settled, "link").groupBy("_row").agg(F.max(F.struct("n", "link", "home")).alias("to"))
    known = numbered.select("_row").join(anchors, "_row", "left")
    n, chance = F.col("to.n"), F.xxhash64("_row")
    hot = n > _HOT_ROWS
    line = known.select(
        "_row", F.when(n.isNull(), _FREE).when(n > size, _LARGE).otherwise(F.col("to.home")).alias("home"),
        F.xxhash64("to.link").alias("link"), chance.alias("chance"),
        # Parts that a task can sort: links by their hash, a frequent one by itself and its rows by theirs.
        F.when(n.isNull(), F.pmod(chance, F.lit(_PARTS))).otherwise(F.pmod(F.xxhash64("to.link"), F.lit(_PARTS))).alias("a"),
        F.when(hot, F.xxhash64("to.link")).alias("b"),
        F.when(hot, F.pmod(chance, F.greatest(F.lit(8), F.floor(n / (1 << 16))))).alias("c"))
    placed = number_rows(stored(line, "rows"), ("home",), ("a", "b", "c", "link", "chance"), "_n", "bigint", split=F.struct("a", "b", "c"))
    return placed.select("_row", "home", (F.col("_n") - 1).alias("_place"))


def _at(values: list[int], place: Column) -> Column:
    """The value at ``place``, from 0; one literal however many values there are."""
    known = F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    return F.element_at(known, (place + 1).cast("int"))


def balanced_shards(rows: DataFrame, links: Column, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``links`` is an array of values that the row shares with its neighbours;
    null values and a null array link nothing.  Shards differ by one row at
    most, whatever the links.  Every row keeps its columns, and repeated rows
    stay apart.  Columns named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    numbered = stored(rows.select(
        F.monotonically_increasing_id().alias("_row"), F.filter(links, lambda v: v.isNotNull()).alias("_links"),
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_values")), "rows")
    total = numbered.count()
    sizes = [total // shards + (t < total % shards) for t in range(shards)]

    ties = numbered.select("_row", F.explode("_links").alias("link"))
    shared = stored(ties.groupBy("link").count().where("count > 1").select("link"), "links")
    linked = ties.join(shared, "link").groupBy("_row").agg(F.collect_set("link").alias("links"))
    homes = _propagated(linked, shards, total / shards, rounds)

    placed = stored(_on_line(numbered, linked, homes, total / shards), "line")
    counts = {r["home"]: r["count"] for r in placed.groupBy("home").count().collect()}
    edges = [sum(sizes[:t]) for t in range(shards + 1)]
    free, at, begins, gaps, taken = counts.get(_FREE, 0), 0, [], [], []
    for home in range(_LARGE, shards):
        begins.append(at)
        at += counts.get(home, 0)
        room = min(free - sum(gaps), next(e for e in edges if e >= at) - at)
        taken.append(sum(gaps))
        gaps.append(room)
        at += room
    # The last gap that begins at or before the row's turn, and has any room; after all of them, the line's end.
    starts = F.array(*(F.lit(taken[i] if gaps[i] else total + 1).cast("bigint") for i in range(len(gaps))))
    gap = F.array_max(F.transform(starts, lambda r, i: F.when(r <= F.col("_place"), i).otherwise(F.lit(0))))
    class_no = F.greatest(F.col("home"), F.lit(_LARGE)) - _LARGE
    ends = [b + counts.get(home, 0) for b, home in zip(begins, range(_LARGE, shards))]
    position = F.when(F.col("home") != _FREE, _at(begins, class_no) + F.col("_place")).when(
        F.col("_place") < sum(gaps), _at(ends, gap) + F.col("_place") - _at(taken, gap)).otherwise(
        F.lit(at - sum(gaps)) + F.col("_place"))
    shard = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col("_position"))) - 1
    filled = [e for i, e in enumerate(edges) if i < shards and sizes[i]]  # shards without rows come last
    shard = F.least(shard, F.lit(max(0, len(filled) - 1)))
    dealt = placed.withColumn("_position", position).withColumn("shard", shard.cast("int")).select(
        "_row", "shard", (F.col("_position") - _at(edges, F.col("shard"))).cast("bigint").alias("slot"))
    return numbered.join(dealt, "_row").select(*(F.col("_values").getField(c).alias(c) for c in kept), "shard", "slot")
