"""Co-ratings and per-pair sums: the self-join at the heart of item similarity.

A user who rates d movies yields d(d−1)/2 co-ratings, so the self-join on
``user_id`` is quadratic per user.  Two plan shapes keep it distributed:

* **Blocked self-join.**  Users with more than ``block_size`` rows have their
  movies hashed into ``ceil(d / block_size)`` blocks, and each rating is
  replicated once per block pair it takes part in.  The join key becomes
  ``(user_id, block_lo, block_hi)``, so the d² work of one heavy user spreads
  over many tasks instead of landing in one.  Light users keep a single block
  and are not replicated at all.  Both join sides are the same plan, so Spark
  shuffles the ratings once and reuses the exchange.
* **Anchored join** for one target movie: only the target's raters are joined
  to the other ratings, which turns Σd² into Σd over those raters.

* **Dealt by movie** for sums over all pairs (:func:`dealt_co_ratings`).  Movies
  are dealt into shares, one per task.  A user's list of movies travels once to
  each share that holds one of them, and the pairs are formed there.  A list
  element takes a few bytes, a row of sums per pair many times that, and no pair
  is shuffled afterwards.

Sums are aggregated per (item_a, item_b), see :func:`by_pair`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from neighborly.session import storage_root

# Users with more rows than this are split into blocks for the self-join.
DEFAULT_BLOCK_SIZE = 2000
# Largest number of heavy users whose block counts are broadcast to the join.
MAX_BROADCAST_HEAVY_USERS = 2_000_000

# Co-ratings that one task sums up, which bounds its memory.
PAIRS_PER_TASK = 2_000_000
# Smaller types that list elements take when no value changes by it.
NARROWER = {"bigint": "int", "double": "float"}

MOMENT_COLUMNS = ["support", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy"]


def _with_blocks(ratings: DataFrame, block_size: int, max_broadcast: int) -> DataFrame | None:
    """Add ``n_blocks`` and ``blk`` (the movie's block) to every rating row.

    Returns ``None`` when no user is heavy, so the plain self-join applies.

    The heavy-user table holds one row per user above ``block_size``; its row
    count is checked before it is broadcast, and a shuffle join (with
    adaptive skew splitting) takes over beyond ``max_broadcast``.
    """
    heavy = (
        ratings.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("d"))
        .where(F.col("d") > block_size)
        .select("user_id", F.ceil(F.col("d") / F.lit(block_size)).cast("int").alias("n_blocks"))
    )
    n_heavy = heavy.count()
    if n_heavy == 0:
        return None
    side = F.broadcast(heavy) if n_heavy <= max_broadcast else heavy
    with_n = ratings.join(side, "user_id", "left").withColumn(
        "n_blocks", F.coalesce(F.col("n_blocks"), F.lit(1))
    )
    return with_n.withColumn("blk", F.pmod(F.xxhash64("item_id"), F.col("n_blocks")).cast("int"))


def _column(expr: Column | str) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def user_pair_load(ratings: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per user: rows, co-ratings contributed, and blocks the self-join uses.

    A sizing report for the pairing stage: the users at the top of it are the
    ones whose quadratic work the blocked self-join spreads over tasks.
    """
    d = F.col("n_ratings")
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings")).select(
        "user_id",
        "n_ratings",
        (d * (d - 1) / 2).cast("bigint").alias("co_ratings"),
        F.when(d > block_size, F.ceil(d / F.lit(block_size))).otherwise(F.lit(1)).cast("int").alias("n_blocks"),
    )


def co_ratings(
    ratings: DataFrame,
    x: Column | str = "rating",
    y: Column | str = "rating",
    extra: dict[str, tuple[Column | str, Column | str]] | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
    max_broadcast: int = MAX_BROADCAST_HEAVY_USERS,
    materialize: bool = True,
    partitions: int | None = None,
    by_movie: bool = False,
) -> DataFrame:
    """Every pair of movies item_a < item_b rated by the same user.

    ``x`` is evaluated on the row of item_a (the lower id) and ``y`` on the
    row of item_b.  ``extra`` adds more value columns the same way, as
    ``{name: (expr_on_a_row, expr_on_b_row)}``.  Repeated (user, movie) rows
    are kept and pair with each other (bag semantics); no self-pairs and no
    mirror images are produced.  Heavy users are included in full.

    ``partitions`` fixes the number of user partitions of the join (both
    sides share the one exchange); by default adaptive execution sizes it.

    With ``materialize`` the narrow (user, item, values) input is written to
    the checkpoint folder first: the heavy-user count and both join sides
    then read it instead of recomputing the upstream plan, and a lost
    executor during the long pairing stage recovers from that copy.

    With ``by_movie`` the same rows are formed at their lower movie (see
    :func:`dealt_co_ratings`).
    """
    extra = extra or {}
    if by_movie:
        return dealt_co_ratings(ratings, x, y, extra, materialize=materialize).drop("share")
    # One input column per distinct expression: when both sides pair the
    # same value (plain cosine), both join sides are the same plan and share
    # one exchange instead of shuffling the ratings twice.
    values: dict[str, Column] = {}
    names: dict[str, str] = {}

    def column_for(expr: Column | str) -> str:
        expr = F.col(expr) if isinstance(expr, str) else expr
        key = str(expr)
        if key not in names:
            names[key] = f"__v{len(names)}"
            values[names[key]] = expr
        return names[key]

    x_col, y_col = column_for(x), column_for(y)
    extra_cols = {name: (column_for(on_a), column_for(on_b)) for name, (on_a, on_b) in extra.items()}

    rows = ratings.select("user_id", "item_id", *[v.alias(k) for k, v in values.items()])
    if materialize:
        storage_root(rows.sparkSession)
        rows = rows.checkpoint()
    blocked = _with_blocks(rows, block_size, max_broadcast)
    cond = (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.item_id") < F.col("b.item_id"))
    if blocked is None:
        side = rows if partitions is None else rows.repartition(partitions, "user_id")
    else:
        # Each row joins every block pair that contains its own block.
        side = blocked.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        ).select(
            "user_id",
            "item_id",
            "blk",
            F.least("blk", "other").alias("blk_lo"),
            F.greatest("blk", "other").alias("blk_hi"),
            *values.keys(),
        )
        if partitions is not None:
            side = side.repartition(partitions, "user_id", "blk_lo", "blk_hi")
        cond = (
            cond
            & (F.col("a.blk_lo") == F.col("b.blk_lo"))
            & (F.col("a.blk_hi") == F.col("b.blk_hi"))
            # A pair lives in the group of its own two blocks only.
            & ((F.col("a.blk_lo") == F.col("a.blk_hi")) | (F.col("a.blk") != F.col("b.blk")))
        )
    a, b = side.alias("a"), side.alias("b")
    out = [
        F.col("a.user_id").alias("user_id"),
        F.col("a.item_id").alias("item_a"),
        F.col("b.item_id").alias("item_b"),
        F.col(f"a.{x_col}").alias("x"),
        F.col(f"b.{y_col}").alias("y"),
    ]
    for name, (on_a, on_b) in extra_cols.items():
        out.append(F.col(f"a.{on_a}").alias(f"{name}_a"))
        out.append(F.col(f"b.{on_b}").alias(f"{name}_b"))
    return a.join(b, cond, "inner").select(*out)


def pairing_tasks(ratings: DataFrame) -> int:
    """How many tasks the pairs of ``ratings`` should be summed up in."""
    n = F.col("n")
    counts = ratings.groupBy("user_id").agg(F.count("item_id").alias("n"))
    formed = int(counts.agg(F.sum(n * (n - 1) / 2)).first()[0] or 0)
    return max(formed // PAIRS_PER_TASK + 1, min(ratings.sparkSession.sparkContext.defaultParallelism, formed // 100_000))


def lists_by_share(rows: DataFrame, per_user: Sequence[str], tasks: int) -> DataFrame:
    """A row per user and share: the user's movies in order of id, from the share's first one on.

    Every column of ``rows`` but the user's own is a list; numbers take smaller
    types where none changes by it.
    """
    kinds = dict(rows.dtypes)
    listed = ["item_id", *[c for c in rows.columns if c not in ("user_id", "item_id", *per_user)]]
    exact = {c: F.col(c).try_cast(NARROWER.get(kinds[c], kinds[c])).cast(kinds[c]).eqNullSafe(F.col(c)) for c in listed}
    narrow = rows.agg(*[F.bool_and(test).alias(c) for c, test in exact.items()]).first()
    whole = {c: f"array<{NARROWER.get(kinds[c], kinds[c]) if narrow[c] else kinds[c]}>" for c in listed}
    lists = (
        rows.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct(*listed))).alias("rated"), *[F.first(c).alias(c) for c in per_user])
        .select("user_id", *per_user, *[F.col(f"rated.{c}").cast(whole[c]).alias(c) for c in listed])
        .withColumn("shares", F.transform("item_id", lambda movie: share_of(movie, tasks)))
    )
    start = F.array_position("shares", F.col("share")).cast("int")
    return (
        lists.select("*", F.explode(F.array_distinct("shares")).alias("share"))
        .where(start < F.size("item_id"))
        .select("user_id", "share", *per_user, *[F.slice(c, start, F.size("item_id")).alias(c) for c in listed])
        .repartitionById(tasks, "share")
    )


def share_of(movie: Column, tasks: int) -> Column:
    """The share of a movie, which is also its bucket in a table of ``tasks`` buckets."""
    return F.pmod(F.hash(movie.cast("bigint")), F.lit(tasks))


def dealt_co_ratings(
    ratings: DataFrame,
    x: Column | str = "rating",
    y: Column | str = "rating",
    extra: dict[str, tuple[Column | str, Column | str]] | None = None,
    per_user: Sequence[str] = (),
    materialize: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """The rows of :func:`co_ratings`, partitioned by ``share``, a number that follows from ``item_a``.

    Sums per pair then need no shuffle of their own (see :func:`by_pair`), and
    their tasks are as many as the number of co-ratings asks for.

    A user's movies are listed in order of id.  A share gets the list from the
    first of its own movies on, so a user's list travels at most once per movie
    and at most once per share, however many movies the user rates.  Values are
    computed after the shuffle, so what is alike in all rows of a user
    (``per_user``, such as a mean) travels once per list.
    """
    extra = extra or {}
    values = [c for c in ratings.columns if c not in ("user_id", "item_id", *per_user)]
    rows = ratings.select("user_id", "item_id", *values, *per_user).where("user_id IS NOT NULL AND item_id IS NOT NULL")
    if materialize:
        storage_root(rows.sparkSession)
        rows = rows.checkpoint()
    tasks = tasks or pairing_tasks(rows)
    dealt = lists_by_share(rows, per_user, tasks)
    kinds = dict(rows.dtypes)
    # The outer forms spare Spark a test of every list before the shuffle.
    own = dealt.select("*", F.posexplode_outer("item_id").alias("at", "item_a")).where(
        share_of(F.col("item_a"), tasks) == F.col("share")
    )
    own = own.withColumns({f"a_{c}": F.get(c, F.col("at")).cast(kinds[c]) for c in values}).drop("at")
    pairs = (
        own.select("*", F.posexplode_outer("item_id").alias("at", "item_b"))
        .where("item_a < item_b")
        .withColumns({c: F.get(c, F.col("at")).cast(kinds[c]) for c in values})
        .withColumns({c: F.col(c).cast(kinds["item_id"]) for c in ("item_a", "item_b")})
    )
    ids = ["share", "user_id", "item_a", "item_b"]
    on_b = pairs.select(
        *ids, *per_user, *[F.col(f"a_{c}").alias(c) for c in values],
        _column(y).alias("y"), *[_column(b).alias(f"{name}_b") for name, (_, b) in extra.items()],
    )
    return on_b.select(
        *ids, _column(x).alias("x"), "y",
        *[c for name, (a, _) in extra.items() for c in (_column(a).alias(f"{name}_a"), F.col(f"{name}_b"))],
    )


def by_pair(co: DataFrame) -> GroupedData:
    """Co-ratings grouped by (item_a, item_b), where they are if they come in shares."""
    return co.groupBy(*[c for c in ("share", "item_a", "item_b") if c in co.columns])


def with_enough_raters(ratings: DataFrame, min_support: int) -> DataFrame:
    """The rows of movies with more than ``min_support`` rows.

    When each user rates a movie once, a pair has at most as many co-raters as
    its less rated movie has rows, so no other movie can be in a pair whose
    support exceeds ``min_support``.  Dropping them first spares the self-join
    all their pairs.
    """
    enough = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > min_support)
    return ratings.join(enough.select("item_id"), "item_id", "left_semi")


def anchored_co_ratings(
    ratings: DataFrame,
    target: int,
    x: Column | str = "rating",
    y: Column | str = "rating",
) -> DataFrame:
    """Co-ratings of the pairs that contain ``target`` only.

    The target's rows are joined to the other movies' rows on ``user_id``;
    ``x`` still belongs to the lower id of each pair and ``y`` to the higher,
    so the rows equal the target's rows of :func:`co_ratings`.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    rows = ratings.select("user_id", "item_id", x.alias("vx"), y.alias("vy"))
    t = rows.where(F.col("item_id") == target).select(
        "user_id", F.col("vx").alias("t_x"), F.col("vy").alias("t_y")
    )
    others = rows.where(F.col("item_id") != target)
    joined = t.join(others, "user_id")
    lower = F.col("item_id") < F.lit(target)
    return joined.select(
        "user_id",
        F.when(lower, F.col("item_id")).otherwise(F.lit(target)).cast("bigint").alias("item_a"),
        F.when(lower, F.lit(target)).otherwise(F.col("item_id")).cast("bigint").alias("item_b"),
        F.when(lower, F.col("vx")).otherwise(F.col("t_x")).alias("x"),
        F.when(lower, F.col("t_y")).otherwise(F.col("vy")).alias("y"),
    )


def pair_moments(co: DataFrame) -> DataFrame:
    """Support and the sums of x, y, x², y² and xy per (item_a, item_b)."""
    return by_pair(co).agg(F.count(F.lit(1)).alias("support"), *_moments(F.lit(1))).drop("share")


def moment_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """What the pair moments change by when the ratings ``before`` give way to ``now``, one row per pair."""
    rows = of_users(now, 1).unionByName(of_users(before, -1))
    times = F.col("user_id.times")
    return by_pair(dealt_co_ratings(rows)).agg(F.sum(times).alias("support"), *_moments(times)).drop("share")


def of_users(rows: DataFrame, times: int) -> DataFrame:
    """``rows`` with user ids that also tell how often (1 or -1) the user's co-ratings count."""
    return rows.withColumn("user_id", F.struct("user_id", F.lit(times).alias("times")))


def _moments(times: Column) -> list[Column]:
    x, y = F.col("x"), F.col("y")
    summed = {"sum_x": x, "sum_y": y, "sum_xx": x * x, "sum_yy": y * y, "sum_xy": x * y}
    return [F.sum(value * times).alias(name) for name, value in summed.items()]


CO_RATINGS_SQL = """
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y
FROM current a JOIN current b ON a.user_id = b.user_id AND a.item_id < b.item_id
"""

PAIR_MOMENTS_SQL = """
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS support,
       sum(a.rating) AS sum_x, sum(b.rating) AS sum_y,
       sum(a.rating * a.rating) AS sum_xx, sum(b.rating * b.rating) AS sum_yy,
       sum(a.rating * b.rating) AS sum_xy
FROM current a JOIN current b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
"""
