"""Content scores of neighbours and re-ranking by them.

The neighbour list is cut to k before content is looked at; content only
reorders it and never adds or drops rows.  Neighbour lists are small (k rows
per target), so the catalogue lookups are joins against that bounded side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neighborly.functions.content import N_FLAGS, flag_overlap, genre_overlap
from neighborly.sources.catalogs import FLAG_GENRES


def with_content(neighbors: DataFrame, catalog: DataFrame, column: str) -> DataFrame:
    """Attach the target's and the neighbour's content column (null if absent)."""
    item = catalog.select(F.col("item_id"), F.col(column).alias("n_content"))
    target = catalog.select(F.col("item_id").alias("target_id"), F.col(column).alias("t_content"))
    return neighbors.join(item, "item_id", "left").join(target, "target_id", "left")


def flag_scores(
    neighbors: DataFrame, catalog: DataFrame, first: int = 0, last: int = N_FLAGS - 1
) -> DataFrame:
    """``content_score`` = flag positions first..last set in target and neighbour."""
    joined = with_content(neighbors, catalog, "flags")
    return joined.withColumn(
        "content_score", flag_overlap(F.col("t_content"), F.col("n_content"), first, last)
    ).drop("t_content", "n_content")


def genre_scores(neighbors: DataFrame, catalog: DataFrame) -> DataFrame:
    """``content_score`` = equal (target genre, neighbour genre) name pairs."""
    joined = with_content(neighbors, catalog, "genres")
    return joined.withColumn(
        "content_score", genre_overlap(F.col("t_content"), F.col("n_content"))
    ).drop("t_content", "n_content")


def rerank(scored: DataFrame, rank_col: str = "final_rank") -> DataFrame:
    """Number rows per target by content_score desc, then sim_rank asc."""
    order = Window.partitionBy("target_id").orderBy(
        F.col("content_score").desc(), F.col("sim_rank").asc()
    )
    return scored.withColumn(rank_col, F.row_number().over(order))


def with_titles(df: DataFrame, catalog: DataFrame, target_title: bool = False) -> DataFrame:
    """Attach ``title`` (and ``target_title``) from a catalogue; null if absent."""
    out = df.join(catalog.select("item_id", "title"), "item_id", "left")
    if target_title:
        out = out.join(
            catalog.select(F.col("item_id").alias("target_id"), F.col("title").alias("target_title")),
            "target_id",
            "left",
        )
    return out


def similarity_line(title: Column, score: Column, support: Column) -> Column:
    """``title<TAB>score: s<TAB>strength: n`` (an absent title prints empty)."""
    return F.concat(
        F.coalesce(title, F.lit("")),
        F.lit("\tscore: "),
        score.cast("string"),
        F.lit("\tstrength: "),
        support.cast("string"),
    )


def reranked_line(title: Column, content_score: Column) -> Column:
    """``title content_score`` (an absent title prints empty)."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), content_score.cast("string"))


def genre_disagreements(flag_movies: DataFrame, named_movies: DataFrame) -> DataFrame:
    """Movies whose genre flags and genre names describe different sets.

    A flag set at position i stands for the i-th name of ``FLAG_GENRES``;
    names are compared as sets, with empty names ignored.  One row per movie
    present in both catalogues whose sets differ, with the names only one
    side carries.
    """
    names = F.array(*[F.lit(g) for g in FLAG_GENRES])
    flags = flag_movies.select(
        "item_id",
        F.array_sort(
            F.filter(
                F.transform(
                    F.sequence(F.lit(0), F.lit(len(FLAG_GENRES) - 1)),
                    lambda i: F.when(F.get("flags", i) == 1, F.get(names, i)),
                ),
                lambda g: g.isNotNull(),
            )
        ).alias("from_flags"),
    )
    named = named_movies.select(
        "item_id", F.array_sort(F.array_distinct(F.filter("genres", lambda g: g != ""))).alias("from_names")
    )
    return (
        flags.join(named, "item_id")
        .where(F.col("from_flags") != F.col("from_names"))
        .select(
            "item_id",
            F.array_except("from_flags", "from_names").alias("only_flags"),
            F.array_except("from_names", "from_flags").alias("only_names"),
        )
    )


def genre_neighbors(
    movies: DataFrame, popularity: DataFrame, targets: DataFrame, k: int = 10
) -> DataFrame:
    """For each target movie, the k catalogue movies sharing most genre names.

    ``movies`` has item_id and genres, ``popularity`` item_id and n_ratings,
    ``targets`` the item_ids to serve.  Candidates are the other catalogue
    movies with content_score > 0, ordered by content_score desc, n_ratings
    desc, item_id asc.

    Movies with the same genre list (as a multiset) score alike against any
    target, so the work runs on distinct lists, not on movie pairs: per list
    only its k + 1 best movies can ever be chosen (one spare for the target
    itself), list pairs are scored once, and each target then picks from its
    own list's short candidate table.  No step forms all pairs of movies.
    """
    spare = k + 1
    sig = movies.select("item_id", F.array_sort("genres").alias("sig"))
    pop = sig.join(popularity, "item_id", "left").select(
        "item_id", "sig", F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings")
    )
    by_pop = Window.partitionBy("sig").orderBy(F.col("n_ratings").desc(), F.col("item_id").asc())
    pool = pop.withColumn("pos", F.row_number().over(by_pop)).where(F.col("pos") <= spare).drop("pos")
    lists = pop.select("sig").distinct()
    names = lists.select("sig", F.explode("sig").alias("genre")).distinct()
    t_names = names.select(F.col("sig").alias("t_sig"), "genre")
    c_names = names.select(F.col("sig").alias("c_sig"), "genre")
    list_pairs = t_names.join(c_names, "genre").select("t_sig", "c_sig").distinct()
    scored = list_pairs.select(
        "t_sig", "c_sig", genre_overlap(F.col("t_sig"), F.col("c_sig")).alias("content_score")
    ).where(F.col("content_score") > 0)
    cand = scored.join(
        pool.select(F.col("sig").alias("c_sig"), "item_id", "n_ratings"), "c_sig"
    )
    best = Window.partitionBy("t_sig").orderBy(
        F.col("content_score").desc(), F.col("n_ratings").desc(), F.col("item_id").asc()
    )
    short = cand.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= spare).drop("pos")
    t = targets.select("item_id").join(sig, "item_id").select(
        F.col("item_id").alias("target_id"), F.col("sig").alias("t_sig")
    )
    picked = t.join(short, "t_sig").where(F.col("item_id") != F.col("target_id"))
    final = Window.partitionBy("target_id").orderBy(
        F.col("content_score").desc(), F.col("n_ratings").desc(), F.col("item_id").asc()
    )
    return (
        picked.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("target_id", "rank", "item_id", "content_score", "n_ratings")
    )


# DuckDB forms of the content steps, over a neighbour query and a catalogue query.
def flag_scores_sql(neighbors_sql: str, catalog_sql: str, first: int = 0, last: int = N_FLAGS - 1) -> str:
    return f"""
SELECT nb.*, CAST(coalesce(len(list_filter(range({first}, {last + 1}),
         lambda i: t.flags[i + 1] = 1 AND n.flags[i + 1] = 1)), 0) AS BIGINT) AS content_score
FROM ({neighbors_sql}) nb
LEFT JOIN ({catalog_sql}) n ON n.item_id = nb.item_id
LEFT JOIN ({catalog_sql}) t ON t.item_id = nb.target_id
"""


def genre_scores_sql(neighbors_sql: str, catalog_sql: str) -> str:
    return f"""
SELECT nb.*, CAST(coalesce(list_sum(list_transform(t.genres,
         lambda g: len(list_filter(n.genres, lambda h: h = g)))), 0) AS BIGINT) AS content_score
FROM ({neighbors_sql}) nb
LEFT JOIN ({catalog_sql}) n ON n.item_id = nb.item_id
LEFT JOIN ({catalog_sql}) t ON t.item_id = nb.target_id
"""


def rerank_sql(scored_sql: str) -> str:
    return f"""
SELECT *, CAST(row_number() OVER (PARTITION BY target_id ORDER BY content_score DESC, sim_rank ASC) AS INTEGER)
       AS final_rank
FROM ({scored_sql})
"""


def cold_start_sql(catalog_sql: str, current_sql: str, max_ratings: int = 5, k: int = 10) -> str:
    """Brute force over all catalogue pairs; for checks on small tables only."""
    return f"""
WITH m AS ({catalog_sql}),
     p AS (SELECT item_id, count(*) AS n FROM ({current_sql}) GROUP BY item_id),
     mp AS (SELECT m.item_id, m.genres, coalesce(p.n, 0) AS n_ratings FROM m LEFT JOIN p USING (item_id)),
     s AS (SELECT t.item_id AS target_id, c.item_id, c.n_ratings,
                  CAST(list_sum(list_transform(t.genres, lambda g: len(list_filter(c.genres, lambda h: h = g))))
                       AS BIGINT) AS content_score
           FROM mp t JOIN mp c ON t.item_id <> c.item_id
           WHERE t.n_ratings < {max_ratings})
SELECT target_id, CAST(rank AS INTEGER) AS rank, item_id, content_score, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY target_id
                               ORDER BY content_score DESC, n_ratings DESC, item_id ASC) AS rank
  FROM s WHERE content_score > 0)
WHERE rank <= {k}
"""
