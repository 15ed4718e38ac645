"""DuckDB statements that restate what each job returns, for cross-checks.

The statements read the input tables as views under their own names
(``ratings``, ``orders``, ``lineitem``, ``part``, ``movie_lines``, …).  They
are built from the SQL constants kept beside each job's code.
"""

from __future__ import annotations

from neighborly.operators.current import (
    CURRENT_RATINGS_SQL,
    DUPLICATE_EVENTS_SQL,
    RATING_EVENT_VALIDATION_SQL,
)
from neighborly.operators.neighbors import (
    both_directions_sql,
    target_candidates_sql,
    top_k_sql,
)
from neighborly.operators.neighbor_lists import hit_rates_sql, list_changes_sql, neighbor_lists_sql
from neighborly.operators.normalize import CENTERED_RATINGS_SQL, USER_MEANS_SQL
from neighborly.operators.pairs import CO_RATINGS_SQL, PAIR_MOMENTS_SQL
from neighborly.operators.similarity import (
    SIMILARITY_ADJUSTED_COSINE_SQL,
    SIMILARITY_COSINE_SQL,
    SIMILARITY_HALF_CENTERED_SQL,
    SIMILARITY_JACCARD_SQL,
    SIMILARITY_PEARSON_SQL,
)
from neighborly.plans.stats_jobs import (
    DAILY_ITEM_RATING_COUNTS_SQL,
    INGESTION_LAG_DAILY_SQL,
    ITEM_RATING_STATS_SQL,
    RATING_VALUE_HISTOGRAM_SQL,
    USER_ACTIVITY_STATS_SQL,
)
from neighborly.operators.content import cold_start_sql, flag_scores_sql, genre_scores_sql, rerank_sql
from neighborly.sources.catalogs import (
    CATALOG_DUPLICATE_IDS_SQL,
    COLON_CATALOG_SQL,
    PIPE_CATALOG_SQL,
)
from neighborly.sources.derived import DERIVED_ITEMS_SQL, DERIVED_RATINGS_SQL
from neighborly.sources.text_ratings import RATING_DAT_LINES_GOOD_SQL, RATING_LINES_GOOD_SQL


def over_current(sql: str) -> str:
    """Run ``sql`` with ``current`` bound to the current ratings."""
    return f"WITH current AS ({CURRENT_RATINGS_SQL})\n{sql}"


def over_derived(sql: str) -> str:
    """Run ``sql`` with ``current`` bound to the derived ratings."""
    return f"WITH current AS ({DERIVED_RATINGS_SQL})\n{sql}"


def _rounded(sql: str) -> str:
    return f"SELECT item_a, item_b, round(score, 6) AS score, support FROM ({sql})"


def _thresholded(sql: str, min_score: float, min_support: int) -> str:
    return f"SELECT * FROM ({sql}) WHERE score > {min_score} AND support > {min_support}"


def _top10(pairs_sql: str, target: int, min_score: float, min_support: int) -> str:
    return top_k_sql(target_candidates_sql(_thresholded(pairs_sql, min_score, min_support), target))


def _top(pairs_sql: str, target: int, min_score: float, min_support: int) -> str:
    return _top10(pairs_sql, target, min_score, min_support)


def _titled(sql: str, catalog_sql: str, cols: str, target_title: bool = False) -> str:
    join_t = (
        f"LEFT JOIN ({catalog_sql}) tt ON tt.item_id = q.target_id" if target_title else ""
    )
    return f"""
SELECT {cols} FROM ({sql}) q
LEFT JOIN ({catalog_sql}) c ON c.item_id = q.item_id
{join_t}
"""


def _similarity_table_sql() -> str:
    sums = f"""
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS support,
       sum(a.rating) AS sx, sum(b.rating) AS sy, sum(a.rating * a.rating) AS sxx,
       sum(b.rating * b.rating) AS syy, sum(a.rating * b.rating) AS sxy,
       sum(a.rating * b.centered) AS sxcy, sum(a.centered * a.centered) AS scxcx,
       sum(b.centered * b.centered) AS scycy, sum(a.centered * b.centered) AS scxcy
FROM {_CENTERED} a JOIN {_CENTERED} b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2
"""
    def cos(num, x, y):
        return f"CASE WHEN sqrt({x}) * sqrt({y}) = 0 THEN 0.0 ELSE {num} / (sqrt({x}) * sqrt({y})) END"

    pea = (
        "CASE WHEN support * sxx - sx * sx < 0 OR support * syy - sy * sy < 0 THEN 0.0 "
        "WHEN sqrt(support * sxx - sx * sx) * sqrt(support * syy - sy * sy) = 0 THEN 0.0 "
        "ELSE (support * sxy - sx * sy) / (sqrt(support * sxx - sx * sx) * sqrt(support * syy - sy * sy)) END"
    )
    return f"""
SELECT item_a, item_b, support, {cos('sxy', 'sxx', 'syy')} AS cosine, {pea} AS pearson,
       {cos('sxcy', 'sxx', 'scycy')} AS half_centered, {cos('scxcy', 'scxcx', 'scycy')} AS adjusted
FROM ({sums})
"""


_CENTERED = (
    "(SELECT c.user_id, c.item_id, c.rating, c.rating - m.mean_rating AS centered "
    "FROM current c JOIN (SELECT user_id, avg(rating) AS mean_rating FROM current GROUP BY user_id) m "
    "USING (user_id))"
)

_VALID_EVENTS = (
    "(SELECT DISTINCT event_id, user_id, item_id, rating, rated_at, ingested_at FROM ratings "
    "WHERE item_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating) AND rated_at IS NOT NULL)"
)
_COUNTED = (
    f"(SELECT * FROM {_VALID_EVENTS} "
    "WHERE epoch_us(ingested_at) - epoch_us(rated_at) <= 86400000000)"
)


def all_sql() -> dict[str, str]:
    cos = SIMILARITY_COSINE_SQL
    out = {
        "current_ratings": CURRENT_RATINGS_SQL,
        "user_means": over_current(USER_MEANS_SQL),
        "centered_ratings": over_current(CENTERED_RATINGS_SQL),
        "rating_event_validation": RATING_EVENT_VALIDATION_SQL,
        "duplicate_events": DUPLICATE_EVENTS_SQL,
        "co_ratings": over_current(CO_RATINGS_SQL),
        "pair_moments": over_current(PAIR_MOMENTS_SQL),
        "similarity_cosine": over_current(cos),
        "similarity_pearson": over_current(SIMILARITY_PEARSON_SQL),
        "similarity_half_centered": over_current(SIMILARITY_HALF_CENTERED_SQL),
        "similarity_adjusted_cosine": over_current(SIMILARITY_ADJUSTED_COSINE_SQL),
        "similarity_jaccard": over_current(SIMILARITY_JACCARD_SQL),
        "thresholded_pairs": over_current(_thresholded(cos, 0.5, 10)),
        "target_pairs": over_current(target_candidates_sql(cos, 50)),
        "top_k_neighbors": over_current(_top10(cos, 50, 0.5, 10)),
        "top_k_all_items": over_current(top_k_sql(both_directions_sql(_thresholded(cos, 0.5, 10)))),
        "item_rating_stats": over_current(ITEM_RATING_STATS_SQL),
        "rating_value_histogram": over_current(RATING_VALUE_HISTOGRAM_SQL),
        "daily_item_rating_counts": DAILY_ITEM_RATING_COUNTS_SQL,
        "ingestion_lag_daily": INGESTION_LAG_DAILY_SQL,
        "user_activity_stats": over_current(USER_ACTIVITY_STATS_SQL),
        "ingest_rating_lines": RATING_LINES_GOOD_SQL,
        "derived_ratings": DERIVED_RATINGS_SQL,
        "derived_items": DERIVED_ITEMS_SQL,
        "derived_all_pairs_cosine": over_derived(_rounded(cos)),
        "derived_cosine_top10": over_derived(_top10(_rounded(cos), 50, 0.82, 3)),
        "derived_pearson_top10": over_derived(_top10(_rounded(SIMILARITY_PEARSON_SQL), 50, 0.02, 3)),
        "derived_half_centered_top10": over_derived(
            _top10(_rounded(SIMILARITY_HALF_CENTERED_SQL), 50, 0.02, 3)
        ),
        "derived_adjusted_cosine_top10": over_derived(
            _top10(_rounded(SIMILARITY_ADJUSTED_COSINE_SQL), 50, 0.02, 3)
        ),
        "derived_top_k_all_items": over_derived(
            top_k_sql(both_directions_sql(_thresholded(_rounded(cos), 0.82, 3)))
        ),
    }
    pipe, colons = PIPE_CATALOG_SQL, COLON_CATALOG_SQL
    top_cos = _top(cos, 50, 0.5, 10)
    flags = rerank_sql(flag_scores_sql(top_cos, pipe))
    genres = rerank_sql(genre_scores_sql(top_cos, colons))
    distinct_genres = f"(SELECT DISTINCT item_id, unnest(genres) AS genre FROM ({colons}))"
    per_item = "(SELECT item_id, count(*) AS n, avg(rating) AS mean_rating, sum(rating) AS s FROM current GROUP BY item_id)"
    sessions = f"""
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_last, count(*) AS n_events,
       count(DISTINCT item_id) AS n_items
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(rated_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY rated_at, event_id ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at, event_id) AS prev
            FROM {_COUNTED}))
GROUP BY user_id, session
"""
    trending = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, item_id, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n_events DESC, item_id ASC) AS rank
  FROM (SELECT CAST(CAST(timezone('UTC', rated_at) AS DATE) - INTERVAL (k) DAY AS TIMESTAMP) AS window_start, item_id,
               count(*) AS n_events
        FROM {_COUNTED}, range(0, 7) t(k) GROUP BY 1, 2))
WHERE rank <= 10
"""
    out.update({
        "co_ratings_half_centered": over_current(
            f"SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.centered AS y "
            f"FROM {_CENTERED} a JOIN {_CENTERED} b ON a.user_id = b.user_id AND a.item_id < b.item_id"
        ),
        "ingest_rating_dat_lines": RATING_DAT_LINES_GOOD_SQL,
        "ingest_movie_lines": PIPE_CATALOG_SQL,
        "ingest_movie_dat_lines": COLON_CATALOG_SQL,
        "catalog_duplicate_ids": CATALOG_DUPLICATE_IDS_SQL,
        "content_flag_scores": over_current(
            f"SELECT target_id, item_id, sim_rank, content_score FROM ({flag_scores_sql(top_cos, pipe)})"
        ),
        "content_genre_scores": over_current(
            f"SELECT target_id, item_id, sim_rank, content_score FROM ({genre_scores_sql(top_cos, colons)})"
        ),
        "rerank_by_flags": over_current(
            f"SELECT target_id, final_rank, item_id, sim_rank, content_score FROM ({flags})"
        ),
        "rerank_by_genres": over_current(
            f"SELECT target_id, final_rank, item_id, sim_rank, content_score FROM ({genres})"
        ),
        "report_reranked": over_current(_titled(
            flags, pipe,
            "q.target_id, q.final_rank, q.item_id, c.title, q.content_score, "
            "coalesce(c.title, '') || ' ' || CAST(q.content_score AS VARCHAR) AS line",
        )),
        "pearson_neighbors_report": f"WITH current AS ({RATING_LINES_GOOD_SQL})\n" + _titled(
            _top(SIMILARITY_PEARSON_SQL, 50, 0.5, 10), pipe,
            "q.target_id, tt.title AS target_title, q.sim_rank, q.item_id, c.title, q.score, q.support",
            target_title=True,
        ),
        "cosine_flags_reranked_report": f"WITH current AS ({RATING_LINES_GOOD_SQL})\n" + _titled(
            rerank_sql(flag_scores_sql(_top(cos, 50, 0.97, 50), pipe, 0, 17)), pipe,
            "q.target_id, q.final_rank, q.item_id, c.title, q.content_score, q.sim_rank, q.score, q.support",
        ),
        "half_centered_flags_reranked_report": f"WITH current AS ({RATING_LINES_GOOD_SQL})\n" + _titled(
            rerank_sql(flag_scores_sql(_top(SIMILARITY_HALF_CENTERED_SQL, 50, 0.7, 50), pipe, 1, 17)), pipe,
            "q.target_id, q.sim_rank, q.final_rank, q.item_id, c.title, q.score, q.support, q.content_score",
        ),
        "cosine_genres_reranked_report": f"WITH current AS ({RATING_DAT_LINES_GOOD_SQL})\n" + _titled(
            rerank_sql(genre_scores_sql(_top(cos, 260, 0.96, 1000), colons)), colons,
            "q.target_id, q.final_rank, q.item_id, c.title, q.content_score, q.sim_rank, q.score, q.support",
        ),
        "derived_flags_rerank": over_derived(
            "SELECT target_id, final_rank, item_id, sim_rank, content_score FROM ("
            + rerank_sql(flag_scores_sql(_top(_rounded(cos), 50, 0.82, 3), DERIVED_ITEMS_SQL, 0, 17)) + ")"
        ),
        "derived_genres_rerank": over_derived(
            "SELECT target_id, final_rank, item_id, sim_rank, content_score FROM ("
            + rerank_sql(genre_scores_sql(_top(_rounded(cos), 50, 0.82, 3), DERIVED_ITEMS_SQL)) + ")"
        ),
        "neighbor_coverage": over_current(
            f"SELECT target_id AS item_id, count(*) AS n_pairs, "
            f"count(*) FILTER (WHERE score > 0.5 AND support > 10) AS n_neighbors, "
            f"max(score) FILTER (WHERE score > 0.5 AND support > 10) AS best_score "
            f"FROM ({both_directions_sql(cos)}) GROUP BY 1"
        ),
        "mutual_neighbors": over_current(
            "SELECT f.target_id AS item_a, f.item_id AS item_b, f.score, f.support, "
            "f.sim_rank AS rank_ab, b.sim_rank AS rank_ba "
            f"FROM ({top_k_sql(both_directions_sql(_thresholded(cos, 0.5, 10)))}) f "
            f"JOIN ({top_k_sql(both_directions_sql(_thresholded(cos, 0.5, 10)))}) b "
            "ON f.target_id = b.item_id AND f.item_id = b.target_id "
            "WHERE f.target_id < f.item_id"
        ),
        "genre_rating_stats": over_current(
            f"SELECT g.genre, count(*) AS n_movies, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_ratings, "
            f"sum(p.s) / sum(p.n) AS mean_rating FROM {distinct_genres} g LEFT JOIN {per_item} p USING (item_id) "
            "GROUP BY g.genre"
        ),
        "genre_cooccurrence": (
            f"SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies FROM {distinct_genres} a "
            f"JOIN {distinct_genres} b ON a.item_id = b.item_id AND a.genre < b.genre GROUP BY 1, 2"
        ),
        "top_items_per_genre": over_current(
            "SELECT genre, CAST(rank AS INTEGER) AS rank, item_id, title, mean_rating, n_ratings FROM ("
            "SELECT g.genre, g.item_id, m.title, p.mean_rating, p.n AS n_ratings, row_number() OVER ("
            "PARTITION BY g.genre ORDER BY p.mean_rating DESC, p.n DESC, g.item_id ASC) AS rank "
            f"FROM {distinct_genres} g JOIN {per_item} p USING (item_id) JOIN ({colons}) m USING (item_id) "
            "WHERE p.n >= 50) WHERE rank <= 10"
        ),
        "user_genre_affinity": over_current(
            f"SELECT c.user_id, g.genre, count(*) AS n_ratings, avg(c.centered) AS affinity "
            f"FROM {_CENTERED} c JOIN {distinct_genres} g USING (item_id) GROUP BY 1, 2"
        ),
        "orphan_ratings": over_current(
            f"SELECT item_id, count(*) AS n_ratings FROM current "
            f"WHERE item_id NOT IN (SELECT item_id FROM ({pipe})) GROUP BY item_id"
        ),
        "unrated_catalog_items": over_current(
            f"SELECT item_id, title FROM ({pipe}) WHERE item_id NOT IN (SELECT item_id FROM current)"
        ),
        "target_similarity_by_year": (
            f"WITH cur AS ({CURRENT_RATINGS_SQL}) "
            "SELECT CAST(year(timezone('UTC', t.rated_at)) AS INTEGER) AS year, o.item_id, "
            "CASE WHEN sqrt(sum(t.rating * t.rating)) * sqrt(sum(o.rating * o.rating)) = 0 THEN 0.0 "
            "ELSE sum(t.rating * o.rating) / (sqrt(sum(t.rating * t.rating)) * sqrt(sum(o.rating * o.rating))) END AS score, "
            "count(*) AS support "
            "FROM cur t JOIN cur o ON t.user_id = o.user_id AND year(timezone('UTC', t.rated_at)) = year(timezone('UTC', o.rated_at)) "
            "AND o.item_id <> 50 WHERE t.item_id = 50 GROUP BY 1, 2"
        ),
        "content_neighbors_cold_start": cold_start_sql(colons, CURRENT_RATINGS_SQL),
        "stream_current_ratings_upsert": CURRENT_RATINGS_SQL,
        "stream_user_means": over_current(USER_MEANS_SQL),
        "stream_pair_moments": over_current(PAIR_MOMENTS_SQL),
        "stream_target_neighbors": over_current(_top(cos, 50, 0.5, 10)),
        "stream_dedup_events": "SELECT DISTINCT event_id, user_id, item_id, rating, rated_at, ingested_at FROM ratings",
        "stream_late_events_quarantine": (
            "SELECT DISTINCT event_id, user_id, item_id, rated_at, ingested_at, "
            "(epoch_us(ingested_at) - epoch_us(rated_at)) / 1e6 AS lag_s FROM ratings "
            "WHERE rated_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000"
        ),
        "stream_item_daily_counts": (
            "SELECT item_id, CAST(CAST(timezone('UTC', rated_at) AS DATE) AS TIMESTAMP) AS window_start, count(*) AS n_events, "
            f"avg(rating) AS mean_rating FROM {_COUNTED} GROUP BY 1, 2"
        ),
        "stream_trending_items": trending,
        "stream_user_sessions": sessions,
        "user_pair_load": over_current(
            "SELECT user_id, count(*) AS n_ratings, CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS co_ratings, "
            "CAST(CASE WHEN count(*) > 2000 THEN ceil(count(*) / 2000) ELSE 1 END AS INTEGER) AS n_blocks "
            "FROM current GROUP BY user_id"
        ),
    })
    return out
