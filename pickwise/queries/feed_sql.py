"""DuckDB SQL equivalents of the match feed reports."""

from pickwise.queries.inputs_sql import (
    BUCKET,
    DRAFT,
    IN_TRAINING_PATCH,
    MATCHES,
    PATCH_JOIN_CONDITION,
    SPLIT,
    STATE,
    IS_VALID_DRAFT,
    hero_list,
)

PARSED_TEAMS = f"""
SELECT match_id, {hero_list("radiant_team")} AS radiant_heroes, {hero_list("dire_team")} AS dire_heroes,
       {IS_VALID_DRAFT} AS is_valid, CASE WHEN is_valid THEN {DRAFT} END AS draft
FROM match_feed"""

MATCHES_BY_DATE_RANGE = f"""
WITH {MATCHES}
SELECT 'until' AS range_name, match_id, start_time FROM matches WHERE start_time <= epoch(DATE '2022-09-27')
UNION ALL
SELECT 'between', match_id, start_time FROM matches
WHERE start_time BETWEEN epoch(DATE '2022-09-27') AND epoch(DATE '2022-11-29')
UNION ALL
SELECT 'since', match_id, start_time FROM matches WHERE start_time >= epoch(DATE '2023-03-06')"""

EVALUATION_MATCHES = f"""
WITH {MATCHES}
SELECT match_id, coalesce(avg_rank_tier >= 60, false) AS high_rank, coalesce(start_time >= 1678060800, false) AS recent
FROM matches WHERE {IS_VALID_DRAFT} AND (high_rank OR recent) AND NOT {IN_TRAINING_PATCH}"""

FILTER_FUNNEL = f"""
WITH {MATCHES}
SELECT cluster_id, count(*) AS matches, count(*) FILTER (ok) AS valid,
       count(*) FILTER (ok AND avg_rank_tier IS NULL) AS unranked,
       count(*) FILTER (ok AND avg_rank_tier >= 30) AS rank_30,
       count(*) FILTER (ok AND avg_rank_tier >= 60) AS rank_60,
       count(*) FILTER (ok AND avg_rank_tier >= 30 AND {IN_TRAINING_PATCH}) AS training,
       count(*) - training AS discarded
FROM (SELECT *, {IS_VALID_DRAFT} AS ok FROM matches) GROUP BY cluster_id"""

MATCH_PATCHES = f"""
WITH {MATCHES} SELECT match_id, patch_name, start_time FROM matches LEFT JOIN game_patches ON {PATCH_JOIN_CONDITION}"""

SPLIT_SUMMARY = f"""
WITH {MATCHES}
SELECT {SPLIT} AS split, count(*) AS matches, count(radiant_win) AS labelled,
       count(*) FILTER (radiant_win) AS radiant_wins, radiant_wins / nullif(labelled, 0) AS radiant_win_rate,
       min(match_id) AS min_match_id, max(match_id) AS max_match_id
FROM matches WHERE {IS_VALID_DRAFT} AND avg_rank_tier >= 60 GROUP BY split"""

CUSTOM_SPLITS = f"""
SELECT DISTINCT match_id, CAST({BUCKET} AS INT) AS bucket,
       CASE WHEN bucket <= 700 THEN 'train' WHEN bucket <= 850 THEN 'val' ELSE 'test' END AS split
FROM match_feed"""

KEYSET_PAGES = f"""
WITH {MATCHES}, {STATE}
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY match_id DESC) AS INT) AS place,
       match_id, start_time, radiant_team, dire_team
FROM (
    SELECT 'newest' AS page, * FROM matches
    UNION ALL
    SELECT 'below_cursor', * FROM matches WHERE coalesce(match_id < (SELECT latest FROM state), true)
) QUALIFY place <= 100"""

_PAGES = """
SELECT page_no, lag(min(match_id)) OVER (ORDER BY page_no) AS cursor_id,
       max(match_id) AS max_match_id, min(match_id) AS min_match_id, count(*) AS matches
FROM (SELECT match_id, (row_number() OVER (ORDER BY match_id DESC) - 1) // 100 AS page_no FROM ids) GROUP BY page_no"""

FEED_PAGES = f"""
WITH {STATE},
ids AS (SELECT DISTINCT match_id FROM match_feed WHERE coalesce(match_id > (SELECT latest FROM state), true))
{_PAGES}"""

LISTING_PAGES = f"WITH ids AS (SELECT DISTINCT match_id FROM parsed_listing) {_PAGES}"

LISTED_MATCHES = f"""
WITH {MATCHES}
SELECT match_id, listings, fetched_at IS NOT NULL AS found,
       radiant_team, dire_team, avg_rank_tier, radiant_win, start_time
FROM (SELECT match_id, count(*) AS listings FROM parsed_listing GROUP BY ALL) LEFT JOIN matches USING (match_id)"""

CLUSTER_DAILY_VOLUME = f"""
WITH {MATCHES},
waits AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(start_time / 86400) AS INT) AS match_day,
           start_time - lag(start_time) OVER (PARTITION BY cluster_id ORDER BY start_time, match_id) AS wait
    FROM matches WHERE cluster_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT cluster_id, match_day, count(*) AS matches, count(*) FILTER (avg_rank_tier >= 60) AS high_rank,
       CAST(sum(count(*)) OVER week AS BIGINT) AS week_matches, max(wait) AS longest_wait
FROM waits GROUP BY cluster_id, match_day
WINDOW week AS (PARTITION BY cluster_id ORDER BY match_day RANGE INTERVAL 6 DAYS PRECEDING)"""
