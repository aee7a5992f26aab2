"""DuckDB SQL equivalents of the match store reports."""

from pickwise.queries.inputs_sql import (
    MATCHES,
    PATCH_JOIN_CONDITION,
    RECORDS,
    SPLIT,
    STATE,
    IS_VALID_DRAFT,
    hero_list,
    is_parseable,
)

_LATEST_RECORDS = f"""{RECORDS},
newest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY written_at DESC, file_name DESC, element_no DESC) = 1
)"""

TYPED_MATCHES = f"""
WITH {RECORDS}
SELECT file_name, element_no, match_id, {hero_list("radiant_team")} AS radiant_heroes,
       {hero_list("dire_team")} AS dire_heroes, avg_rank_tier, radiant_win, start_time
FROM records"""

QUARANTINED_INPUT = f"""
WITH {RECORDS}
SELECT file_name, element_no, match_id,
       CASE WHEN match_id IS NULL THEN 'not_a_record'
            WHEN NOT ({is_parseable("radiant_team")} AND {is_parseable("dire_team")}) THEN 'bad_team'
            WHEN NOT {IS_VALID_DRAFT} THEN 'wrong_team_size'
            WHEN avg_rank_tier IS NULL THEN 'no_rank'
            WHEN radiant_win IS NULL THEN 'no_outcome'
            WHEN start_time IS NULL THEN 'no_start_time' END AS reason
FROM elements WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, -1, NULL, CASE WHEN readable IS NULL THEN 'stray_file' ELSE 'unreadable_file' END
FROM stored_files LEFT JOIN batch_files USING (file_name) WHERE readable IS NOT true AND file_name <> 'cache.json'"""

BATCH_FILE_AUDIT = f"""
WITH {RECORDS},
marked AS (
    SELECT file_name, match_id, count(DISTINCT file_name) OVER (PARTITION BY match_id) > 1 AS shared,
           coalesce(match_id < lag(match_id) OVER (PARTITION BY file_name ORDER BY element_no), true) AS falls
    FROM records
),
sizes AS (
    SELECT file_name, readable, CAST(coalesce(json_array_length(document), 0) AS BIGINT) AS elements FROM batch_files
)
SELECT file_name, readable, elements, count(match_id) AS records,
       min(match_id) AS min_match_id, max(match_id) AS max_match_id,
       file_name = max(match_id) || '.json' AS named_right, bool_and(falls) AS descending,
       count(*) FILTER (shared) AS shared_records
FROM sizes LEFT JOIN marked USING (file_name) GROUP BY file_name, readable, elements"""

RECORD_KEY_PROFILE = f"""
WITH {RECORDS}
SELECT entry.key AS key_name,
       CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type,
       count(*) AS records, count(*) / (SELECT count(*) FROM records) AS share,
       min(match_id) AS min_match_id, max(match_id) AS max_match_id
FROM records, json_each(element) AS entry GROUP BY 1, 2"""

REPAIRED_BOUNDARIES = f"""
WITH {RECORDS}, {STATE}
SELECT (SELECT earliest FROM state) AS saved_earliest, (SELECT latest FROM state) AS saved_latest,
       min(match_id) AS stored_earliest, max(match_id) AS stored_latest, count(*) AS records,
       least((SELECT earliest FROM state), min(match_id)) AS earliest,
       greatest((SELECT latest FROM state), max(match_id)) AS latest
FROM records"""

REPACKED_FILES = f"""
WITH {_LATEST_RECORDS}
SELECT max(match_id) || '.json' AS file_name, batch_no, count(*) AS matches, min(match_id) AS min_match_id,
       CAST(coalesce(sum(avg_rank_tier), 0) AS BIGINT) AS rank_sum
FROM (SELECT *, (row_number() OVER (ORDER BY match_id DESC) - 1) // 1000 AS batch_no FROM newest) GROUP BY batch_no"""

MERGED_MATCH_TABLE = f"""
WITH {_LATEST_RECORDS}, {MATCHES},
stored AS (
    SELECT match_id, written_at, struct_pack(radiant_team, dire_team, avg_rank_tier, radiant_win, start_time) AS before
    FROM newest
),
served AS (
    SELECT match_id, fetched_at, struct_pack(radiant_team, dire_team, avg_rank_tier, radiant_win, start_time) AS after
    FROM matches
),
merged AS (
    SELECT *, CASE WHEN written_at IS NULL THEN 'inserted'
                   WHEN fetched_at > written_at AND after IS DISTINCT FROM before THEN 'updated'
                   ELSE 'kept' END AS action
    FROM stored FULL JOIN served USING (match_id)
)
SELECT match_id, unnest(CASE WHEN action = 'kept' THEN before ELSE after END), action FROM merged"""

UNCOLLECTED_MATCHES = f"""
WITH {RECORDS}, {STATE}
SELECT match_id, count(*) AS deliveries,
       CASE WHEN coalesce(match_id > (SELECT latest FROM state), true) THEN 'newer'
            WHEN match_id < (SELECT earliest FROM state) THEN 'older' ELSE 'missed' END AS zone
FROM match_feed ANTI JOIN records USING (match_id) GROUP BY match_id"""

COLLECTION_GAPS = f"""
WITH {RECORDS},
ids AS (SELECT DISTINCT match_id, match_id IN (SELECT match_id FROM records) AS stored FROM match_feed),
walked AS (
    SELECT *, count(*) FILTER (stored) OVER rising AS stretch,
           lag(match_id) OVER rising AS below, lead(match_id) OVER rising AS above
    FROM ids WINDOW rising AS (ORDER BY match_id)
)
SELECT min(match_id) AS min_match_id, max(match_id) AS max_match_id, count(*) AS matches,
       first(below ORDER BY match_id) AS stored_below, last(above ORDER BY match_id) AS stored_above
FROM walked WHERE NOT stored GROUP BY stretch"""

DATASET_VERSIONS = f"""
WITH {RECORDS},
firsts AS (
    SELECT *, CASE WHEN written_at < '2022-11-01' THEN 0 WHEN written_at < '2022-12-01' THEN 1 ELSE 2 END AS added
    FROM records WHERE {IS_VALID_DRAFT} AND avg_rank_tier >= 60
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY written_at, file_name, element_no) = 1
)
SELECT 'matches:v' || unnest(range(added, 3)) AS dataset_ref, match_id, {SPLIT} AS split, avg_rank_tier,
       file_name AS source_file, 'matches:v' || added AS added_in
FROM firsts"""

DAYS_BY_LOAD = f"""
WITH loads(load_no, cutoff) AS (VALUES (1, TIMESTAMP '2023-01-01'), (2, '2023-02-02'), (3, 'infinity')),
loaded AS (
    SELECT *, CASE WHEN start_time BETWEEN 0 AND 253402300799
                   THEN DATE '1970-01-01' + CAST(start_time // 86400 AS INT) END AS match_day
    FROM match_feed JOIN loads ON fetched_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY load_no, match_id ORDER BY fetched_at DESC) = 1
),
compared AS (
    SELECT load_no + step AS load_no, match_day, bool_or(step = 0) AS is_there, count(*) = 1 AS differs,
           any_value(avg_rank_tier) AS rank, any_value(trains) AS trains
    FROM (
        SELECT *, unnest([0, 1]) AS step, {IS_VALID_DRAFT} AND avg_rank_tier >= 30
               AND EXISTS (FROM game_patches WHERE patch_name = 'patch_d' AND {PATCH_JOIN_CONDITION}) AS trains
        FROM loaded
    )
    GROUP BY load_no + step, match_day, match_id, fetched_at
)
SELECT load_no, match_day, count(*) FILTER (is_there) AS matches,
       CAST(coalesce(sum(rank) FILTER (is_there), 0) AS BIGINT) AS rank_sum, bool_or(differs) AS replaced,
       count(*) FILTER (is_there AND trains) AS patch_matches
FROM compared WHERE load_no <= 3 GROUP BY ALL"""

LISTED_MATCH_OCCURRENCES = f"""
WITH {RECORDS},
seen AS (
    SELECT match_id, 'feed' AS source, 'match_feed' AS place, radiant_win FROM match_feed
    UNION ALL SELECT match_id, 'store', file_name, radiant_win FROM records
    UNION ALL SELECT match_id, 'predictions', CAST(run_id AS VARCHAR), radiant_win FROM prediction_log
)
SELECT match_id, coalesce(source, 'none') AS source, coalesce(place, '') AS place, count(seen.source) AS sightings,
       count(*) FILTER (radiant_win) AS radiant_wins, count(*) FILTER (NOT radiant_win) AS dire_wins
FROM (SELECT DISTINCT match_id FROM parsed_listing) LEFT JOIN seen USING (match_id) GROUP BY ALL"""
