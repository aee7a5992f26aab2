"""SQL expressions and CTEs shared by the DuckDB report queries."""

_HERO_ID_PATTERN = " *[+-]?[0-9]{1,9} *"


def is_parseable(team_col: str) -> str:
    return f"coalesce(regexp_full_match({team_col}, '{_HERO_ID_PATTERN}(,{_HERO_ID_PATTERN})*'), false)"


def hero_list(team_col: str) -> str:
    return f"CASE WHEN {is_parseable(team_col)} THEN [TRY_CAST(trim(entry) AS INT) FOR entry IN string_split({team_col}, ',')] END"


def json_integer(expr: str, sql_type: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(({expr})::VARCHAR AS {sql_type}) END"


def json_text(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) = 'VARCHAR' THEN ({expr}) ->> '$' END"


IS_VALID_DRAFT = f"coalesce(len({hero_list('radiant_team')}) = 5 AND len({hero_list('dire_team')}) = 5, false)"
DRAFT = f"list_concat({hero_list('radiant_team')}, {hero_list('dire_team')})"
IS_SCORABLE = "list_min(draft) >= 0 AND list_max(draft) <= 138"
IN_TRAINING_PATCH = "coalesce(start_time BETWEEN 1669680000 AND 1678060800, false)"
RANK_BAND = "CAST(floor(avg_rank_tier / 10) * 10 AS INT)"
BUCKET = "(match_id % 1000 + 1000) % 1000"
SPLIT = f"CASE WHEN {BUCKET} <= 800 THEN 'train' WHEN {BUCKET} <= 900 THEN 'val' ELSE 'test' END"
PATCH_JOIN_CONDITION = """start_time >= coalesce(epoch(start_date), '-infinity'::DOUBLE)
    AND start_time <= coalesce(epoch(end_date), 'infinity'::DOUBLE)"""

MATCHES = """matches AS (
    SELECT * FROM match_feed QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
)"""

DRAFTS = f"{MATCHES}, drafts AS (SELECT *, {DRAFT} AS draft FROM matches WHERE {IS_VALID_DRAFT})"

PICKS = f"""{DRAFTS},
picks AS (SELECT *, CAST(unnest(range(10)) AS INT) AS slot, CAST(unnest(draft) AS BIGINT) AS hero_id FROM drafts)"""

TEAMS = f"""{DRAFTS},
sides AS (
    SELECT *, draft[1:5] AS own, draft[6:10] AS other, radiant_win AS won FROM drafts
    UNION ALL
    SELECT *, draft[6:10], draft[1:5], NOT radiant_win FROM drafts
),
teams AS (
    SELECT *, list_sort(list_distinct([hero FOR hero IN own IF hero <> 0])) AS hero_set,
           list_distinct([hero FOR hero IN other IF hero <> 0]) AS opponent_set
    FROM sides WHERE won IS NOT NULL
)"""

_RECORD_FIELDS = f"""{json_integer("element -> 'match_id'", "BIGINT")} AS match_id,
    {json_text("element -> 'radiant_team'")} AS radiant_team,
    {json_text("element -> 'dire_team'")} AS dire_team,
    {json_integer("element -> 'avg_rank_tier'", "INT")} AS avg_rank_tier,
    CASE WHEN (element -> 'radiant_win')::VARCHAR IN ('true', '1') THEN true
         WHEN (element -> 'radiant_win')::VARCHAR IN ('false', '0') THEN false END AS radiant_win,
    {json_integer("element -> 'start_time'", "BIGINT")} AS start_time"""

RECORDS = rf"""batch_files AS (
    SELECT *, TRY_CAST(payload AS JSON) AS document, coalesce(json_type(document) = 'ARRAY', false) AS readable
    FROM stored_files WHERE regexp_full_match(file_name, '[0-9]+\.json')
),
elements AS (
    SELECT *, {_RECORD_FIELDS}
    FROM (
        SELECT file_name, written_at, unnest(items) AS element, CAST(unnest(range(len(items))) AS INT) AS element_no
        FROM (SELECT *, json_extract(document, '$[*]') AS items FROM batch_files WHERE readable)
    )
),
records AS (SELECT * FROM elements WHERE match_id IS NOT NULL)"""

STATE = f"""state AS (
    SELECT max(nullif({json_integer("document -> 'earliest'", "BIGINT")}, 0)) AS earliest,
           max(nullif({json_integer("document -> 'latest'", "BIGINT")}, 0)) AS latest
    FROM (SELECT TRY_CAST(payload AS JSON) AS document FROM stored_files WHERE file_name = 'cache.json')
)"""

LINES = f"""lines AS (
    SELECT file_name, line_no, coalesce(nullif(regexp_extract(file_name, '^(train|val|test)'), ''), 'other') AS split,
           {_RECORD_FIELDS}
    FROM (SELECT *, TRY_CAST(line_text AS JSON) AS element FROM dataset_lines)
)"""

EXAMPLES = f"""{LINES},
examples AS (
    SELECT *, {DRAFT} AS draft, CAST(radiant_win AS DOUBLE) AS label FROM lines
    WHERE match_id IS NOT NULL AND radiant_win IS NOT NULL AND avg_rank_tier >= 30 AND {IN_TRAINING_PATCH}
      AND {IS_VALID_DRAFT} AND {IS_SCORABLE}
)"""
