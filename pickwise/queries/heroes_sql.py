"""DuckDB SQL equivalents of the hero reports."""

from pickwise.queries.inputs_sql import PATCH_JOIN_CONDITION, RANK_BAND, TEAMS

_PATCH_PICKS = f"""{TEAMS},
patch_teams AS (SELECT *, {RANK_BAND} AS rank_band FROM teams JOIN game_patches ON {PATCH_JOIN_CONDITION}),
patch_picks AS (
    SELECT patch_name, rank_band, won, cell_teams, CAST(unnest(hero_set) AS BIGINT) AS hero_id
    FROM (SELECT *, count(*) OVER (PARTITION BY patch_name, rank_band) AS cell_teams FROM patch_teams)
)"""

HERO_WIN_RATES = f"""
WITH {_PATCH_PICKS}
SELECT patch_name, rank_band, hero_id, localized_name, count(*) AS picks, count(*) FILTER (won) AS wins,
       wins / picks AS win_rate, picks / (max(cell_teams) / 2) AS pick_rate
FROM patch_picks LEFT JOIN heroes USING (hero_id) GROUP BY 1, 2, 3, 4"""

HERO_PATCH_SHIFTS = f"""
WITH {_PATCH_PICKS},
counts AS (SELECT patch_name, hero_id, count(*) AS picks, count(*) FILTER (won) AS wins FROM patch_picks GROUP BY ALL),
succession AS (
    SELECT patch_name, lag(patch_name) OVER (ORDER BY start_date NULLS FIRST, patch_name) AS previous_patch
    FROM game_patches
)
SELECT later.patch_name, later.hero_id, previous_patch, later.picks, earlier.picks AS previous_picks,
       later.wins / later.picks AS win_rate, earlier.wins / earlier.picks AS previous_win_rate,
       CASE sign(later.wins * earlier.picks - earlier.wins * later.picks)
            WHEN 1 THEN 'up' WHEN 0 THEN 'same' ELSE 'down' END AS trend
FROM counts AS later JOIN succession USING (patch_name)
JOIN counts AS earlier ON earlier.patch_name = previous_patch AND earlier.hero_id = later.hero_id"""

TEAMMATE_SYNERGIES = f"""
WITH {TEAMS},
members AS (SELECT hero_set, won, CAST(unnest(hero_set) AS BIGINT) AS hero_id FROM teams),
rates AS (SELECT hero_id AS hero, count(*) FILTER (won) / count(*) AS rate FROM members GROUP BY hero_id),
pairs AS (SELECT hero_id, won, CAST(unnest(hero_set) AS BIGINT) AS other_hero_id FROM members)
SELECT hero_id, other_hero_id, count(*) AS games, count(*) FILTER (won) AS wins, wins / games AS win_rate,
       win_rate / nullif(max(own.rate + other.rate) / 2, 0) AS lift
FROM pairs JOIN rates AS own ON own.hero = hero_id JOIN rates AS other ON other.hero = other_hero_id
WHERE hero_id < other_hero_id GROUP BY 1, 2"""

OPPONENT_COUNTERS = f"""
WITH {TEAMS},
members AS (SELECT opponent_set, won, CAST(unnest(hero_set) AS BIGINT) AS hero_id FROM teams),
pairs AS (SELECT hero_id, won, CAST(unnest(opponent_set) AS BIGINT) AS opponent_id FROM members),
counts AS (
    SELECT hero_id, opponent_id, count(*) AS games, count(*) FILTER (won) AS wins, wins / games AS win_rate
    FROM pairs WHERE hero_id <> opponent_id GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY hero_id ORDER BY win_rate, games DESC, opponent_id) AS INT) AS place
FROM counts"""

FREQUENT_HERO_SETS = f"""
WITH {TEAMS},
masked AS (SELECT hero_set AS members, won, unnest(range(1 << len(hero_set))) AS mask FROM teams),
subsets AS (SELECT won, [members[i + 1] FOR i IN range(5) IF (mask >> i) & 1 = 1] AS subset FROM masked)
SELECT array_to_string(subset, ',') AS hero_set, CAST(len(subset) AS INT) AS set_size,
       count(*) AS teams, count(*) FILTER (won) AS wins
FROM subsets WHERE len(subset) >= 2 GROUP BY subset HAVING count(*) * 500 >= (SELECT count(*) FROM teams)"""
