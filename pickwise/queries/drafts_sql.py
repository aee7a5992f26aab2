"""DuckDB SQL equivalents of the draft and published dataset reports."""

from pickwise.queries.inputs_sql import (
    DRAFTS,
    EXAMPLES,
    LINES,
    PICKS,
    IS_SCORABLE,
    SPLIT,
)

NAMED_PICKS = f"""
WITH {PICKS}
SELECT match_id, slot, if(slot < 5, 'radiant', 'dire') AS side, hero_id, localized_name,
       if(slot < 5, radiant_win, NOT radiant_win) AS won
FROM picks LEFT JOIN heroes USING (hero_id)"""

DRAFT_ANOMALIES = f"""
WITH {PICKS}
SELECT match_id, CAST(count(*) FILTER (hero_id = 0) AS INT) AS padding,
       CAST(count(nullif(hero_id, 0)) - count(DISTINCT nullif(hero_id, 0)) AS INT) AS repeats,
       CAST(count(*) FILTER (hero_id <> 0 AND hero_name IS NULL) AS INT) AS unlisted,
       CAST(count(*) FILTER (hero_id NOT BETWEEN 0 AND 138) AS INT) AS outside_model
FROM picks LEFT JOIN heroes USING (hero_id)
GROUP BY match_id HAVING padding + repeats + unlisted + outside_model > 0"""

DRAFT_EDGES = f"""
WITH {PICKS}
SELECT match_id, own.slot, other.slot AS other_slot, own.hero_id, other.hero_id AS other_hero_id,
       if(own.slot // 5 = other.slot // 5, 'teammate', 'opponent') AS relation,
       CAST(if(relation = 'teammate', 0.25, 0.2) AS DOUBLE) AS weight
FROM picks AS own JOIN picks AS other USING (match_id) WHERE own.avg_rank_tier >= 60 AND own.slot <> other.slot"""

FLIPPED_EXAMPLES = f"""
WITH {DRAFTS}
SELECT * FROM (
    SELECT match_id, false AS flipped, draft, CAST(radiant_win AS DOUBLE) AS label FROM drafts
    UNION ALL
    SELECT match_id, true, draft[6:10] || draft[1:5], CAST(NOT radiant_win AS DOUBLE) FROM drafts
) WHERE label IS NOT NULL"""

HERO_DIFFERENCES = f"""
WITH {PICKS},
counted AS (
    SELECT match_id, radiant_win, CAST(hero_id AS INT) AS hero, CAST(sum(if(slot < 5, 1, -1)) AS INT) AS difference
    FROM picks WHERE {IS_SCORABLE} GROUP BY ALL
)
SELECT match_id, coalesce(list(hero ORDER BY hero) FILTER (hero * difference <> 0), []) AS hero_ids,
       coalesce(list(difference ORDER BY hero) FILTER (hero * difference <> 0), []) AS differences,
       CAST(radiant_win AS DOUBLE) AS label
FROM counted GROUP BY match_id, radiant_win"""

MINIBATCHES = f"""
WITH {EXAMPLES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY file_name, line_no) - 1 AS n
    FROM examples WHERE split IN ('train', 'val')
)
SELECT split, n // 512 AS batch_no, CAST(count(*) AS INT) AS examples, list(match_id ORDER BY n) AS match_ids,
       list(draft ORDER BY n) AS drafts, list(label ORDER BY n) AS labels
FROM numbered GROUP BY split, batch_no"""

DATASET_MANIFEST = f"""
WITH {LINES}
SELECT split, count(DISTINCT file_name) AS files, count(*) AS line_count, count(match_id) AS records,
       count(DISTINCT match_id) AS matches, min(match_id) AS min_match_id, max(match_id) AS max_match_id,
       count(match_id) FILTER (split <> {SPLIT}) AS misplaced
FROM lines GROUP BY split"""
