"""DuckDB SQL equivalents of the hero embedding reports."""

from pickwise.queries.inputs_sql import DRAFTS, PICKS, IS_SCORABLE

_VECTORS = """vectors AS (
    SELECT model_ref, hero_id, weights[hero_id * dims[2] + 1 : (hero_id + 1) * dims[2]] AS embedding
    FROM (SELECT *, unnest(range(dims[1])) AS hero_id FROM model_weights WHERE tensor_name = 'embedding')
)"""


def _embedding_entries_sql(model_ref: str) -> str:
    """Build CTEs that explode scorable drafts into one row per pick and embedding dimension."""
    return f"""{PICKS}, {_VECTORS},
entries AS (
    SELECT match_id, slot, unnest(range(len(embedding))) AS dimension, CAST(unnest(embedding) AS DOUBLE) AS entry
    FROM picks JOIN vectors USING (hero_id) WHERE model_ref = '{model_ref}' AND {IS_SCORABLE}
)"""


PICK_EMBEDDINGS = f"""
WITH {PICKS}, {_VECTORS}
SELECT match_id, slot, hero_id, embedding
FROM picks LEFT JOIN (SELECT * FROM vectors WHERE model_ref = 'model:v2') USING (hero_id)"""

HERO_VECTORS = f"""
WITH {DRAFTS}, {_VECTORS},
counts AS (SELECT hero_id, count(*) AS picks FROM (SELECT unnest(draft) AS hero_id FROM drafts) GROUP BY ALL)
SELECT model_ref, hero_id, localized_name, embedding,
       sqrt(list_sum([entry * entry FOR entry IN CAST(embedding AS DOUBLE[])])) AS vector_length,
       coalesce(picks, 0) AS picks
FROM saved_models JOIN vectors USING (model_ref) LEFT JOIN heroes USING (hero_id) LEFT JOIN counts USING (hero_id)"""

TEAM_DIFFERENCES = f"""
WITH {_embedding_entries_sql("model:v1")}
SELECT match_id, list(total ORDER BY dimension) AS difference
FROM (SELECT match_id, dimension, sum(if(slot < 5, entry, -entry)) AS total FROM entries GROUP BY ALL) GROUP BY ALL"""

NEIGHBOR_MEANS = f"""
WITH {_embedding_entries_sql("model:v2")},
sums AS (
    SELECT match_id, dimension, sum(entry) FILTER (slot < 5) AS radiant, sum(entry) FILTER (slot >= 5) AS dire
    FROM entries GROUP BY ALL
)
SELECT match_id, slot, list((if(slot < 5, radiant, dire) - entry) / 4 ORDER BY dimension) AS teammate_mean,
       list(if(slot < 5, dire, radiant) / 5 ORDER BY dimension) AS opponent_mean
FROM entries JOIN sums USING (match_id, dimension) GROUP BY match_id, slot"""
