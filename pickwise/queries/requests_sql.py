"""DuckDB SQL equivalent of the hero name usage report."""

HERO_NAME_USAGE = """
WITH entries AS (
    SELECT request_id, unnest(hero_names) AS requested_name
    FROM (SELECT DISTINCT request_id, hero_names FROM draft_requests)
),
used AS (
    SELECT requested_name, count(*) AS uses, count(DISTINCT request_id) AS requests
    FROM entries WHERE requested_name IS NOT NULL GROUP BY ALL
)
SELECT requested_name, max(hero_id) AS hero_id, arg_max(hero_name, hero_id) AS hero_name,
       count(hero_id) AS candidates, uses, requests
FROM used LEFT JOIN heroes ON requested_name = localized_name GROUP BY requested_name, uses, requests"""
