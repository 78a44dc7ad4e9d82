"""Reference SQL (DuckDB) for the countdown, over a view named countdown_seeds.

The minus-one loop has a closed form: a positive seed v ends at 0 after v steps, any
other seed at v - 1 after one step.
"""

COUNTDOWN = r"""
SELECT seed_id, CASE WHEN v >= 1 THEN 0 ELSE v - 1 END::BIGINT AS final_value,
       CASE WHEN v >= 1 THEN v ELSE 1 END::BIGINT AS steps
FROM countdown_seeds WHERE v IS NOT NULL
"""
