WITH RECURSIVE moves AS (
    SELECT DISTINCT seq, old_film_id, new_film_id FROM film_changes
    WHERE op = 'update' AND old_film_id <> new_film_id
),
journeys AS (
    SELECT old_film_id AS origin, min(seq) AS seq, arg_min(new_film_id, seq) AS reached
    FROM moves
    GROUP BY ALL
    UNION ALL
    SELECT origin, min(m.seq), arg_min(m.new_film_id, m.seq)
    FROM journeys j JOIN moves m ON m.old_film_id = j.reached AND m.seq > j.seq
    GROUP BY origin
),
destinations AS (SELECT origin, arg_max(reached, seq) AS reached FROM journeys GROUP BY origin)
SELECT table_name, row_id, origin AS old_film_id, coalesce(reached, origin) AS film_id
FROM (
    SELECT 'films' AS table_name, film_id AS row_id, film_id AS origin FROM films
    UNION ALL SELECT 'inventory', inventory_id, film_id FROM inventory
    UNION ALL SELECT 'film_actors', actor_id, film_id FROM film_actors
)
LEFT JOIN destinations USING (origin)
