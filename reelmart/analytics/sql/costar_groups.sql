WITH RECURSIVE costars AS (
    SELECT DISTINCT a.actor_id AS here, b.actor_id AS there
    FROM known_roles a JOIN known_roles b USING (film_id)
),
-- Only an actor without a smaller costar can be the smallest of a group.
reach AS (
    SELECT actor_id AS origin, actor_id FROM actors
    WHERE actor_id NOT IN (SELECT here FROM costars WHERE there < here)
    UNION
    SELECT origin, there FROM reach JOIN costars ON here = actor_id WHERE there > origin
)
SELECT actor_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY actor_id
