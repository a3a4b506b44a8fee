SELECT * EXCLUDE (last_update) FROM actors
