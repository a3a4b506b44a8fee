SELECT DISTINCT film_id, actor_id FROM known_roles
