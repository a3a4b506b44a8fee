SELECT film_id, title, description, release_year, language_name AS language, rating, length,
       rental_duration, rental_rate, replacement_cost, category
FROM described_films
