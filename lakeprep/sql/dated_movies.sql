-- Every movie with its year as a number and its decade.
SELECT movie_title,
       CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]{1,9}') THEN CAST(trim(year, ' ') AS INT) END AS release_year,
       rating, CAST(floor(release_year / 10) * 10 AS BIGINT) AS decade
FROM movies
