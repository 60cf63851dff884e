SELECT decade, count(movie_title) AS movie_count, avg(rating) AS rating_mean FROM dated_movies GROUP BY ALL
