SELECT CAST(row_number() OVER (ORDER BY count(movie_title) DESC, decade NULLS LAST) AS INT) AS place,
       decade, count(movie_title) AS movie_count, avg(rating) AS rating_mean
FROM dated_movies GROUP BY decade
QUALIFY place <= 10
