SELECT * FROM dated_movies
