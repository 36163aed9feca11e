-- Movies sharing a genre with Action, Adventure or Sci-Fi.
SELECT _id, title, year, genres FROM movies WHERE list_has_any(genres, ['Action', 'Adventure', 'Sci-Fi'])
