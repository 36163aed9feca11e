-- Movies whose title tokens contain 'heist'.
SELECT _id, title, year, plot FROM movies
WHERE list_contains(regexp_extract_all(lower(replace(title, 'İ', 'i̇')), '[\p{L}\p{M}\p{Nd}]+'), 'heist')
