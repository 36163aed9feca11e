-- Movies whose title tokens contain both 'lantern' and 'heist'.
SELECT _id, title, year, plot FROM movies
WHERE list_has_all(regexp_extract_all(lower(replace(title, 'İ', 'i̇')), '[\p{L}\p{M}\p{Nd}]+'), ['lantern', 'heist'])
