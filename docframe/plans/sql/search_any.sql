-- Movies whose title tokens contain 'citadel' or 'marauder'.
SELECT _id, title, year, plot FROM movies
WHERE list_has_any(regexp_extract_all(lower(replace(title, 'İ', 'i̇')), '[\p{L}\p{M}\p{Nd}]+'), ['citadel', 'marauder'])
