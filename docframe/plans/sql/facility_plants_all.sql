-- One row per facility and distinct resolvable plant; facilities without one keep a null row.
WITH f AS (
  SELECT _id AS facility_id, facility_name AS facility, meta.mapping.atlas AS facility_atlas,
         list_transform(list_filter(string_split(meta.hierarchy.parents.loc_plants, ','),
                                    lambda x: regexp_full_match(x, '[0-9a-fA-F]{24}')), lambda x: lower(x)) AS ids
  FROM facilities),
m AS (
  SELECT DISTINCT f.facility_id, p._id AS plant_id, p.plant_name AS plant,
         p.meta.mapping.atlas AS plant_atlas, p.meta.mapping.sap AS plant_sap
  FROM f JOIN plants p ON list_contains(f.ids, p._id))
SELECT f.facility_id, f.facility, f.facility_atlas, m.plant_id, m.plant, m.plant_atlas, m.plant_sap
FROM f LEFT JOIN m ON m.facility_id = f.facility_id
