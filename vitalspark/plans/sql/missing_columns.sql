-- Export files whose header lacks columns their source requires.
SELECT path, subject_id, source, missing FROM (
  SELECT path, subject_id, source,
         CASE source WHEN 'meals' THEN list_filter(['Date', 'Meal', 'Calories', 'Protein (g)', 'Carbohydrates (g)', 'Fat (g)'], lambda r: NOT list_contains(list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), r))
                     WHEN 'workouts' THEN list_filter(['Activity Type', 'Date', 'Calories'], lambda r: NOT list_contains(list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), r))
                     WHEN 'scale' THEN list_filter(['Time of Measurement', 'Weight(lb)', 'BMI', 'Body Fat(%)'], lambda r: NOT list_contains(list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), r)) END AS missing
  FROM export_files WHERE header IS NOT NULL)
WHERE len(missing) > 0
