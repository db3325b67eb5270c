-- Stored nutrition table with the six later nutrients as doubles.
SELECT * REPLACE (CAST(trans_fat AS DOUBLE) AS trans_fat, CAST(potassium AS DOUBLE) AS potassium,
                  CAST(vitamin_a AS DOUBLE) AS vitamin_a, CAST(vitamin_c AS DOUBLE) AS vitamin_c,
                  CAST(calcium AS DOUBLE) AS calcium, CAST(iron AS DOUBLE) AS iron)
FROM nutrition_store
