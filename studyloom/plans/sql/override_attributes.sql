-- The final definition of each merged column.
SELECT * FROM final_definitions
