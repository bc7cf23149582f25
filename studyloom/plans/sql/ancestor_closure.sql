-- Every code's path.
SELECT code, ancestor, distance, ancestor_level FROM paths SEMI JOIN tumor_types USING (code)
