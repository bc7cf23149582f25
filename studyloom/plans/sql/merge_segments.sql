-- Typed segments.
SELECT * EXCLUDE (n_columns, ord) FROM segments WHERE n_columns > 1
