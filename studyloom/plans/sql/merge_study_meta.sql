-- Each request's study descriptor.
SELECT * FROM study_meta
