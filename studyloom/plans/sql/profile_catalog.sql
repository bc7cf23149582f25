-- Each request's data profiles.
SELECT * FROM profiles
