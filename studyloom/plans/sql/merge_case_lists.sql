-- Each request's four case lists.
SELECT * FROM case_lists
