-- Each request's segment descriptor.
SELECT * FROM segment_meta
