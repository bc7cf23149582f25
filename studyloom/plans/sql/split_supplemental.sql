-- Each sheet row's sample and patient columns.
SELECT source_id, file_name, line_no, entity, [n FOR n IN r.names IF n IN from_sheets] AS names,
       [cell[n] FOR n IN r.names IF n IN from_sheets] AS cells
FROM file_rows r JOIN entity_columns ON kind = 'sheet'
