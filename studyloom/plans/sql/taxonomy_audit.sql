-- Faults of the taxonomy.
SELECT code, 'unknown_parent' AS problem FROM tumor_types
WHERE parent IS NOT NULL AND upper(parent) NOT IN (SELECT code FROM tumor_types)
UNION ALL SELECT code, 'extra_root' FROM tumor_types WHERE parent IS NULL AND code <> 'TISSUE'
UNION ALL
SELECT t.code, 'wrong_level'
FROM tumor_types t LEFT JOIN tumor_types p ON p.code = upper(t.parent)
WHERE t.level <> p.level + 1 OR (t.parent IS NULL AND t.level <> 0)
UNION ALL SELECT code, 'cycle' FROM paths WHERE parent = code
UNION ALL SELECT code, 'not_upper_case' FROM tumor_types WHERE code <> upper(code)
