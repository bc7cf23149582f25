-- Each sample's altered genes.
WITH events AS (
    SELECT study_id, sample_id, gene, kind, variant, NULL AS change FROM called
    UNION ALL
    SELECT study_id, sample_id, gene, kind, NULL, CASE WHEN amount > 0 THEN 'AMP' ELSE 'DEL' END
    FROM study_cells
    WHERE kind = 'cna' AND used AND abs(amount) >= 2 AND sample_id <> 'Entrez_Gene_Id'
    UNION ALL
    SELECT study_id, cell['Tumor_Sample_Barcode'], cell['Hugo_Symbol'], kind, NULL, NULL
    FROM study_rows WHERE kind = 'fusions'
    UNION ALL
    SELECT study_id, cell['Sample_Id'],
           unnest([cell['Site1_Hugo_Symbol'], cell['Site2_Hugo_Symbol']]), kind, NULL, NULL
    FROM study_rows WHERE kind = 'sv'
)
SELECT study_id, sample_id, gene, count(DISTINCT variant) AS n_variants, max(change) AS cna,
       bool_or(kind = 'fusions') AS has_fusion, bool_or(kind = 'sv') AS has_sv
FROM events
WHERE sample_id <> '' AND gene <> ''
GROUP BY ALL
