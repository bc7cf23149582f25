-- The terms that all statements are written in: files, rows, listings, merged samples and paths.
-- They favour plainness over speed, and share no logic with the Spark jobs that they check.
WITH RECURSIVE
kind_names (kind, held_in, pattern) AS (
    VALUES
        ('sample', 'clinical', 'data_clinical_sample\.txt'),
        ('patient', 'clinical', 'data_clinical_patient\.txt'),
        ('sheet', 'sheet', '(?s).*'),
        ('cna', 'matrix', 'data_CNA\.txt'),
        ('ascna', 'matrix', 'data_CNA\.ascna\.txt'),
        ('mutations', 'mutation', 'data_mutations_extended\.txt'),
        ('uncalled', 'mutation', 'data_mutations_uncalled\.txt'),
        ('fusions', 'rearrangement', 'data_fusions\.txt'),
        ('sv', 'rearrangement', 'data_sv\.txt'),
        ('seg', 'segment', '([^./][^/]*)?data[^/]*\.seg'),
        ('study', 'descriptor', 'meta_study\.txt'),
        ('seg_meta', 'descriptor', '([^./][^/]*)?meta[^/]*seg\.txt'),
        ('cases_all', 'descriptor', 'case_lists/cases_all\.txt'),
        ('cases_cna', 'descriptor', 'case_lists/cases_cna\.txt'),
        ('cases_cnaseq', 'descriptor', 'case_lists/cases_cnaseq\.txt'),
        ('cases_sequenced', 'descriptor', 'case_lists/cases_sequenced\.txt')
),
raw_lines AS (
    SELECT 'clinical' AS held_in, * FROM clinical_lines
    UNION ALL SELECT 'sheet', * FROM sheet_lines
    UNION ALL SELECT 'matrix', * FROM matrix_lines
    UNION ALL SELECT 'mutation', * FROM mutation_lines
    UNION ALL SELECT 'rearrangement', * FROM rearrangement_lines
    UNION ALL SELECT 'segment', * FROM segment_lines
    UNION ALL SELECT 'descriptor', * FROM descriptor_lines
),
name_kinds AS (
    SELECT file_name, kind, held_in
    FROM (SELECT file_name FROM raw_lines UNION SELECT file_name FROM source_files)
    JOIN kind_names ON regexp_full_match(file_name, pattern)
),
all_lines AS (SELECT * FROM raw_lines JOIN name_kinds USING (held_in, file_name)),
listings AS (
    SELECT study_id, source_id, source_role, source_role = 'supplemental' AS is_sheet,
           min(source_rank) AS source_rank
    FROM study_sources
    WHERE source_role IN ('project', 'supplemental')
    GROUP BY ALL
),
projects AS (SELECT study_id, source_id, source_rank FROM listings WHERE NOT is_sheet),
manifest AS (
    SELECT DISTINCT study_id, source_rank, kind, f.*
    FROM source_files f
    JOIN listings USING (source_id)
    JOIN name_kinds USING (file_name)
    WHERE size_bytes > 0 AND is_sheet = (kind = 'sheet')
),
ambiguities AS (
    SELECT study_id, source_id, kind, count(*) AS n_files,
           string_agg(file_name, ';' ORDER BY file_name) AS file_names
    FROM manifest
    WHERE kind IN ('seg', 'seg_meta')
    GROUP BY ALL
    HAVING count(*) > 1
),

-- Table files.
split_lines AS (
    SELECT kind, source_id, file_name, line_no, kind = 'sheet' AS is_sheet,
           row_number() OVER (PARTITION BY kind, source_id, file_name ORDER BY line_no) AS nth,
           CASE WHEN contains(line, '"') THEN [
               CASE WHEN regexp_full_match(c, '"([^"]|"")*"')
                    THEN replace(c[2:-2], '""', '"') ELSE c END
               FOR c IN regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)
           ] ELSE string_split(line, chr(9)) END AS parts
    FROM all_lines
    WHERE held_in <> 'descriptor' AND NOT starts_with(line, '#') AND replace(line, chr(9), '') <> ''
),
headers AS (
    SELECT kind, source_id, file_name, is_sheet, line_no AS header_no, parts AS header,
           len(parts) AS n_columns,
           list_filter(parts, lambda n, i: list_position(parts, n) = i) AS names
    FROM split_lines
    WHERE nth = 1
),
body_lines AS (
    SELECT h.*, line_no, parts, len(parts) AS n_cells
    FROM split_lines JOIN headers h USING (kind, source_id, file_name)
    WHERE nth > 1
),
file_rows AS (
    SELECT kind, source_id, file_name, is_sheet, line_no, n_columns, names,
           [coalesce(parts[list_position(header, n)], '') FOR n IN names] AS cells,
           map(names, cells) AS cell
    FROM body_lines
    WHERE n_cells <= n_columns
),
study_rows AS (
    SELECT *, row_number() OVER (ORDER BY is_sheet, source_rank, file_name, line_no) AS ord
    FROM file_rows JOIN listings USING (source_id, is_sheet)
),
study_headers AS (
    SELECT * EXCLUDE (n), coalesce(n, 0) AS n_rows, n_rows > 0 AND n_columns > 1 AS contributes,
           row_number() OVER (ORDER BY is_sheet, source_rank, file_name) AS file_ord
    FROM headers
    JOIN listings USING (source_id, is_sheet)
    LEFT JOIN (SELECT kind, source_id, file_name, count(*) AS n FROM file_rows GROUP BY ALL)
        USING (kind, source_id, file_name)
),
study_columns AS (
    SELECT study_id, kind, source_id, file_name, n_rows, contributes, file_ord, name, place,
           row_number() OVER (ORDER BY file_ord, place) AS ord
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place
          FROM study_headers)
),
overlong AS (
    SELECT study_id FROM body_lines JOIN listings USING (source_id, is_sheet)
    WHERE n_cells > n_columns
),
unusable_ids AS (
    SELECT study_id
    FROM (SELECT study_id FROM merge_requests UNION SELECT study_id FROM study_sources)
    WHERE strlen(study_id || '_meta_cna_hg19_seg.txt') > 255
       OR regexp_matches(study_id, '[/\x00\r\n]')
),
accepted AS (
    SELECT study_id FROM merge_requests
    EXCEPT SELECT study_id FROM unusable_ids
    EXCEPT SELECT study_id FROM overlong
    EXCEPT SELECT study_id FROM ambiguities
),

-- Clinical tables.
entity_columns AS (
    SELECT 'sample' AS entity, coalesce(list(attribute), []) AS from_sheets
    FROM attribute_dictionary WHERE attribute <> 'SEX'
    UNION ALL SELECT 'patient', ['PATIENT_ID', 'SEX']
),
entity_rows AS (
    SELECT study_id, entity, kind, source_rank, source_id, file_name, line_no, ord, cell,
           coalesce(cell[upper(entity) || '_ID'], '') AS entity_id,
           [n FOR n IN r.names IF NOT is_sheet OR n IN from_sheets] AS kept_names,
           [cell[n] FOR n IN r.names IF NOT is_sheet OR n IN from_sheets] AS kept_cells
    FROM study_rows r JOIN entity_columns ON kind IN (entity, 'sheet')
),
merged_rows AS (
    SELECT * FROM entity_rows
    QUALIFY row_number() OVER (PARTITION BY study_id, entity, entity_id ORDER BY ord) = 1
),
sample_offers AS (
    SELECT study_id, added_at, source_rank, source_id, line_no,
           coalesce(cell['SAMPLE_ID'], '') AS sample_id, cell['PATIENT_ID'] AS patient_id,
           cell['ONCOTREE_CODE'] AS oncotree_code,
           row_number() OVER (ORDER BY is_sheet, source_rank, file_name, line_no) AS ord
    FROM file_rows JOIN study_sources USING (source_id)
    WHERE (kind, source_role) IN (('sample', 'project'), ('sheet', 'supplemental'))
),
merged_samples AS (
    SELECT * FROM sample_offers
    QUALIFY row_number() OVER (PARTITION BY study_id, sample_id ORDER BY ord) = 1
),
stated_definitions AS (
    SELECT kind, source_id, attribute, list_position(header, attribute) AS place,
           [nullif(regexp_replace(string_split(l, chr(9))[list_position(header, attribute)],
                                  '^#', ''), '') FOR l IN comments] AS piece
    FROM (
        SELECT *, unnest(names) AS attribute,
               (SELECT list(line ORDER BY line_no) FROM all_lines l
                WHERE l.kind = h.kind AND l.source_id = h.source_id
                  AND l.line_no < h.header_no AND starts_with(line, '#')) AS comments
        FROM headers h
        WHERE kind IN ('sample', 'patient')
    )
),
file_definitions AS (
    SELECT source_id, kind AS entity, attribute, place::INT AS position,
           coalesce(piece[1], attribute) AS display_name,
           coalesce(piece[2], attribute) AS description,
           coalesce(piece[3], 'STRING') AS datatype,
           coalesce(piece[4], '1') AS priority,
           (piece[1] || piece[2] || piece[3] || piece[4]) IS NULL AS defaulted
    FROM stated_definitions
),
study_definitions AS (SELECT * FROM file_definitions JOIN projects USING (source_id)),
first_definitions AS (
    SELECT * FROM study_definitions
    QUALIFY row_number() OVER (PARTITION BY study_id, entity, attribute ORDER BY source_rank) = 1
),
final_definitions AS (
    SELECT study_id, entity, attribute,
           row_number() OVER (PARTITION BY study_id, entity ORDER BY ord)::INT AS position,
           coalesce(d.display_name, f.display_name, attribute) AS display_name,
           coalesce(d.description, f.description, attribute) AS description,
           coalesce(d.datatype, f.datatype, 'STRING') AS datatype,
           coalesce(d.priority::VARCHAR, f.priority, '1') AS priority,
           d.datatype IS NOT NULL AS from_dictionary
    FROM (
        SELECT study_id, entity, name AS attribute, min(ord) AS ord
        FROM study_columns
        JOIN entity_columns ON kind = entity OR (kind = 'sheet' AND name IN from_sheets)
        GROUP BY ALL
    )
    LEFT JOIN attribute_dictionary d USING (attribute)
    LEFT JOIN first_definitions f USING (study_id, entity, attribute)
),

-- Genomic tables.
file_mutations AS (
    SELECT kind, source_id, line_no, n_columns, cell['Hugo_Symbol'] AS gene,
           coalesce(cell['Tumor_Sample_Barcode'], '') AS sample_id,
           coalesce(cell['Chromosome'], '') AS chromosome,
           coalesce(cell['Start_Position'], '') AS start_position,
           coalesce(cell['End_Position'], '') AS end_position,
           coalesce(cell['Reference_Allele'], '') AS reference_allele,
           coalesce(cell['Tumor_Seq_Allele2'], '') AS tumor_seq_allele2,
           [chromosome, start_position, end_position, reference_allele, tumor_seq_allele2]
               AS variant,
           cell['Variant_Classification'] AS variant_classification,
           try_cast(regexp_extract(start_position, '^[0-9]{1,12}$') AS BIGINT) AS first_base,
           try_cast(regexp_extract(end_position, '^[0-9]{1,12}$') AS BIGINT) AS last_base,
           try_cast(regexp_extract(cell['t_ref_count'], '^[0-9]{1,12}$') AS BIGINT) AS t_ref_count,
           try_cast(regexp_extract(cell['t_alt_count'], '^[0-9]{1,12}$') AS BIGINT) AS t_alt_count,
           t_alt_count / nullif(t_ref_count + t_alt_count, 0) AS allele_fraction
    FROM file_rows
    WHERE kind IN ('mutations', 'uncalled')
),
study_mutations AS (SELECT * FROM file_mutations JOIN projects USING (source_id)),
called AS (SELECT * FROM study_mutations WHERE kind = 'mutations'),
kept_mutations AS (
    SELECT *, count(*) OVER (PARTITION BY study_id, kind, sample_id, variant) AS n_rows
    FROM study_mutations
    WHERE n_columns > 1
    QUALIFY row_number() OVER (PARTITION BY study_id, kind, sample_id, variant
                               ORDER BY source_rank, line_no) = 1
),
segments AS (
    SELECT study_id, source_id, file_name, line_no, cell['ID'] AS sample_id, cell['chrom'] AS chrom,
           try_cast(regexp_extract(cell['loc.start'], '^[0-9]{1,12}$') AS BIGINT) AS loc_start,
           try_cast(regexp_extract(cell['loc.end'], '^[0-9]{1,12}$') AS BIGINT) AS loc_end,
           try_cast(regexp_extract(cell['num.mark'], '^[0-9]{1,12}$') AS BIGINT) AS num_mark,
           try_cast(regexp_extract(cell['seg.mean'],
                    '^-?[0-9]{1,12}(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?$') AS DOUBLE) AS seg_mean,
           n_columns, ord
    FROM study_rows
    WHERE kind = 'seg'
),
file_cells AS (
    SELECT kind, source_id, line_no, cells[1] AS gene, unnest(names[2:]) AS sample_id,
           unnest(cells[2:]) AS value
    FROM file_rows
    WHERE kind IN ('cna', 'ascna')
),
study_cells AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY kind, source_id, gene) AS first_row,
           arg_min(source_id, source_rank) OVER (PARTITION BY study_id, kind, sample_id)
               AS kept_source_id,
           first_row AND source_id = kept_source_id AS used,
           try_cast(regexp_extract(value,
                    '^-?[0-9]{1,12}(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?$') AS DOUBLE) AS amount
    FROM file_cells JOIN projects USING (source_id)
),
dense_cells AS (
    SELECT study_id, kind, file_name, gene, sample_id, gene_ord, sample_ord,
           coalesce(c.value, 'NA') AS value, c.value IS NULL AS filled
    FROM (SELECT study_id, kind, gene, min([source_rank, line_no]) AS gene_ord
          FROM study_cells GROUP BY ALL)
    JOIN (SELECT study_id, kind, file_name, name AS sample_id, min(ord) AS sample_ord
          FROM study_columns WHERE contributes AND place > 1 GROUP BY ALL) USING (study_id, kind)
    LEFT JOIN (SELECT * FROM study_cells WHERE used) c USING (study_id, kind, gene, sample_id)
),
record_columns AS (
    SELECT study_id, kind, list(name ORDER BY ord) AS merged_names
    FROM (SELECT study_id, kind, name, min(ord) AS ord FROM study_columns
          WHERE contributes AND kind IN ('mutations', 'uncalled', 'fusions', 'sv', 'seg')
          GROUP BY ALL)
    GROUP BY ALL
),
merged_records AS (
    SELECT study_id, kind, row_number() OVER (PARTITION BY study_id, kind ORDER BY ord) AS row_no,
           source_id, line_no, [cell[n] FOR n IN merged_names] AS cells
    FROM study_rows JOIN record_columns USING (study_id, kind)
    WHERE n_columns > 1
),

-- The taxonomy.
tree AS (
    SELECT t.code, t.level,
           CASE WHEN t.parent IS NOT NULL THEN coalesce(p.code, 'TISSUE') END AS parent
    FROM tumor_types t LEFT JOIN tumor_types p ON p.code = upper(t.parent)
    UNION ALL SELECT 'TISSUE', 0, NULL WHERE 'TISSUE' NOT IN (SELECT code FROM tumor_types)
),
paths AS (
    SELECT code, code AS ancestor, 0 AS distance, level AS ancestor_level, parent, [code] AS seen
    FROM tree
    UNION ALL
    SELECT p.code, t.code, distance + 1, t.level, t.parent, list_append(seen, t.code)
    FROM paths p JOIN tree t ON t.code = p.parent
    WHERE NOT list_contains(seen, t.code)
),
coded_samples AS (
    SELECT s.*, coalesce(t.code, 'TISSUE') AS code, t.code IS NOT NULL AS matched
    FROM merged_samples s LEFT JOIN tumor_types t ON t.code = upper(oncotree_code)
),
covering_types AS (
    SELECT study_id, ancestor, ancestor_level, count(DISTINCT code) AS n_codes
    FROM (SELECT *, count(*) OVER (PARTITION BY study_id) AS n_merged FROM coded_samples)
    JOIN paths USING (code)
    GROUP BY ALL
    HAVING count(*) = max(n_merged)
),
study_labels AS (
    SELECT study_id, coalesce(nullif(lower(best), 'tissue'), 'mixed') AS type_of_cancer
    FROM (SELECT study_id FROM merge_requests UNION SELECT study_id FROM study_sources)
    LEFT JOIN (SELECT study_id, first(ancestor ORDER BY ancestor_level DESC, ancestor) AS best
               FROM covering_types GROUP BY ALL) USING (study_id)
),

-- Descriptors.
fields AS (
    SELECT kind, source_id, file_name, line_no, key,
           CASE WHEN length(text) > 1 AND text[1] = text[-1] AND text[1] IN ('"', '''')
                THEN text[2:-2] ELSE text END AS value
    FROM (SELECT *, trim(line[:strpos(line, ':') - 1], ' ' || chr(9)) AS key,
                 trim(line[strpos(line, ':') + 1:], ' ' || chr(9)) AS text
          FROM all_lines
          WHERE held_in = 'descriptor' AND contains(line, ':') AND NOT starts_with(line, '#'))
),
value_sets AS (
    SELECT study_id, kind, key, list(DISTINCT value ORDER BY value) AS value_set,
           count(DISTINCT source_id) AS n_sources
    FROM fields JOIN projects USING (source_id)
    WHERE value <> ''
    GROUP BY ALL
),
joined_values AS (
    SELECT study_id, kind, map(list(key), list(array_to_string(value_set, ';'))) AS joined
    FROM value_sets
    GROUP BY ALL
),
file_members AS (
    SELECT kind, source_id, kind[7:] AS case_type, trim(piece, ' ') AS sample_id
    FROM (SELECT kind, source_id, unnest(regexp_split_to_array(value, '[\t,]')) AS piece
          FROM fields WHERE starts_with(kind, 'cases_') AND key = 'case_list_ids')
    WHERE trim(piece, ' ') <> ''
),
study_members AS (
    SELECT study_id, case_type, sample_id, count(DISTINCT source_id) AS n_sources
    FROM file_members JOIN projects USING (source_id)
    GROUP BY ALL
),
study_meta AS (
    SELECT r.study_id, coalesce(description, joined['description'][:1000], '') AS description,
           coalesce(title, joined['name'][:255], '') AS name,
           coalesce(joined['groups'], '') AS "groups", r.study_id AS short_name, type_of_cancer
    FROM merge_requests r
    JOIN study_labels USING (study_id)
    LEFT JOIN joined_values v ON v.study_id = r.study_id AND kind = 'study'
),
segment_meta AS (
    SELECT r.study_id, r.study_id || '_data_cna_hg19.seg' AS data_filename,
           coalesce(joined['datatype'], '') AS datatype,
           coalesce(joined['description'], '') AS description,
           coalesce(joined['genetic_alteration_type'], '') AS genetic_alteration_type,
           coalesce(joined['reference_genome_id'], '') AS reference_genome_id
    FROM merge_requests r
    LEFT JOIN joined_values v ON v.study_id = r.study_id AND kind = 'seg_meta'
),
case_lists AS (
    SELECT r.study_id, case_type, coalesce(joined['case_list_category'], '') AS case_list_category,
           r.study_id || '_' || case_type AS stable_id,
           coalesce(joined['case_list_name'], '') AS case_list_name,
           coalesce(joined['case_list_description'], '') AS case_list_description,
           coalesce(ids, '') AS case_list_ids, coalesce(n, 0) AS n_members
    FROM (SELECT study_id, unnest(['all', 'cna', 'cnaseq', 'sequenced']) AS case_type
          FROM merge_requests) r
    LEFT JOIN (SELECT study_id, case_type, count(*) AS n,
                      string_agg(sample_id, chr(9) ORDER BY sample_id) AS ids
               FROM study_members GROUP BY ALL) USING (study_id, case_type)
    LEFT JOIN joined_values v ON v.study_id = r.study_id AND kind = 'cases_' || case_type
),
profile_kinds (stem, datatype, genetic_alteration_type, stable_id, profile_name,
               profile_description, show_profile_in_analysis_tab) AS (
    VALUES
        ('CNA', 'DISCRETE', 'COPY_NUMBER_ALTERATION', 'cna', 'Discrete Copy Number Data',
         'Discrete Copy Number Data', true),
        ('fusions', 'FUSION', 'FUSION', 'fusion', 'Fusions', 'Fusion data', true),
        ('sv', 'SV', 'STRUCTURAL_VARIANT', 'structural_variants', 'Structural variants',
         'Structural variants data.', true),
        ('mutations_extended', 'MAF', 'MUTATION_EXTENDED', 'mutations', 'Mutations',
         'Mutation data', true),
        ('mutations_uncalled', 'MAF', 'MUTATION_UNCALLED', 'mutations_uncalled',
         'Mutations Uncalled', 'Mutation data from whole exome sequencing. (Uncalled)', false),
        ('clinical_sample', 'SAMPLE_ATTRIBUTES', 'CLINICAL', NULL, NULL, NULL, NULL),
        ('clinical_patient', 'PATIENT_ATTRIBUTES', 'CLINICAL', NULL, NULL, NULL, NULL)
),
profiles AS (
    SELECT study_id, 'meta_' || stem || '.txt' AS meta_file,
           'data_' || stem || '.txt' AS data_filename, p.* EXCLUDE (stem)
    FROM merge_requests JOIN profile_kinds p
      ON stem <> 'mutations_uncalled'
      OR study_id IN (SELECT study_id FROM study_headers WHERE kind = 'uncalled')
),

-- The text of a merged study's files.
clinical_text AS (
    SELECT study_id, 'data_clinical_' || entity || '.txt' AS file_name, line_no, line, entity
    FROM (
        SELECT study_id, entity, unnest([1, 2, 3, 4, 5])::BIGINT AS line_no, unnest([
            concat('#', string_agg(display_name, chr(9) ORDER BY position)),
            concat('#', string_agg(description, chr(9) ORDER BY position)),
            concat('#', string_agg(datatype, chr(9) ORDER BY position)),
            concat('#', string_agg(priority, chr(9) ORDER BY position)),
            concat(string_agg(attribute, chr(9) ORDER BY position))
        ]) AS line
        FROM (SELECT DISTINCT study_id, entity
              FROM study_headers JOIN entity_columns ON kind IN (entity, 'sheet'))
        LEFT JOIN final_definitions USING (study_id, entity)
        GROUP BY study_id, entity
        UNION ALL
        SELECT study_id, entity, 5 + row_number() OVER (PARTITION BY study_id, entity ORDER BY ord),
               concat(list_aggregate([
                   CASE WHEN regexp_matches(c, '\t|^["#]')
                        THEN '"' || replace(c, '"', '""') || '"' ELSE c END
                   FOR c IN [concat(kept_cells[list_position(kept_names, n)]) FOR n IN merged_names]
               ], 'string_agg', chr(9)))
        FROM merged_rows
        LEFT JOIN (SELECT study_id, entity, list(attribute ORDER BY position) AS merged_names
                   FROM final_definitions GROUP BY ALL) USING (study_id, entity)
    )
),
genomic_cells AS (
    SELECT study_id, kind, 1 AS line_no, coalesce(any_value(merged_names), arg_min(names, file_ord))
           AS cells
    FROM study_headers LEFT JOIN record_columns USING (study_id, kind)
    WHERE kind IN ('mutations', 'uncalled', 'fusions', 'sv', 'seg')
    GROUP BY ALL
    UNION ALL SELECT study_id, kind, row_no + 1, cells FROM merged_records
    UNION ALL
    SELECT study_id, kind, 1, list_prepend('Hugo_Symbol', list(sample_id ORDER BY sample_ord))
    FROM (SELECT DISTINCT study_id, kind, sample_id, sample_ord FROM dense_cells)
    GROUP BY study_id, kind
    UNION ALL
    SELECT study_id, kind, 1 + row_number() OVER (PARTITION BY study_id, kind ORDER BY gene_ord),
           list_prepend(gene, list(value ORDER BY sample_ord))
    FROM dense_cells
    GROUP BY study_id, kind, gene, gene_ord
),
genomic_text AS (
    SELECT study_id,
           CASE kind WHEN 'seg' THEN study_id || '_data_cna_hg19.seg'
                     ELSE replace(pattern, '\', '') END AS file_name,
           line_no,
           list_aggregate([
               CASE WHEN regexp_matches(c, '[\t"]') THEN '"' || replace(c, '"', '""') || '"'
                    ELSE coalesce(c, '') END
               FOR c IN cells
           ], 'string_agg', chr(9)) AS line,
           kind
    FROM genomic_cells JOIN kind_names USING (kind)
),
published_tables AS (
    SELECT *, kind IN ('cna', 'ascna') AS is_matrix, line_no > header_no AS is_row,
           cells[list_position(header, CASE kind
               WHEN 'sample' THEN 'SAMPLE_ID' WHEN 'patient' THEN 'PATIENT_ID'
               WHEN 'sv' THEN 'Sample_Id' WHEN 'seg' THEN 'ID' ELSE 'Tumor_Sample_Barcode' END)]
               AS owner
    FROM (
        SELECT *, if(kind IN ('sample', 'patient'), 5, 1) AS header_no,
               nth_value(cells, header_no) OVER (PARTITION BY study_id, kind ORDER BY line_no)
                   AS header
        FROM (
            SELECT *, regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1) AS written,
                   [if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c) FOR c IN written]
                       AS cells
            FROM (SELECT * FROM genomic_text UNION ALL SELECT * FROM clinical_text)
            SEMI JOIN accepted USING (study_id)
        )
    )
),
descriptor_files AS (
    SELECT study_id, 'meta_study.txt' AS file_name, [
        'cancer_study_identifier: ' || study_id, 'description: ' || description, 'name: ' || name,
        'groups: ' || "groups", 'short_name: ' || short_name, 'type_of_cancer: ' || type_of_cancer
    ] AS texts
    FROM study_meta
    UNION ALL
    SELECT study_id, study_id || '_meta_cna_hg19_seg.txt', [
        'cancer_study_identifier: ' || study_id, 'data_filename: ' || data_filename,
        'datatype: ' || datatype, 'description: ' || description,
        'genetic_alteration_type: ' || genetic_alteration_type,
        'reference_genome_id: ' || reference_genome_id
    ]
    FROM segment_meta
    UNION ALL
    SELECT study_id, 'case_lists/cases_' || case_type || '.txt', [
        'case_list_category: ' || case_list_category, 'stable_id: ' || stable_id,
        'case_list_name: ' || case_list_name, 'case_list_description: ' || case_list_description,
        'cancer_study_identifier: ' || study_id, 'case_list_ids: ' || case_list_ids
    ]
    FROM case_lists
    UNION ALL
    SELECT study_id, meta_file, CASE WHEN genetic_alteration_type = 'CLINICAL' THEN [
        'cancer_study_identifier: ' || study_id,
        'genetic_alteration_type: ' || genetic_alteration_type, 'datatype: ' || datatype,
        'data_filename: ' || data_filename
    ] ELSE [
        'cancer_study_identifier: ' || study_id, 'data_filename: ' || data_filename,
        'datatype: ' || datatype, 'genetic_alteration_type: ' || genetic_alteration_type,
        'profile_description: ' || profile_description, 'profile_name: ' || profile_name,
        'show_profile_in_analysis_tab: ' || show_profile_in_analysis_tab, 'stable_id: ' || stable_id
    ] END
    FROM profiles
),
descriptor_text AS (
    SELECT study_id, file_name, generate_subscripts(texts, 1) AS line_no,
           regexp_replace(unnest(texts), '\r\n|\r|\n', ' ', 'g') AS line
    FROM descriptor_files ANTI JOIN unusable_ids USING (study_id)
)
