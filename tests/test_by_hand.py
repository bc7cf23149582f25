"""Test audit and analysis jobs on two small studies against manually computed results.

All IDs and values are synthetic; `|` represents a tab. Study `s` lists a supplemental sheet, then
project 1, project 2 and project 1 again. Study `t` lists project 2, and no study lists project 3.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from studyloom.catalog import get_jobs
from studyloom.functions.kinds import FILE_NAMES
from tests.small_study import MUTATION_HEADER
from tests.support import to_multiset, build_project_tables, write_tables

SAMPLE_FILE = FILE_NAMES["sample"]
PROJECTS = {
    (1, "sample"): """#a|b|c|d
#a|b|c|d
#STRING|STRING|STRING|NUMBER
#1|1|1|1
SAMPLE_ID|PATIENT_ID|ONCOTREE_CODE|AGE
A|P1|LUAD|50
B|P1|lusc|old
A|P1|LUAD|50
C||LUAD|NA""",
    (2, "sample"): """SAMPLE_ID|PATIENT_ID|ONCOTREE_CODE|AGE|FLAG
A|P2|LUAD||true
B|P1|LUSC|old|
D|P3|SKIN| 7|yes""",
    (1, "patient"): "PATIENT_ID|SEX\nP1|F\nP5|M",
    (
        1,
        "mutations",
    ): f"""{MUTATION_HEADER}|Variant_Classification|t_alt_count|NCBI_Build
GA|1|5|5|A|C|A|Missense|3|GRCh37
GA|1|5|5|A|C|A|Missense|03|37
GA|1|9|9|A|C|A|Missense|3|NA
GB|2|7|7|G|T|B|Silent|3|
GB|2|8|8|G|T|A|Missense|3|""",
    (2, "mutations"): f"""{MUTATION_HEADER}|t_alt_count
GA|1|5|5|A|C|A|4
GA|1|5|5|A|C|D|4
|1|5|5|A|C| b|4""",
    (3, "mutations"): f"{MUTATION_HEADER}\nG0|1|5|5|A|C|Z",
    (1, "uncalled"): f"{MUTATION_HEADER}\nGC|3|1|1|A|T|B",
    (1, "cna"): "Gene|Entrez_Gene_Id|A|B\nGA|11|2|-1.9\nGB|12|NA|-2\nGA|11|0|0",
    (2, "cna"): "Gene|Entrez_Gene_Id|A|D|X\nGA|11|2.0|1.9|2\nGB|12|1||0\nGC|13|2|-3|0",
    (1, "fusions"): "Hugo_Symbol|Tumor_Sample_Barcode|Note\nGF|A|\nGF|A|",
    (2, "fusions"): "Tumor_Sample_Barcode|Hugo_Symbol\nA|GF\nD|GA",
    (1, "sv"): "Sample_Id|Site1_Hugo_Symbol|Site2_Hugo_Symbol\nB|GB|",
    (1, "data.seg"): """ID|chrom|loc.start|loc.end|seg.mean
A|1|1|10|0.2
A|1|1|10|0
A|1|11|40|-0.19
B|1|9|5|1""",
    (2, "data.seg"): "ID|chrom|loc.start|loc.end|seg.mean\nA|2|1|100|1\nB|1|1|5|-0.2",
    (1, "meta_seg.txt"): "reference_genome_id: hg19",
    (2, "meta_seg.txt"): "reference_genome_id: GRCh38",
    (1, "cases_all"): "case_list_ids: A, B, C, D, Q",
    (2, "cases_all"): "case_list_ids: A, B, D",
    (1, "cases_sequenced"): "case_list_ids: A, B",
    (2, "cases_sequenced"): "case_list_ids: A, D",
    (2, "cases_cna"): "case_list_ids: A, D, X",
    (2, "cases_cnaseq"): "case_list_ids: A, D",
}
SHEET_LINES = [
    "SAMPLE_ID\tPATIENT_ID\tONCOTREE_CODE\tNOTE",
    "D\tP3\tLUAD\tx",
    "E\tP4\tLUAD\ty",
]
OTHER_TABLES = {
    "study_sources": [
        ("s", -1, "supplemental", 9, None),
        ("s", 0, "project", 1, datetime(2024, 3, 1)),
        ("s", 1, "project", 2, datetime(2024, 2, 1, 23, 59)),
        ("s", 2, "project", 1, datetime(2024, 4, 1)),
        ("t", 0, "project", 2, None),
    ],
    "sheet_lines": [
        (9, "sheet.tsv", line_no, line) for line_no, line in enumerate(SHEET_LINES, 1)
    ],
    "tumor_types": [
        ("TISSUE", "", 0, None),
        ("LUNG", "", 1, "TISSUE"),
        ("LUAD", "", 2, "LUNG"),
        ("LUSC", "", 2, "lung"),
        ("SKIN", "", 1, "TISSUE"),
        ("LOST", "", 1, "GONE"),
        ("ROOT2", "", 1, None),
        ("LOOP", "", 1, "LOOP"),
        ("low", "", 1, "TISSUE"),
    ],
    "attribute_dictionary": [
        ("SAMPLE_ID", "", "", "STRING", 1),
        ("PATIENT_ID", "", "", "STRING", 1),
        ("ONCOTREE_CODE", "", "", "STRING", 1),
        ("FLAG", "", "", "BOOLEAN", 1),
    ],
}

ALWAYS = date(1970, 1, 1)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)

EXPECTED = {
    # Duplicate detection ignores column order and empty cells.
    "repeated_record_report": [
        ("s", "fusions", 1, 2, 1, 1, 0),
        ("s", "fusions", 2, 2, 1, 0, 1),
        ("s", "sv", 1, 1, 1, 0, 0),
        ("s", "seg", 1, 4, 4, 0, 0),
        ("s", "seg", 2, 2, 2, 0, 0),
        ("t", "fusions", 2, 2, 2, 0, 0),
        ("t", "seg", 2, 2, 2, 0, 0),
    ],
    # GRCh37 and 37 normalize to hg19. NA, blank values and missing columns are ignored.
    "genome_build_audit": [
        ("s", "mutations", "hg19", 1, 2, True),
        ("s", "seg_meta", "hg19", 1, 1, True),
        ("s", "seg_meta", "hg38", 1, 1, True),
        ("t", "seg_meta", "hg38", 1, 1, False),
    ],
    # Exact duplicates and empty cells in discarded rows are not conflicts. Projects take
    # precedence over the supplemental sheet despite its rank.
    "clinical_conflicts": [
        ("s", "sample", "A", "PATIENT_ID", 1, 2, SAMPLE_FILE, 2, "P1", "P2"),
        ("s", "sample", "A", "FLAG", 1, 2, SAMPLE_FILE, 2, None, "true"),
        ("s", "sample", "B", "ONCOTREE_CODE", 1, 2, SAMPLE_FILE, 3, "lusc", "LUSC"),
        ("s", "sample", "D", "ONCOTREE_CODE", -1, 9, "sheet.tsv", 2, "SKIN", "LUAD"),
    ],
    # Missing, empty and NA values are counted separately. Ties resolve to the smallest value.
    "attribute_completeness": [
        ("s", "sample", "SAMPLE_ID", 5, 0, 0, 0, 5, 5, "A"),
        ("s", "sample", "PATIENT_ID", 5, 0, 1, 0, 4, 3, "P1"),
        ("s", "sample", "ONCOTREE_CODE", 5, 0, 0, 0, 5, 3, "LUAD"),
        ("s", "sample", "AGE", 5, 1, 0, 1, 3, 3, " 7"),
        ("s", "sample", "FLAG", 5, 4, 0, 0, 1, 1, "yes"),
        ("s", "patient", "PATIENT_ID", 4, 0, 0, 0, 4, 4, "P1"),
        ("s", "patient", "SEX", 4, 2, 0, 0, 2, 2, "F"),
        ("t", "sample", "SAMPLE_ID", 3, 0, 0, 0, 3, 3, "A"),
        ("t", "sample", "PATIENT_ID", 3, 0, 0, 0, 3, 3, "P1"),
        ("t", "sample", "ONCOTREE_CODE", 3, 0, 0, 0, 3, 3, "LUAD"),
        ("t", "sample", "AGE", 3, 0, 1, 0, 2, 2, " 7"),
        ("t", "sample", "FLAG", 3, 0, 1, 0, 2, 2, "true"),
    ],
    # Project 1 declares AGE as NUMBER, which applies to project 2 only in the study that has both.
    "datatype_violations": [
        ("s", "sample", "B", "AGE", "NUMBER", "old", 1),
        ("s", "sample", "D", "AGE", "NUMBER", " 7", 2),
        ("s", "sample", "D", "FLAG", "BOOLEAN", "yes", 2),
        ("t", "sample", "D", "FLAG", "BOOLEAN", "yes", 2),
    ],
    # A count of 03 equals 3, and a project that is listed twice is read once.
    "duplicate_mutation_report": [
        ("s", 1, 5, 4, 1, 0, 0),
        ("s", 2, 3, 2, 0, 1, 1),
        ("t", 2, 3, 3, 0, 0, 0),
    ],
    # The calls 2 and 2.0 differ as strings. A call is lost if the retained value is NA or missing.
    "matrix_discordance": [("s", "cna", "A", 2, 1, 1, 1, 2)],
    # X has a matrix column but is not among the merged samples.
    "case_list_audit": [
        ("s", "all", "Q", True, False),
        ("s", "all", "E", False, True),
        ("s", "cna", "X", True, False),
        ("s", "cna", "B", False, True),
        ("s", "cnaseq", "B", False, True),
        ("t", "cna", "X", True, False),
    ],
    "orphan_sample_references": [
        ("s", "mutations", " b", 1, "B"),
        ("s", "cna", "X", 1, None),
        ("s", "cases_all", "Q", 1, None),
        ("s", "cases_cna", "X", 1, None),
        ("t", "mutations", " b", 1, "B"),
        ("t", "cna", "X", 1, None),
        ("t", "cases_cna", "X", 1, None),
    ],
    # In s, only a discarded row references P2, and sample C has a blank patient ID.
    "patient_link_audit": [
        ("s", "P5", "no_samples", 0),
        ("t", "P1", "no_patient_row", 1),
        ("t", "P2", "no_patient_row", 1),
        ("t", "P3", "no_patient_row", 1),
    ],
    "source_contributions": [
        ("s", -1, "supplemental", 9, 2, 2, 1, 1),
        ("s", 0, "project", 1, 4, 3, 3, 1),
        ("s", 1, "project", 2, 3, 3, 1, 0),
        ("t", 0, "project", 2, 3, 3, 3, 3),
    ],
    "cancer_type_without_source": [
        ("s", -1, 9, "mixed", "mixed", False),
        ("s", 0, 1, "mixed", "mixed", False),
        ("s", 1, 2, "mixed", "lung", True),
        ("t", 0, 2, "mixed", None, False),
    ],
    # P1 has a sample of each lung subtype and is counted once in their common ancestors.
    "taxonomy_sample_rollup": [
        ("s", "TISSUE", 0, 0, 5, 3, 1.0),
        ("s", "LUNG", 1, 0, 4, 2, 0.8),
        ("s", "LUAD", 2, 3, 3, 2, 0.6),
        ("s", "LUSC", 2, 1, 1, 1, 0.2),
        ("s", "SKIN", 1, 1, 1, 1, 0.2),
        ("t", "TISSUE", 0, 0, 3, 3, 1.0),
        ("t", "LUNG", 1, 0, 2, 2, 2 / 3),
        ("t", "LUAD", 2, 1, 1, 1, 1 / 3),
        ("t", "LUSC", 2, 1, 1, 1, 1 / 3),
        ("t", "SKIN", 1, 1, 1, 1, 1 / 3),
    ],
    "taxonomy_audit": [
        ("LOST", "unknown_parent"),
        ("ROOT2", "extra_root"),
        ("ROOT2", "wrong_level"),
        ("LOOP", "cycle"),
        ("LOOP", "wrong_level"),
        ("low", "not_upper_case"),
    ],
    # The codes lusc and LUSC resolve to the same tumor type.
    "cross_study_samples": [
        ("A", 2, 2, 2, 1, False),
        ("B", 2, 2, 1, 1, True),
        ("D", 2, 1, 1, 1, True),
    ],
    # Listing project 1 again in April does not start a new validity period.
    "sample_history": [
        ("s", "A", FEBRUARY, MARCH, 2, "LUAD"),
        ("s", "A", MARCH, None, 1, "LUAD"),
        ("s", "B", FEBRUARY, MARCH, 2, "LUSC"),
        ("s", "B", MARCH, None, 1, "lusc"),
        ("s", "C", MARCH, None, 1, "LUAD"),
        ("s", "D", ALWAYS, FEBRUARY, 9, "LUAD"),
        ("s", "D", FEBRUARY, None, 2, "SKIN"),
        ("s", "E", ALWAYS, None, 9, "LUAD"),
        ("t", "A", ALWAYS, None, 2, "LUAD"),
        ("t", "B", ALWAYS, None, 2, "LUSC"),
        ("t", "D", ALWAYS, None, 2, "SKIN"),
    ],
    # Variants are deduplicated, whereas fusion and segment counts include duplicates.
    "sample_data_summary": [
        ("s", "A", 3, 0, 3, 0, 4, True),
        ("s", "B", 1, 1, 0, 1, 2, True),
        ("s", "C", 0, 0, 0, 0, 0, False),
        ("s", "D", 1, 0, 1, 0, 0, True),
        ("s", "E", 0, 0, 0, 0, 0, False),
        ("t", "A", 1, 0, 1, 0, 1, True),
        ("t", "B", 0, 0, 0, 0, 1, False),
        ("t", "D", 1, 0, 1, 0, 0, True),
    ],
    # B's silent mutation is excluded; project 2's unclassified mutations are included.
    "gene_mutation_frequency": [
        ("s", "GA", 2, 3, 3, 2 / 3),
        ("s", "GB", 1, 1, 3, 1 / 3),
        ("t", "GA", 2, 2, 2, 1.0),
    ],
    # Thresholds are inclusive: 2 and -2 count, 1.9 and -1.9 do not. In s, A has no value for GC.
    "gene_cna_frequency": [
        ("s", "GA", 3, 1, 0, 1 / 3),
        ("s", "GB", 1, 0, 1, 1.0),
        ("s", "GC", 1, 0, 1, 1.0),
        ("t", "GA", 2, 1, 0, 0.5),
        ("t", "GB", 1, 0, 0, 0.0),
        ("t", "GC", 2, 1, 1, 1.0),
    ],
    "sample_gene_alterations": [
        ("s", "A", "GA", 2, "AMP", False, False),
        ("s", "A", "GB", 1, None, False, False),
        ("s", "A", "GF", 0, None, True, False),
        ("s", "B", "GB", 1, "DEL", False, True),
        ("s", "D", "GA", 1, None, True, False),
        ("s", "D", "GC", 0, "DEL", False, False),
        ("s", "X", "GA", 0, "AMP", False, False),
        ("t", "A", "GA", 1, "AMP", False, False),
        ("t", "A", "GC", 0, "AMP", False, False),
        ("t", "A", "GF", 0, None, True, False),
        ("t", "D", "GA", 1, None, True, False),
        ("t", "D", "GC", 0, "DEL", False, False),
        ("t", "X", "GA", 0, "AMP", False, False),
    ],
    # The 0.2 and -0.2 thresholds are inclusive. B's segment in project 1 ends before it starts.
    "fraction_genome_altered": [
        ("s", "A", 1, 40, 10, 0.25),
        ("s", "B", 2, 5, 5, 1.0),
        ("t", "A", 2, 100, 100, 1.0),
        ("t", "B", 2, 5, 5, 1.0),
    ],
    # Sample A is counted once, and project 3 is included even though no study lists it.
    "recurrent_variants": [("1", "5", "5", "A", "C", "G0", 4, 3, 2)],
    # A sample shared by two studies is counted once. Ties are broken by ascending gene symbol.
    "top_genes_by_tumor_type": [
        ("TISSUE", 1, "GA", 2),
        ("TISSUE", 2, "GB", 1),
        ("LUNG", 1, "GA", 1),
        ("LUNG", 2, "GB", 1),
        ("LUAD", 1, "GA", 1),
        ("LUAD", 2, "GB", 1),
        ("SKIN", 1, "GA", 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    files = {
        (source_id, FILE_NAMES.get(kind, kind)): text
        for (source_id, kind), text in PROJECTS.items()
    }
    tables = build_project_tables({"s": [], "t": []}, files) | OTHER_TABLES
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), tables)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda job: to_multiset(job(spark, data_dir)), get_jobs()[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(EXPECTED[name])


def test_clinical_table_casts_values_to_declared_datatypes(spark, tmp_path):
    def build_clinical_file(datatypes, *lines):
        return "\n".join(["#", "#", f"#{datatypes}", "#", *lines])

    sample_lines = [
        "SAMPLE_ID|PATIENT_ID|FROZEN|GRADE",
        "A|P|TRUE|007",
        "B||yes|NA",
        "|P|false|1",
    ]
    files = {
        (1, SAMPLE_FILE): build_clinical_file(
            "STRING|STRING|BOOLEAN|number", *sample_lines
        ),
        (1, FILE_NAMES["patient"]): build_clinical_file(
            "STRING|NUMBER|BOOLEAN", "PATIENT_ID|AGE|SMOKER", "P|1.5e1|fAlse", "|3|true"
        ),
    }
    data_dir = write_tables(tmp_path, build_project_tables({"s": [1]}, files))
    assert to_multiset(
        get_jobs()["load_clinical_table"](spark, data_dir)
    ) == to_multiset(
        [
            ("s", "A", "P", "sample", "SAMPLE_ID", "STRING", "A", None, None),
            ("s", "A", "P", "sample", "PATIENT_ID", "STRING", "P", None, None),
            ("s", "A", "P", "sample", "FROZEN", "BOOLEAN", None, None, True),
            ("s", "A", "P", "sample", "GRADE", "number", "007", None, None),
            ("s", "A", "P", "patient", "PATIENT_ID", "STRING", "P", None, None),
            ("s", "A", "P", "patient", "AGE", "NUMBER", None, 15.0, None),
            ("s", "A", "P", "patient", "SMOKER", "BOOLEAN", None, None, False),
            ("s", "B", None, "sample", "SAMPLE_ID", "STRING", "B", None, None),
        ]
    )
