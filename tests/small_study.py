"""Synthetic test data for a study small enough to merge by hand. `|` represents a tab."""

TAXONOMY = [
    {
        "code": code,
        "name": code.title(),
        "level": level,
        "parent": parent,
        "color": "unused",
    }
    for code, level, parent in [
        ("TISSUE", 0, None),
        ("LUNG", 1, "TISSUE"),
        ("NSCLC", 2, "LUNG"),
        ("LUAD", 3, "NSCLC"),
        ("LUSC", 3, "NSCLC"),
        ("BREAST", 1, "TISSUE"),
        ("IDC", 2, "BREAST"),
    ]
]

DICTIONARY = [
    ("SAMPLE_ID", "Specimen", "Its id", "STRING", 1),
    ("PATIENT_ID", "Donor", "Their id", "STRING", 1),
    ("ONCOTREE_CODE", "Type", "Its code", "STRING", 1),
    ("SEX", "Sex", "As stated", "STRING", 1),
    ("GENE_PANEL", "Panel", "Genes read", "STRING", 1),
]

MUTATION_HEADER = (
    "Hugo_Symbol|Chromosome|Start_Position|End_Position|Reference_Allele|Tumor_Seq_Allele2"
    "|Tumor_Sample_Barcode"
)


def _parse_file_blocks(text: str) -> dict[str, str]:
    blocks = (block.partition("\n") for block in text.split("==> ")[1:])
    return {name: content.replace(":\n", ": \n") for name, _, content in blocks}


INPUT_FILES = _parse_file_blocks(f"""
==> a/data_clinical_sample.txt
#Sample|Patient|Code|Purity
#Sample|Patient|Code|Tumour purity
#STRING|STRING|STRING|NUMBER
#1|1|1|1
SAMPLE_ID|PATIENT_ID|ONCOTREE_CODE|PURITY
SM1|PT1|LUAD|0.50
SM2|PT1|lusc|
SM1|PT9|IDC|0.10
==> b/data_clinical_sample.txt
#Patient|Specimen|Code|Purity|Note
#Patient|Sample|Code|Tumour purity|Free text
#STRING|STRING|STRING|STRING|STRING
#1|1|1|1|0
PATIENT_ID|SAMPLE_ID|ONCOTREE_CODE|PURITY|NOTE
PT1|SM2|IDC|0.90|loses
PT2|SM3|LUAD|NA|"block #4|left"
==> a/data_clinical_patient.txt
PATIENT_ID|SEX
PT1|Female
==> b/data_clinical_patient.txt
\N{ZERO WIDTH NO-BREAK SPACE}PATIENT_ID|SEX\r
PT1|Male\r
PT2|\r
==> intake sheet.txt
SAMPLE_ID|PATIENT_ID|SEX|ONCOTREE_CODE|GENE_PANEL|UNLISTED
SM3|PT2|Male|IDC|00041|x
SM4|PT3|Female|LUSC|00042|y
SM5|PT3|Male|LUAD|00042|z
==> a/data_CNA.txt
Hugo_Symbol|SM1|SM2
TP53|-2|0
EGFR|2|
==> b/data_CNA.txt
Gene|SM3|SM2
EGFR|1|1
KRAS|-1|1
==> a/data_mutations_extended.txt
#a comment line
{MUTATION_HEADER}
TP53|17|100|100|C|T|SM1
TP53|17|100|100|C|T|SM2
==> b/data_mutations_extended.txt
depth|{MUTATION_HEADER}
80|TP53|17|100|100|C|T|SM2
035|AR|X|200|201|-|GA|SM3
==> b/data_mutations_uncalled.txt
{MUTATION_HEADER}
TP53|17|100|100|C|T|SM2
TP53|17|100|100|C|T|SM2
==> a/data_fusions.txt
gene|sample|fusion
ALK|SM1|EML4-ALK
ALK|SM1|EML4-ALK
==> b/data_fusions.txt
gene|sample|fusion|only_in_empty_file
==> a/data_sv.txt
sample|gene1|gene2
==> a/a_data_cna.seg
ID|chrom|loc.start|loc.end|seg.mean
SM1|1|100|900|-0.250
==> b/b_data_cna.seg
ID|chrom|loc.start|loc.end|seg.mean
SM1|1|100|900|-0.250
SM3|X|50|70|0.1
==> a/meta_study.txt
name: Alpha
description: First batch
groups: G1;G2
type_of_cancer: ignored
==> b/meta_study.txt
name: 'Beta'
description: Second batch
groups: G2;G3
==> a/a_meta_cna_seg.txt
datatype: SEG
description: Segments
genetic_alteration_type: COPY_NUMBER_ALTERATION
reference_genome_id: hg19
==> a/case_lists/cases_all.txt
case_list_category: all_cases
case_list_name: All
case_list_description: Every sample
case_list_ids: SM2|SM1
==> b/case_lists/cases_all.txt
case_list_category: all_cases
case_list_name: All tumours
case_list_description: Every sample
case_list_ids:|SM2, SM3|
==> b/notes.txt
A file of no kind.
""")

# Expected merge output: the input-dependent files, plus one of each type of static file.
EXPECTED_FILES = _parse_file_blocks(f"""
==> data_clinical_sample.txt
#Specimen|Donor|Type|Purity|Note|Panel
#Its id|Their id|Its code|Tumour purity|Free text|Genes read
#STRING|STRING|STRING|NUMBER|STRING|STRING
#1|1|1|1|0|1
SAMPLE_ID|PATIENT_ID|ONCOTREE_CODE|PURITY|NOTE|GENE_PANEL
SM1|PT1|LUAD|0.50||
SM2|PT1|lusc|||
SM3|PT2|LUAD|NA|"block #4|left"|
SM4|PT3|LUSC|||00042
SM5|PT3|LUAD|||00042
==> data_clinical_patient.txt
#Donor|Sex
#Their id|As stated
#STRING|STRING
#1|1
PATIENT_ID|SEX
PT1|Female
PT2|
PT3|Female
==> data_CNA.txt
Hugo_Symbol|SM1|SM2|SM3
TP53|-2|0|NA
EGFR|2||1
KRAS|NA|NA|-1
==> data_CNA.ascna.txt
==> data_mutations_extended.txt
{MUTATION_HEADER}|depth
TP53|17|100|100|C|T|SM1|
TP53|17|100|100|C|T|SM2|
TP53|17|100|100|C|T|SM2|80
AR|X|200|201|-|GA|SM3|035
==> data_mutations_uncalled.txt
{MUTATION_HEADER}
TP53|17|100|100|C|T|SM2
TP53|17|100|100|C|T|SM2
==> data_fusions.txt
gene|sample|fusion
ALK|SM1|EML4-ALK
ALK|SM1|EML4-ALK
==> data_sv.txt
sample|gene1|gene2
==> demo_data_cna_hg19.seg
ID|chrom|loc.start|loc.end|seg.mean
SM1|1|100|900|-0.250
SM1|1|100|900|-0.250
SM3|X|50|70|0.1
==> meta_study.txt
cancer_study_identifier: demo
description: First batch;Second batch
name: Alpha;Beta
groups: G1;G2;G2;G3
short_name: demo
type_of_cancer: nsclc
==> demo_meta_cna_hg19_seg.txt
cancer_study_identifier: demo
data_filename: demo_data_cna_hg19.seg
datatype: SEG
description: Segments
genetic_alteration_type: COPY_NUMBER_ALTERATION
reference_genome_id: hg19
==> case_lists/cases_all.txt
case_list_category: all_cases
stable_id: demo_all
case_list_name: All;All tumours
case_list_description: Every sample
cancer_study_identifier: demo
case_list_ids: SM1|SM2|SM3
==> case_lists/cases_cna.txt
case_list_category:
stable_id: demo_cna
case_list_name:
case_list_description:
cancer_study_identifier: demo
case_list_ids:
==> meta_clinical_patient.txt
cancer_study_identifier: demo
genetic_alteration_type: CLINICAL
datatype: PATIENT_ATTRIBUTES
data_filename: data_clinical_patient.txt
==> meta_fusions.txt
cancer_study_identifier: demo
data_filename: data_fusions.txt
datatype: FUSION
genetic_alteration_type: FUSION
profile_description: Fusion data
profile_name: Fusions
show_profile_in_analysis_tab: true
stable_id: fusion
""")
