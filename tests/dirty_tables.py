"""Generate random input tables that cover a wide range of edge cases.

All IDs, genes and values are synthetic, and the malformed text is intentional. Values are drawn
from small pools so that keys collide within and across files.
"""

import random
from datetime import datetime, timedelta

from studyloom.functions.kinds import FILE_NAMES
from studyloom.operators import mutations, segments
from studyloom.sources.tables import SCHEMAS
from tests.support import RowsByTable, get_table_name

STUDIES = ["alpha", "Beta 2", "é😀", "../up", "_low", "", *(f"s{n}" for n in range(10))]
SAMPLES = [
    "S1",
    "S2",
    "S3",
    "S4",
    "s1",
    " S1",
    "007",
    "",
    " ",
    "NA",
    "Ｓ",
    "😀",
    '"S\t5"',
]
PATIENTS = ["P1", "P2", "P3", "p1", "", "NA"]
GENES = ["GA", "GB", "GC", "ga", "", "NA", '"G\tD"', 'G"E']
CODES = ["XAA", "XAB", "xab", "XA", "XB", "XCA"]
EDGE_CASE_CODES = ["XLOOP1", "XTAIL", "XLOST", "XROOT", " XA", "", "tissue"]
POSITIONS = ["0", "1", "5", "005", "9", "10", "11", "20", "31", "999999999999"]
INVALID_POSITIONS = ["", "NA", "-1", "5.0", " 5", "1000000000000", "５"]
NUMBERS = ["0.2", "-0.250", "0.19", "1e-1", "2E+1", "-3", ".5", "1.", "1e100", "NA", ""]
TEXTS = [
    "é",
    "",
    "NA",
    "a #b",
    '"#c"',
    '"t\tu"',
    '"q""r"',
    '3" up',
    '"open',
    'shut"',
    '""',
    '"',
]

VALUE_POOLS = {
    "SAMPLE_ID": SAMPLES,
    "PATIENT_ID": PATIENTS,
    "SEX": ["Female", "Male", "", "NA"],
    "SCORE": NUMBERS,
    "FLAG": ["true", "FALSE", "yes", "falſe", "", "NA"],
    "Hugo_Symbol": GENES,
    "Chromosome": ["1", "1", "1", "chr1", "X", "chr", ""],
    "Start_Position": [*POSITIONS, *POSITIONS[1:4] * 4, *INVALID_POSITIONS],
    "End_Position": ["9", "9", "9", "9", "0", ""],
    "Reference_Allele": ["A", "A", "A", "A", ""],
    "Tumor_Seq_Allele2": ["C", "C", "C", "C", "-"],
    "Tumor_Sample_Barcode": [*SAMPLES, *SAMPLES[:3] * 3],
    "Variant_Classification": ["Silent", "silent", "Missense_Mutation", ""],
    "NCBI_Build": ["GRCh37", "GRCh37", " 37", "NA", "", "mm10"],
    "t_ref_count": ["0", "7", "30", "NA"],
    "t_alt_count": ["0", "3", "03", "12", ""],
    "Sample_Id": SAMPLES,
    "Site1_Hugo_Symbol": GENES,
    "Site2_Hugo_Symbol": GENES,
    "ID": [*SAMPLES, *SAMPLES[:2] * 9],
    "chrom": ["1", "1", "1", "1", "chr1", "chrchr1", "X", ""],
    "loc.start": [*POSITIONS * 3, *INVALID_POSITIONS],
    "loc.end": [*POSITIONS * 3, *INVALID_POSITIONS],
    "num.mark": ["4", "NA"],
    "seg.mean": NUMBERS,
}
CLINICAL_COLUMNS = [
    "SAMPLE_ID",
    "PATIENT_ID",
    "ONCOTREE_CODE",
    "SEX",
    "SCORE",
    "Score",
    "FLAG",
    "NOTE",
]
MUTATION_COLUMNS = [*mutations.COLUMNS.values(), "NCBI_Build", "Note", '"a\tb"']
SEGMENT_COLUMNS = list(segments.COLUMNS.values())
COLUMNS_BY_KIND = {
    "sample": CLINICAL_COLUMNS,
    "patient": CLINICAL_COLUMNS[1:],
    "mutations": MUTATION_COLUMNS,
    "uncalled": MUTATION_COLUMNS,
    "fusions": ["Hugo_Symbol", "Tumor_Sample_Barcode", "Fusion", "fusion"],
    "sv": ["Sample_Id", "Site1_Hugo_Symbol", "Site2_Hugo_Symbol", ""],
}
COPY_NUMBER_CALLS = [
    "0",
    "2",
    "-2",
    "1",
    "2.5",
    "-2e0",
    "+2",
    "NA",
    "",
    "3;1",
    '"a\tb"',
]
DESCRIPTOR_KEYS = [
    *(
        "name",
        "description",
        "groups",
        "datatype",
        "genetic_alteration_type",
        "Name",
        "",
    ),
    *(
        "reference_genome_id",
        "case_list_category",
        "case_list_name",
        "case_list_description",
    ),
]
DESCRIPTOR_VALUES = [
    "A;B",
    "hg19",
    "'hg38'",
    '" x "',
    "\"y'",
    '"',
    "",
    "a:\tb #c",
    "007",
]
DESCRIPTOR_VALUES += ["😀" * 260, "Ｚ" * 990]
TIMESTAMPS = [
    None,
    datetime(2023, 5, 1),
    datetime(2024, 7, 1),
    datetime(2024, 7, 1, 23, 59),
]
TIMESTAMPS += [
    datetime(2024, 6, 30, 23, 59, 59),
    datetime(2024, 10, 1),
    datetime(1969, 1, 1),
]

# Edge cases: no root row, a cycle with a descendant, an orphan, a second root and incorrect levels.
TAXONOMY = [
    ("XA", "a", 1, "TISSUE"),
    ("XAA", "aa", 2, "XA"),
    ("XAB", "ab", 1, "xa"),
    ("XB", "b", 1, "tissue"),
    ("XCA", "ca", 3, "XAA"),
    ("XLOOP1", "l1", 2, "XLOOP2"),
    ("XLOOP2", "l2", 2, "XLOOP1"),
    ("XTAIL", "t", 3, "XLOOP2"),
    ("XSELF", "s", 1, "XSELF"),
    ("XLOST", "o", 4, "GONE"),
    ("XROOT", "r", 1, None),
    ("xlow", "w", 2, ""),
]
DICTIONARY = [
    ("SAMPLE_ID", "Sample", "The sample", "STRING", 1),
    ("ONCOTREE_CODE", "Code", "The code", "STRING", 0),
    ("FLAG", "Flag", "A flag", "BOOLEAN", 2),
]


class _DirtyTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tables: RowsByTable = {name: [] for name in SCHEMAS}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def header(self, columns: list[str]) -> list[str]:
        header = [name for name in columns if self.chance(0.9)] or columns[:1]
        if self.chance(0.5):
            self.random.shuffle(header)
        if self.chance(0.2):
            header.insert(
                self.random.randrange(len(header)), self.random.choice(header)
            )
        return header[:1] if self.chance(0.08) else header

    def table_lines(
        self, header: list[str], pools: list[list[str]], allow_overlong: bool
    ) -> list[str]:
        lines = ["\t".join(header)] if self.chance(0.95) else []
        for _ in range(self.random.choice([0, 1, 6, 12, 20, 40]) if lines else 0):
            cells = [self.random.choice(pool) for pool in pools]
            if self.chance(0.1):
                cells = cells[: self.random.randrange(len(cells))]
            elif allow_overlong and self.chance(0.3):
                cells.append("")
            lines += ["\t".join(cells)] * self.random.choice([1, 1, 1, 2])
        for ignored_line in ("", "\t\t", "#note\tNUMBER"):
            if self.chance(0.25):
                lines.insert(self.random.randint(0, len(lines)), ignored_line)
        return lines

    def table(self, columns: list[str], allow_overlong: bool) -> list[str]:
        header = self.header(columns)
        pools = VALUE_POOLS | {
            "ONCOTREE_CODE": self.random.sample(CODES * 4 + EDGE_CASE_CODES, 2)
        }
        if "SAMPLE_ID" in columns and self.chance(0.5):
            id_suffixes = self.random.sample(range(30), 2)
            pools |= {
                name: [f"{name[0]}x{n}" for n in id_suffixes]
                for name in ("SAMPLE_ID", "PATIENT_ID")
            }
        return self.table_lines(
            header, [pools.get(name, TEXTS) for name in header], allow_overlong
        )

    def definitions(self) -> list[str]:
        pools = [
            ["One", "#Two", ""],
            ["It", " it", "#"],
            ["STRING", "NUMBER", "BOOLEAN", ""],
        ]
        pools += [["1", "01", ""], ["surplus"]]
        return [
            "#" + "\t".join(self.random.choices(pool, k=self.random.choice([3, 8, 10])))
            for pool in pools[: self.random.choice([0, 2, 4, 4, 4, 5])]
        ]

    def matrix(self, allow_overlong: bool) -> list[str]:
        names = [*SAMPLES, *SAMPLES[:3], "Entrez_Gene_Id", "Gene"]
        samples = self.random.choices(names, k=self.random.choice([0, 1, 4, 6, 6, 9]))
        return self.table_lines(
            ["Gene", *samples],
            [GENES, *[COPY_NUMBER_CALLS] * len(samples)],
            allow_overlong,
        )

    def descriptor(self) -> list[str]:
        lines = ["#name: hidden", "no colon", ""]
        for key in self.random.choices(DESCRIPTOR_KEYS, k=6):
            padding = self.random.choice(["", " ", "\t", " \t "])
            lines.append(
                f"{padding}{key}{padding}:{padding}{self.random.choice(DESCRIPTOR_VALUES)}{padding}"
            )
        for _ in range(self.random.randint(0, 2)):
            sample_ids = self.random.choices(SAMPLES, k=self.random.randint(0, 6))
            lines.append(
                "case_list_ids:\t"
                + self.random.choice(["\t", ", ", ",,"]).join(sample_ids)
            )
        return self.random.sample(lines, len(lines))

    def add_file(
        self, table: str, source_id: int, file_name: str, lines: list[str]
    ) -> None:
        line_no = self.random.choice([-7, 0, 1, 1, 2**40])
        for line in lines:
            self.tables[table].append((source_id, file_name, line_no, line))
            line_no += self.random.choice([1, 1, 1, 2, 10**6])
        if any(
            row[:2] == (source_id, file_name) for row in self.tables["source_files"]
        ):
            return
        received_at = self.random.choice(TIMESTAMPS[1:])
        size = 0 if self.chance(0.05) else 9
        delay = self.random.choice(
            [timedelta(hours=168), timedelta(hours=168, seconds=1), None]
        )
        file_row = (
            source_id,
            file_name,
            size,
            delay and received_at - delay,
            received_at,
        )
        self.tables["source_files"] += [file_row] * self.random.choice(
            [0, 1, 1, 1, 1, 1, 2]
        )

    def add_project(self, source_id: int) -> None:
        allow_overlong = self.chance(0.1)
        is_ambiguous = self.chance(0.1)
        files = {
            FILE_NAMES[kind]: self.table(columns, allow_overlong)
            for kind, columns in COLUMNS_BY_KIND.items()
        }
        for kind, name in FILE_NAMES.items():
            if kind in ("sample", "patient"):
                files[name] = self.definitions() + files[name]
            elif kind in ("cna", "ascna"):
                files[name] = self.matrix(allow_overlong)
            elif name not in files:
                files[name] = self.descriptor()
        unrecognized_names = [".data.seg", "old/data.seg", "DATA.seg"]
        for name in [
            "_data.seg",
            *["a data 2.seg"] * is_ambiguous,
            *unrecognized_names,
        ]:
            files[name] = self.table(SEGMENT_COLUMNS, allow_overlong)
        for name in [
            "metaseg.txt",
            "meta_other.txt",
            *["b_meta_seg.txt"] * self.chance(0.05),
        ]:
            files[name] = self.descriptor()
        for name, lines in files.items():
            if self.chance(0.85):
                self.add_file(get_table_name(name), source_id, name, lines)

    def add_sheet(self, source_id: int) -> None:
        names = ["b.tsv", ".a sheet", FILE_NAMES["sample"]]
        for name in self.random.sample(names, self.random.randint(1, 2)):
            columns = ["UNLISTED"] if self.chance(0.15) else CLINICAL_COLUMNS
            lines = self.definitions() + self.table(columns, self.chance(0.1))
            self.add_file("sheet_lines", source_id, name, lines)

    def add_study(self, study_id: str) -> None:
        if self.chance(0.9):
            request_fields = self.random.choices([None, None, "", "T: é" * 300], k=2)
            self.tables["merge_requests"].append((study_id, *request_fields))
        ranks = [-3, 0, 1, 2, 5, 70, 2**40]
        for rank in self.random.sample(
            ranks, self.random.choice([0, 1, 1, 2, 3, 3, 5, 7])
        ):
            role = self.random.choice(
                ["project"] * 6 + ["supplemental"] * 3 + ["Project"]
            )
            existing_ids = [
                row[3] for row in self.tables["study_sources"] if row[0] == study_id
            ]
            candidate_ids = range(22) if role == "project" else range(16, 26)
            source_id = self.random.choice(
                existing_ids if existing_ids and self.chance(0.2) else candidate_ids
            )
            listing = (study_id, rank, role, source_id, self.random.choice(TIMESTAMPS))
            self.tables["study_sources"].append(listing)


def generate_dirty_tables(seed: int) -> RowsByTable:
    """Generate rows for all input tables, in random order."""
    generator = _DirtyTableGenerator(seed)
    for source_id in range(20):
        generator.add_project(source_id)
    for source_id in [17, 18, 19, 22, 23, 24]:
        generator.add_sheet(source_id)
    for study_id in STUDIES:
        generator.add_study(study_id)
    tables = generator.tables | {
        "tumor_types": TAXONOMY,
        "attribute_dictionary": DICTIONARY,
    }
    return {
        name: generator.random.sample(rows, len(rows)) for name, rows in tables.items()
    }
