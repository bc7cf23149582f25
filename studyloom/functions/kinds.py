"""Classify the files in a project folder by file name."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

CASE_TYPES = ("all", "cna", "cnaseq", "sequenced")

# Standard file names, relative to the study folder.
FILE_NAMES = {
    "sample": "data_clinical_sample.txt",
    "patient": "data_clinical_patient.txt",
    "cna": "data_CNA.txt",
    "ascna": "data_CNA.ascna.txt",
    "mutations": "data_mutations_extended.txt",
    "uncalled": "data_mutations_uncalled.txt",
    "fusions": "data_fusions.txt",
    "sv": "data_sv.txt",
    "study": "meta_study.txt",
    **{
        f"cases_{case_type}": f"case_lists/cases_{case_type}.txt"
        for case_type in CASE_TYPES
    },
}

# Segment file names vary by project, so inputs are matched by pattern and outputs use a suffix.
NAME_PATTERNS = {"seg": "*data*.seg", "seg_meta": "*meta*seg.txt"}
NAME_SUFFIXES = {"seg": "_data_cna_hg19.seg", "seg_meta": "_meta_cna_hg19_seg.txt"}
_MAX_NAME_BYTES = 255

ENTITIES = ("sample", "patient")
MATRIX_KINDS = ("cna", "ascna")
MUTATION_KINDS = ("mutations", "uncalled")
RECORD_KINDS = (*MUTATION_KINDS, "fusions", "sv")
GENOMIC_KINDS = (*MATRIX_KINDS, *RECORD_KINDS, "seg")
TABLE_KINDS = (*ENTITIES, "sheet", *GENOMIC_KINDS)
CASE_KINDS = tuple(f"cases_{case_type}" for case_type in CASE_TYPES)
DESCRIPTOR_KINDS = ("study", "seg_meta", *CASE_KINDS)
PROJECT_KINDS = (*ENTITIES, *GENOMIC_KINDS, *DESCRIPTOR_KINDS)


def _is_kind(file_name: Column, kind: str) -> Column:
    if kind == "sheet":
        return F.lit(True)
    if kind in FILE_NAMES:
        return file_name == FILE_NAMES[kind]
    _, infix, suffix = NAME_PATTERNS[kind].split("*")
    is_visible_top_level = ~file_name.startswith(".") & ~file_name.contains("/")
    return file_name.endswith(suffix) & file_name.contains(infix) & is_visible_top_level


def has_kind(file_name: Column, kinds: Sequence[str]) -> Column:
    """Check whether the file name matches any of `kinds`. Supports Parquet predicate pushdown."""
    return reduce(operator.or_, (_is_kind(file_name, kind) for kind in kinds))


def get_file_kind(file_name: Column, kinds: Sequence[str] = PROJECT_KINDS) -> Column:
    """Return the first of `kinds` that matches the file name, or null."""
    return F.coalesce(*(F.when(_is_kind(file_name, kind), kind) for kind in kinds))


def get_case_type(kind: Column) -> Column:
    """Extract the case type from a case-list kind, e.g. `cna` from `cases_cna`."""
    return F.substring_index(kind, "_", -1)


def merged_file_name(study_id: Column, kind: Column, kinds: Sequence[str]) -> Column:
    """Return the merged study's file name for `kind`, which must be one of `kinds`."""

    def get_file_name(file_kind: str) -> Column:
        if file_kind in FILE_NAMES:
            return F.lit(FILE_NAMES[file_kind])
        return F.concat(study_id, F.lit(NAME_SUFFIXES[file_kind]))

    return F.coalesce(*(F.when(kind == k, get_file_name(k)) for k in kinds))


def merged_kind(file_name: Column) -> Column:
    """Return the kind of a merged study's file regardless of study id, or null for a profile."""
    by_suffix = (
        F.when(file_name.endswith(suffix), kind)
        for kind, suffix in NAME_SUFFIXES.items()
    )
    return F.coalesce(get_file_kind(file_name, list(FILE_NAMES)), *by_suffix)


def is_filename_safe(study_id: Column) -> Column:
    """Check whether the study id yields valid file names that fit on one descriptor line."""
    max_id_bytes = _MAX_NAME_BYTES - max(map(len, NAME_SUFFIXES.values()))
    return (F.octet_length(study_id) <= max_id_bytes) & ~study_id.rlike(r"[/\x00\r\n]")
