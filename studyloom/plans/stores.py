"""Loads and incremental updates for stored tables of merged data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.functions.kinds import ENTITIES, FILE_NAMES, MUTATION_KINDS
from studyloom.functions.text import blank_as_null, is_boolean, has_value, number
from studyloom.operators import attributes, clinical, mutations
from studyloom.operators.attributes import ATTRIBUTE_KEY
from studyloom.operators.clinical import ENTITY_KEY, SAMPLE_KEY
from studyloom.runtime.joins import Measured, lookup, measure, union_by_name
from studyloom.runtime.lineage import resolve_output_folder, pin
from studyloom.runtime.ordering import first_per_key
from studyloom.runtime.parallel import run_concurrently
from studyloom.sinks.stored_table import StoredTable, store
from studyloom.sources.table_files import SOURCE_ORDER
from studyloom.sources.tables import Data, Tables, is_at_or_after, with_roles

MUTATION_TABLE_COLUMNS = (
    "study_id",
    "kind",
    "source_id",
    "line_no",
    "sample_id",
    "gene",
    *mutations.VARIANT_KEY,
    "variant_classification",
    "t_ref_count",
    "t_alt_count",
    "allele_fraction",
)

# Default effective date for a source with no `added_at`.
EPOCH_DATE = date(1970, 1, 1)

_PROJECT_KEY = ["study_id", "source_id"]
_PROVENANCE_COLUMNS = ("source_id", "file_name", "line_no")


def load_mutation_table(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Load each study's typed mutation rows into the table `<out>/mutations`.

    The table is partitioned by `status`. Valid rows go to `loaded` and are returned. Invalid rows
    and over-long lines go to `quarantined`, with their `reason` and `line`. Rows are
    range-partitioned and sorted with `study_id` as the leading key, so a study filter skips other
    row groups while a large study still spans many files. A rerun overwrites the table.
    """
    table = StoredTable(spark, f"{resolve_output_folder(spark, out)}/mutations")
    files = Tables.open(spark, data).study_files(*MUTATION_KINDS)
    sort_key = ["study_id", "kind", "source_id", "line_no"]
    is_valid = F.col("reason").isNull()
    lines = files.raw_columns(**mutations.COLUMNS).repartitionByRange(*sort_key)
    rows = mutations.validate_mutations(lines).select(
        *MUTATION_TABLE_COLUMNS,
        "reason",
        F.when(~is_valid, F.col("line")).alias("line"),
        F.when(is_valid, "loaded").otherwise("quarantined").alias("status"),
    )
    table.write(rows.sortWithinPartitions("status", *sort_key), partition_by=["status"])
    return read_loaded_mutations(table)


def read_loaded_mutations(table: StoredTable, study_id: str | None = None) -> DataFrame:
    """Read the valid rows of a mutation table, pushing down the optional `study_id` filter."""
    rows = (
        table.read().where(F.col("status") == "loaded").select(*MUTATION_TABLE_COLUMNS)
    )
    return rows if study_id is None else rows.where(F.col("study_id") == study_id)


def load_clinical_table(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Load the typed cells of each merged sample and its patient into `<out>/clinical_cells`.

    Cells with a value are cast to the datatype their study declares (number, boolean or text) and
    returned. Cells that fail the cast go to the `quarantined` partition, with their `source_id`,
    `file_name`, `line_no` and `reason`. Each partition is sorted by `study_id`. A rerun overwrites
    the table.
    """
    table = StoredTable(spark, f"{resolve_output_folder(spark, out)}/clinical_cells")
    tables = Tables.open(spark, data)

    def get_merged_rows() -> DataFrame:
        files = clinical.get_study_entity_files(tables, ENTITIES)
        rows = clinical.deduplicate_entity_rows(files, patient_id=clinical.PATIENT_ID)
        patient_id = blank_as_null("patient_id").alias("patient_id")
        return pin(
            rows.select(*ENTITY_KEY, patient_id, *_PROVENANCE_COLUMNS, "names", "cells")
        )

    def get_datatypes() -> Measured:
        definitions = attributes.get_first_definitions(
            attributes.get_candidate_definitions(tables)
        )
        return measure(definitions.select(*ATTRIBUTE_KEY, "definition.datatype"))

    rows, datatypes = run_concurrently(spark, get_merged_rows, get_datatypes)
    samples = rows.where("entity = 'sample' AND entity_id != ''")
    samples = samples.withColumnRenamed("entity_id", "sample_id")
    patients = rows.where("entity = 'patient'").drop("entity_id")
    links = samples.select(*SAMPLE_KEY, "patient_id")
    inherited = lookup(
        links, patients, ["study_id", "patient_id"], spread_by=["sample_id"]
    )
    cells = (
        union_by_name(samples, inherited)
        .select("*", clinical.explode_cells())
        .drop("names", "cells")
    )
    cells = lookup(
        cells.where(has_value("value")),
        datatypes,
        ATTRIBUTE_KEY,
        spread_by=["sample_id"],
    )

    datatype = F.col("datatype")
    value = F.col("value")
    typed_columns = {
        "text_value": F.when(~datatype.isin("NUMBER", "BOOLEAN"), value),
        "number_value": F.when(datatype == "NUMBER", number(value)),
        "boolean_value": F.when(
            (datatype == "BOOLEAN") & is_boolean(value), F.lower(value) == "true"
        ),
    }
    is_invalid = F.expr(" AND ".join(f"{name} IS NULL" for name in typed_columns))
    output_columns = [
        *SAMPLE_KEY,
        "patient_id",
        "entity",
        "attribute",
        "datatype",
        *typed_columns,
    ]
    validated = cells.withColumns(typed_columns).select(
        *output_columns,
        *_PROVENANCE_COLUMNS,
        F.when(is_invalid, F.format_string("'%s' is no %s", value, datatype)).alias(
            "reason"
        ),
        F.when(is_invalid, "quarantined").otherwise("loaded").alias("status"),
    )
    table.write(validated.orderBy("status", *SAMPLE_KEY), partition_by=["status"])
    return table.read().where("status = 'loaded'").select(*output_columns)


def upsert_source_samples(
    table: StoredTable, tables: Tables, study_sources: DataFrame
) -> None:
    """Upsert samples from newly listed sources into a sample table, reading only those sources.

    Conflicts are resolved by source precedence, not arrival order: a late-arriving project
    overrides sheets and lower-precedence projects.
    """
    listings = measure(tables.using(study_sources=study_sources).listings())
    files = (
        tables.for_sources(listings).files("sample", "sheet").in_studies(listings.frame)
    )
    table.keep_first(clinical.parse_sample_rows(files), SAMPLE_KEY, SOURCE_ORDER)


def upsert_samples(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    since: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Upsert samples from sources added at or after `since` into the table `<out>/samples`.

    If the table does not exist, it is first built from the earlier sources. Returns every sample
    with its `action`: insert, update or keep.
    """
    tables = Tables.open(spark, data)
    table = StoredTable(spark, f"{resolve_output_folder(spark, out)}/samples")
    sources = tables["study_sources"]
    is_new = is_at_or_after("added_at", since)
    if not table.exists():
        upsert_source_samples(table, tables, sources.where(~is_new))
    before = table.read().select(*SAMPLE_KEY, F.col("source_id").alias("source_before"))
    upsert_source_samples(table, tables, sources.where(is_new))
    action = (
        F.when(F.col("source_before").isNull(), "insert")
        .when(F.col("source_before") != F.col("source_id"), "update")
        .otherwise("keep")
        .alias("action")
    )
    after = table.read().join(before, list(SAMPLE_KEY), "left")
    return after.select(
        *SAMPLE_KEY, "patient_id", "oncotree_code", "source_id", "line_no", action
    )


def sample_history(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each merged sample's source to `<out>/sample_history`.

    Candidates are first deduplicated to the highest-precedence row per sample and day, so a
    sample's window has at most one row per day.
    """
    out = resolve_output_folder(spark, out)
    tables = Tables.open(spark, data)
    day = F.coalesce(F.col("added_at").cast("date"), F.lit(EPOCH_DATE)).alias(
        "valid_from"
    )
    sources = with_roles(tables["study_sources"]).groupBy(
        "study_id", "source_id", "is_sheet", day
    )
    files = tables.files("sample", "sheet")
    files = files.in_studies(
        sources.agg(F.min("source_rank").alias("source_rank")), "valid_from"
    )
    daily = first_per_key(
        clinical.parse_sample_rows(files), [*SAMPLE_KEY, "valid_from"], SOURCE_ORDER
    )

    window = Window.partitionBy(*SAMPLE_KEY).orderBy("valid_from")
    best_source = F.min(F.struct(*SOURCE_ORDER, "source_id", "oncotree_code")).over(
        window
    )
    periods = (
        daily.withColumn("best", best_source)
        .withColumn("source_before", F.lag("best.source_id").over(window))
        .where(~F.col("best.source_id").eqNullSafe(F.col("source_before")))
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .select(
            *SAMPLE_KEY,
            "valid_from",
            "valid_to",
            "best.source_id",
            "best.oncotree_code",
        )
    )
    return store(periods, f"{out}/sample_history")


def _get_deliveries(tables: Tables, last_run: datetime) -> DataFrame:
    """Return each study's projects with the latest `received_at` of their mutation files.

    `recent` flags projects that were added, or delivered mutations, at or after `last_run`.
    """
    listings = (
        with_roles(tables["study_sources"])
        .where("NOT is_sheet")
        .groupBy(*_PROJECT_KEY, "is_sheet")
        .agg(
            F.min("source_rank").alias("source_rank"),
            F.every(is_at_or_after("added_at", last_run)).alias("recent"),
        )
    )
    deliveries = tables["source_files"].where(
        F.col("file_name") == FILE_NAMES["mutations"]
    )
    deliveries = deliveries.groupBy("source_id").agg(
        F.max("received_at").alias("received_at")
    )
    projects = lookup(
        listings, deliveries, ["source_id"], spread_by=["study_id"], how="left"
    )
    return projects.withColumn(
        "recent", F.col("recent") | is_at_or_after("received_at", last_run)
    )


def refresh_changed_studies(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    last_run: datetime = datetime(2024, 10, 1),
) -> DataFrame:
    """Incrementally refresh the table `<out>/study_mutations`, rebuilding only changed studies.

    A manifest tracks the loaded delivery and row count for each study and project. A study is
    rebuilt if a project was added or removed, or redelivered its mutations. Other studies' projects
    are not parsed, and nothing is written if nothing has changed. If the table does not exist, it
    is first built from the projects known at `last_run`. Returns each study's row counts before
    and after.
    """
    path = f"{resolve_output_folder(spark, out)}/study_mutations"
    tables = Tables.open(spark, data)
    table = StoredTable(spark, path)
    manifest = StoredTable(spark, f"{path}/_holdings")
    projects = pin(_get_deliveries(tables, last_run))

    def read_mutations(listings: DataFrame) -> DataFrame:
        rows = (
            tables.for_sources(listings)
            .files("mutations")
            .in_studies(listings)
            .records()
        )
        return rows.select(*_PROJECT_KEY, "line_no", "names", "cells")

    def build_manifest(listings: DataFrame, rows: DataFrame) -> DataFrame:
        row_counts = rows.groupBy(*_PROJECT_KEY).agg(F.count("*").alias("n_rows"))
        deliveries = listings.select(
            *_PROJECT_KEY, F.col("received_at").alias("delivery")
        )
        return deliveries.join(row_counts, _PROJECT_KEY, "left").fillna(0, ["n_rows"])

    if not manifest.exists():
        baseline = projects.where("NOT recent")
        manifest.write(
            build_manifest(baseline, table.write(read_mutations(baseline)).read())
        )
    has_changed = F.expr(
        "n_rows IS NULL OR source_rank IS NULL OR NOT received_at <=> delivery"
    )
    studies = (
        projects.join(manifest.read(), _PROJECT_KEY, "full")
        .groupBy("study_id")
        .agg(
            F.count_if(has_changed & F.isnotnull("source_rank")).alias(
                "n_new_projects"
            ),
            F.max(has_changed).alias("rebuilt"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows_before"),
        )
    )
    studies = measure(studies, n_stale=F.count_if("rebuilt"))
    if studies.metrics["n_stale"]:
        stale = studies.where("rebuilt").select("study_id")
        to_reload = lookup(
            projects, stale, ["study_id"], spread_by=["source_id"], how="left_semi"
        )
        written = table.change(read_mutations(to_reload), replaces=stale.frame)
        # Update the manifest last, so the next run repeats the rebuild if this one fails earlier.
        manifest.change(build_manifest(to_reload, written), replaces=stale.frame)
    counts_after = (
        manifest.read().groupBy("study_id").agg(F.sum("n_rows").alias("n_rows_after"))
    )
    return studies.frame.join(counts_after, "study_id")
