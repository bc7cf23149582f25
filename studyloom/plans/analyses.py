"""Common analyses of merged studies: alteration frequencies, burdens and study sizes."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.functions.kinds import MUTATION_KINDS
from studyloom.functions.text import blank_as_null, not_blank, whole_number
from studyloom.operators import (
    clinical,
    descriptors,
    intervals,
    matrices,
    segments,
    taxonomy,
)
from studyloom.operators.clinical import SAMPLE_KEY
from studyloom.operators.mentions import rearranged_genes, sample_mentions
from studyloom.operators.mutations import (
    MUTATION_KEY,
    ROW_ORDER,
    VARIANT_KEY,
    allele_fraction,
    alters_gene,
    parse_mutation_rows,
)
from studyloom.operators.sketches import build_project_sketches, estimate_study_sizes
from studyloom.runtime.joins import approx_max_fan_out, lookup, measure, union_by_name
from studyloom.runtime.lineage import resolve_output_folder, pin, pin_as_table
from studyloom.runtime.ordering import first_per_key
from studyloom.runtime.parallel import run_concurrently
from studyloom.runtime.skew import repartition_by_row_count, key_weights
from studyloom.sinks.stored_table import store
from studyloom.sources.tables import Data, Tables

# Copy-number thresholds at which a gene counts as amplified or deeply deleted.
AMPLIFIED = 2
DELETED = -2


def sample_data_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize how much data of each kind a study has for each merged sample."""
    tables = Tables.open(spark, data)
    mutations, mentions = run_concurrently(
        spark,
        lambda: parse_mutation_rows(tables.study_files(*MUTATION_KINDS), *MUTATION_KEY),
        lambda: sample_mentions(
            tables, ["sample", "sheet", "fusions", "sv", "seg", "cna"]
        ),
    )
    variants = mutations.select("study_id", "kind", *MUTATION_KEY).distinct()

    def count_rows(*kinds: str) -> Column:
        return F.count_if(F.col("kind").isin(*kinds))

    records = union_by_name(variants, mentions.where("is_backed")).where(
        not_blank("sample_id")
    )
    summary = records.groupBy(*SAMPLE_KEY).agg(
        count_rows("sample", "sheet").alias("n_clinical"),
        count_rows("mutations").alias("n_variants"),
        count_rows("uncalled").alias("n_uncalled"),
        count_rows("fusions").alias("n_fusion_rows"),
        count_rows("sv").alias("n_sv_rows"),
        count_rows("seg").alias("n_segments"),
        (count_rows("cna") > 0).alias("has_cna"),
    )
    return summary.where(F.col("n_clinical") > 0).drop("n_clinical")


def gene_mutation_frequency(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the fraction of sequenced samples with a non-silent mutation, per study and gene."""
    tables = Tables.open(spark, data)
    columns = (*MUTATION_KEY, "gene", "variant_classification")
    sequenced, mutations = run_concurrently(
        spark,
        lambda: measure(descriptors.get_sequenced_samples(tables)),
        lambda: parse_mutation_rows(tables.study_files("mutations"), *columns),
    )
    per_sample = mutations.where(alters_gene()).groupBy(*SAMPLE_KEY, "gene")
    per_sample = per_sample.agg(F.count_distinct(*VARIANT_KEY).alias("n_variants"))
    per_gene = (
        lookup(per_sample, sequenced, SAMPLE_KEY, spread_by=["gene"])
        .groupBy("study_id", "gene")
        .agg(F.count("*").alias("n_samples"), F.sum("n_variants").alias("n_mutations"))
    )
    study_totals = sequenced.frame.groupBy("study_id").agg(
        F.count("*").alias("n_sequenced")
    )
    with_totals = lookup(per_gene, study_totals, ["study_id"], spread_by=["gene"])
    return with_totals.withColumn(
        "frequency", F.col("n_samples") / F.col("n_sequenced")
    )


def gene_cna_frequency(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the fraction of profiled merged samples with a gene amplified or deleted, by study."""
    tables = Tables.open(spark, data).with_headers("cna", "sample", "sheet")
    files = matrices.get_study_matrices(tables, "cna")
    samples = clinical.get_candidate_samples(tables).select(*SAMPLE_KEY).distinct()
    columns = matrices.deduplicate_sample_columns(files).join(samples, list(SAMPLE_KEY))
    gene_rows = matrices.get_first_gene_rows(files, columns).where(F.col("gene") != "")
    calls = gene_rows.select("study_id", "gene", F.explode("values").alias("value"))
    call = F.col("call")
    counts = (
        calls.withColumn("call", matrices.parse_copy_number("value"))
        .groupBy("study_id", "gene")
        .agg(
            F.count(call).alias("n_profiled"),
            F.count_if(call >= AMPLIFIED).alias("n_amplified"),
            F.count_if(call <= DELETED).alias("n_deleted"),
        )
    )
    frequency = (F.col("n_amplified") + F.col("n_deleted")) / F.col("n_profiled")
    return counts.where(F.col("n_profiled") > 0).withColumn("frequency", frequency)


def sample_gene_alterations(spark: SparkSession, data: Data) -> DataFrame:
    """Return each sample's genes altered by mutation, copy number, fusion or structural variant."""
    tables = Tables.open(spark, data)
    key = [*SAMPLE_KEY, "gene"]

    def load_variants() -> DataFrame:
        mutations = parse_mutation_rows(
            tables.study_files("mutations"), *MUTATION_KEY, "gene"
        )
        return mutations.select(*key, "kind", *VARIANT_KEY).distinct()

    def load_cna_events() -> DataFrame:
        files = matrices.get_study_matrices(tables, "cna")
        is_sample = F.col("sample_id") != matrices.ANNOTATION_COLUMN
        gene_rows = matrices.get_first_gene_rows(
            files, matrices.deduplicate_sample_columns(files).where(is_sample)
        )
        call = matrices.parse_copy_number("value")
        cna_type = (
            F.when(call >= AMPLIFIED, "AMP").when(call <= DELETED, "DEL").alias("cna")
        )
        cells = gene_rows.select("study_id", "gene", matrices.explode_values())
        return cells.select(*key, cna_type).dropna(subset="cna")

    events = union_by_name(
        *run_concurrently(
            spark, load_variants, load_cna_events, lambda: rearranged_genes(tables)
        )
    )
    kind = F.col("kind")
    is_amplified = F.max(F.col("cna") == "AMP")
    return (
        events.where(not_blank("sample_id") & not_blank("gene"))
        .groupBy(*key)
        .agg(
            F.count_if(kind == "mutations").alias("n_variants"),
            F.when(is_amplified, "AMP").when(~is_amplified, "DEL").alias("cna"),
            (F.count_if(kind == "fusions") > 0).alias("has_fusion"),
            (F.count_if(kind == "sv") > 0).alias("has_sv"),
        )
    )


def fraction_genome_altered(
    spark: SparkSession, data: Data, min_log_ratio: float = 0.2
) -> DataFrame:
    """Compute the fraction of each sample's segmented genome with |log ratio| >= `min_log_ratio`.

    If a sample appears in several files, only the first is used. Duplicate segments count once.
    Segments are aggregated per file and sample before being joined to studies.
    """
    tables = Tables.open(spark, data)
    segment_rows = segments.get_measured_segments(tables.files("seg"))
    length = F.col("loc_end") - F.col("loc_start") + 1
    altered_length = F.when(F.abs("seg_mean") >= min_log_ratio, length).otherwise(0)
    per_file = segment_rows.groupBy("source_id", "file_name", "sample_id").agg(
        F.sum(length).alias("total_bases"), F.sum(altered_length).alias("altered_bases")
    )
    with_studies = lookup(
        per_file, tables.projects(), ["source_id"], spread_by=["sample_id"]
    )
    return first_per_key(with_studies, SAMPLE_KEY, ["source_rank", "file_name"]).select(
        *SAMPLE_KEY,
        "source_id",
        "total_bases",
        "altered_bases",
        (F.col("altered_bases") / F.col("total_bases")).alias("fraction"),
    )


def copy_number_landscape(
    spark: SparkSession, data: Data, min_log_ratio: float = 0.2
) -> DataFrame:
    """Compute gain and loss frequencies among measured samples along the genome, per study.

    Each row is a maximal closed interval over which the three counts are constant. Uses the same
    segments as `fraction_genome_altered`, treating `chr1` and `1` as one chromosome. A sample with
    overlapping segments counts once, but can have both a gain and a loss at the same position.
    """
    tables = Tables.open(spark, data)
    sample_file_key = ["source_id", "file_name", "sample_id"]
    rows = pin_as_table(segments.get_measured_segments(tables.files("seg")))
    sample_files = rows.select(*sample_file_key).distinct()
    sample_files = lookup(
        sample_files, tables.projects(), ["source_id"], spread_by=["sample_id"]
    )
    first_files = first_per_key(sample_files, SAMPLE_KEY, ["source_rank", "file_name"])
    weights = partial(key_weights, rows, sample_file_key)
    rows = lookup(
        rows, first_files, sample_file_key, spread_by=["line_no"], weights=weights
    )
    conditions = {
        "n_measured": F.lit(True),
        "n_gained": F.col("seg_mean") >= min_log_ratio,
        "n_lost": F.col("seg_mean") <= -min_log_ratio,
    }
    rows = rows.withColumn("chrom", segments.normalize_chromosome("chrom"))
    return intervals.compute_member_depths(
        rows, ["study_id", "chrom"], "sample_id", conditions
    ).selectExpr(
        "*",
        "n_gained / n_measured AS gain_frequency",
        "n_lost / n_measured AS loss_frequency",
    )


def track_patient_variants(spark: SparkSession, data: Data) -> DataFrame:
    """Track each variant called in any of a patient's merged samples across all of them.

    A sample's `status` is called, uncalled or unreported, and its `allele_fraction` comes from the
    first row with that status. Patients with a single sample are excluded.
    """
    tables = Tables.open(spark, data)
    patient_key = ["study_id", "patient_id"]
    samples = clinical.merged_samples(tables).select(*patient_key, "sample_id")
    samples, files = run_concurrently(
        spark,
        lambda: pin(samples.where(not_blank("sample_id") & not_blank("patient_id"))),
        tables.study_files(*MUTATION_KINDS).pinned,
    )
    sample_counts = (
        samples.groupBy(*patient_key)
        .agg(F.count("*").alias("n_samples"))
        .where("n_samples > 1")
    )
    patient_samples = lookup(
        samples, sample_counts, patient_key, spread_by=["sample_id"]
    )
    patient_samples = measure(patient_samples, fan_out=approx_max_fan_out(patient_key))

    rows = parse_mutation_rows(files, *MUTATION_KEY, "t_ref_count", "t_alt_count")
    fraction = allele_fraction(whole_number("t_ref_count"), whole_number("t_alt_count"))
    status = F.when(F.col("kind") == "mutations", "called").otherwise("uncalled")
    evidence_columns = (status.alias("status"), fraction.alias("allele_fraction"))
    rows = rows.select("study_id", *MUTATION_KEY, *ROW_ORDER, *evidence_columns)
    rows = lookup(
        rows, patient_samples.frame.drop("n_samples"), SAMPLE_KEY, spread_by=["line_no"]
    )
    key = [*patient_key, *MUTATION_KEY]
    evidence = pin_as_table(
        first_per_key(rows, key, ["status", *ROW_ORDER]).drop(*ROW_ORDER)
    )

    called = evidence.where("status = 'called'").groupBy(*patient_key, *VARIANT_KEY)
    called = called.agg(F.count("*").alias("n_called"))
    weights = partial(key_weights, evidence, patient_key)
    tracked = lookup(
        called, patient_samples, patient_key, spread_by=VARIANT_KEY, weights=weights
    )
    tracked = tracked.join(evidence.hint("merge"), key, "left").fillna(
        "unreported", ["status"]
    )
    return tracked.select(*key, "status", "allele_fraction", "n_called", "n_samples")


def mutation_copy_state(spark: SparkSession, data: Data) -> DataFrame:
    """Annotate each merged mutation with its covering segment count and the first one's mean."""
    tables = Tables.open(spark, data).with_headers("mutations", "seg", shape=False)
    mutations = parse_mutation_rows(tables.study_files("mutations"), *MUTATION_KEY)
    points = (
        mutations.where(not_blank("sample_id"))
        .select("study_id", *MUTATION_KEY)
        .distinct()
    )
    points = points.withColumns(
        {
            "chrom": segments.normalize_chromosome("chromosome"),
            "position": F.when(not_blank("chromosome"), whole_number("start_position")),
        }
    )
    segment_rows = (
        segments.segment_rows(
            tables.study_files("seg"), *segments.INTERVAL_KEY, "seg_mean"
        )
        .where(F.col("loc_start") <= F.col("loc_end"))
        .withColumn("chrom", segments.normalize_chromosome("chrom"))
    )
    sort_key = F.struct("source_rank", "file_name", "line_no", "seg_mean")
    annotated = intervals.find_covering_intervals(
        points, segment_rows, [*SAMPLE_KEY, "chrom"], sort_key
    )
    n_segments = F.col("n_covering").alias("n_segments")
    return annotated.select("study_id", *MUTATION_KEY, n_segments, "first.seg_mean")


def recurrent_variants(
    spark: SparkSession, data: Data, min_samples: int = 3
) -> DataFrame:
    """Return variants found in at least `min_samples` distinct samples across all projects."""
    tables = Tables.open(spark, data)
    files = tables.files("mutations").pinned()
    rows = parse_mutation_rows(files, *MUTATION_KEY, "gene")
    n_rows = files.count_lines()
    rows = rows.where(~F.lit("").isin(*map(F.col, MUTATION_KEY)))
    rows = pin_as_table(rows.select(*MUTATION_KEY, "gene", "source_id", "line_no"))
    # Partition by sample as well as variant to avoid skew: hot keys are partially aggregated first.
    sample_counts = repartition_by_row_count(rows, n_rows, *MUTATION_KEY).groupBy(
        *VARIANT_KEY
    )
    sample_counts = sample_counts.agg(F.count_distinct("sample_id").alias("n_samples"))
    is_first = (
        F.row_number().over(Window.partitionBy("source_id").orderBy("study_id")) == 1
    )
    recurrent, projects = run_concurrently(
        spark,
        lambda: measure(sample_counts.where(F.col("n_samples") >= min_samples)),
        lambda: measure(
            tables.projects().select("source_id", "study_id", is_first.alias("leads"))
        ),
    )
    weights = partial(key_weights, rows, VARIANT_KEY)
    rows = lookup(
        rows,
        recurrent,
        VARIANT_KEY,
        spread_by=["source_id", "line_no"],
        weights=weights,
    )
    per_source = (
        repartition_by_row_count(rows, n_rows, *VARIANT_KEY, "source_id")
        .groupBy(*VARIANT_KEY, "n_samples", "source_id")
        .agg(F.min(blank_as_null("gene")).alias("gene"))
    )
    with_studies = lookup(
        per_source, projects, ["source_id"], spread_by=VARIANT_KEY, how="left"
    )
    # Count each source only in its first study. Two distinct counts at once would triple the rows.
    per_study = (
        repartition_by_row_count(with_studies, n_rows, *VARIANT_KEY, "study_id")
        .groupBy(*VARIANT_KEY, "n_samples", "study_id")
        .agg(
            F.min("gene").alias("gene"),
            F.expr("count_if(leads IS NOT FALSE) AS n_sources"),
        )
    )
    return per_study.groupBy(*VARIANT_KEY).agg(
        F.min("gene").alias("gene"),
        F.max("n_samples").alias("n_samples"),
        F.sum("n_sources").alias("n_sources"),
        F.count("study_id").alias("n_studies"),
    )


def top_genes_by_tumor_type(
    spark: SparkSession, data: Data, top: int = 10
) -> DataFrame:
    """Return the `top` most frequently mutated genes per tumour type across all merged studies."""
    tables = Tables.open(spark, data)
    columns = ("sample_id", "gene", "variant_classification")
    (samples, paths), mutations = run_concurrently(
        spark,
        lambda: taxonomy.get_resolved_samples(tables),
        lambda: parse_mutation_rows(tables.study_files("mutations"), *columns),
    )
    sample_codes = samples.where(F.col("sample_id") != "").select(*SAMPLE_KEY, "code")
    with_codes = lookup(
        mutations.where(alters_gene()),
        sample_codes,
        SAMPLE_KEY,
        spread_by=["source_id", "line_no"],
    )
    # Count samples per set of codes before exploding the paths. Grouping by the whole set ensures
    # that a sample with different codes in two studies counts once at their common ancestors.
    counts = (
        with_codes.groupBy("sample_id", "gene")
        .agg(F.sort_array(F.collect_set("code")).alias("codes"))
        .groupBy("gene", "codes")
        .count()
    )
    with_paths = taxonomy.with_path(
        counts.withColumn("code", F.explode("codes")), paths, ["gene"]
    )
    totals = (
        with_paths.select("gene", "codes", "count", F.explode("path").alias("code"))
        .distinct()
        .groupBy("code", "gene")
        .agg(F.sum("count").alias("n_samples"))
    )
    rank = F.row_number().over(
        Window.partitionBy("code").orderBy(F.desc("n_samples"), "gene")
    )
    ranked = totals.select("code", rank.alias("gene_rank"), "gene", "n_samples")
    return ranked.where(F.col("gene_rank") <= top)


def approx_study_sizes(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Estimate the number of distinct samples, variants and mutations in each study.

    Per-project sketches are written to the table `<out>/project_sketches`. `estimate_study_sizes`
    can reuse them for any other set of projects without rescanning the mutations.
    """
    out = resolve_output_folder(spark, out)
    tables = Tables.open(spark, data)
    sketches = build_project_sketches(
        parse_mutation_rows(tables.files("mutations"), *MUTATION_KEY)
    )
    stored_sketches = store(sketches, f"{out}/project_sketches")
    return estimate_study_sizes(stored_sketches, tables.projects())


def approx_allele_fraction_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of allele fraction per study.

    Called and uncalled mutations are reported separately.
    """
    files = Tables.open(spark, data).study_files(*MUTATION_KINDS)
    fraction = allele_fraction(whole_number("t_ref_count"), whole_number("t_alt_count"))
    rows = parse_mutation_rows(files, "t_ref_count", "t_alt_count").withColumn(
        "fraction", fraction
    )
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    stats = rows.groupBy("study_id", "kind").agg(
        F.count("fraction").alias("n_rows"),
        F.percentile_approx("fraction", list(percentiles.values()), 2_000).alias(
            "quantiles"
        ),
    )
    quantiles = (
        F.get("quantiles", index).alias(name) for index, name in enumerate(percentiles)
    )
    return stats.where(F.col("n_rows") > 0).select(
        "study_id", "kind", "n_rows", *quantiles
    )
