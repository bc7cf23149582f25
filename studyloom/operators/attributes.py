"""Parse clinical column definitions from source files and resolve them for each merged study."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions import cells
from studyloom.functions.kinds import ENTITIES
from studyloom.functions.text import blank_as_null
from studyloom.operators.clinical import explode_entities, is_entity_attribute
from studyloom.runtime.joins import lookup
from studyloom.runtime.lineage import pin
from studyloom.runtime.ordering import first_per_key
from studyloom.sources.table_files import FILE_KEY, FILE_ORDER
from studyloom.sources.tables import Tables

# Metadata fields in the comment lines above a clinical header, in line order.
FIELDS = ("display_name", "description", "datatype", "priority")
DEFAULT_DATATYPE = "STRING"
DEFAULT_PRIORITY = "1"

ATTRIBUTE_KEY = ("study_id", "entity", "attribute")


def _parse_preambles(lines: DataFrame) -> DataFrame:
    """Return each file's `header` and `pieces`, the tab-split definition lines above it."""
    is_definition = cells.is_comment("line") & (F.col("kind") != "sheet")
    # Spark applies this limit within each task before the shuffle, so file size does not matter.
    row_number = F.row_number().over(
        Window.partitionBy(*FILE_KEY, "defines").orderBy("line_no")
    )
    leading_lines = (
        lines.where(is_definition | cells.is_content("line"))
        .withColumn("defines", is_definition)
        .withColumn("from_top", row_number)
        .where(F.col("from_top") <= len(FIELDS))
    )
    numbered_line = F.struct("line_no", "line")
    files = leading_lines.groupBy(*FILE_KEY).agg(
        F.min(F.when(~F.col("defines"), numbered_line)).alias("head"),
        F.sort_array(F.collect_list(F.when(F.col("defines"), numbered_line))).alias(
            "comments"
        ),
    )
    preamble_lines = F.filter(
        "comments", lambda comment: comment["line_no"] < F.col("head.line_no")
    )
    return files.where(F.col("head").isNotNull()).select(
        *FILE_KEY,
        (F.col("kind") == "sheet").alias("is_sheet"),
        cells.split_cells("head.line").alias("header"),
        F.transform(
            preamble_lines, lambda comment: F.split(comment["line"], cells.TAB)
        ).alias("pieces"),
    )


def _explode_column_definitions(preambles: DataFrame) -> DataFrame:
    column_index = F.col("slot")
    attribute = F.get("header", F.col("slot"))

    def extract_field(index: int) -> Column:
        return blank_as_null(
            F.regexp_replace(F.get(F.get("pieces", index), column_index), r"\A#", "")
        )

    columns = preambles.withColumn("slot", F.explode(cells.first_slots("header")))
    columns = columns.withColumns(
        {field: extract_field(index) for index, field in enumerate(FIELDS)}
    )
    defaults = (attribute, attribute, F.lit(DEFAULT_DATATYPE), F.lit(DEFAULT_PRIORITY))
    filled_fields = (
        F.coalesce(f, default).alias(f)
        for f, default in zip(FIELDS, defaults, strict=True)
    )
    return columns.select(
        *preambles.drop("header", "pieces").columns,
        attribute.alias("attribute"),
        (column_index + 1).alias("position"),
        F.struct(*filled_fields).alias("definition"),
        F.concat(*FIELDS).isNull().alias("defaulted"),
    )


def parse_file_definitions(lines: DataFrame) -> DataFrame:
    """Return one row per clinical file and column, with `attribute`, `position` and `definition`.

    Fields left blank in the file fall back to defaults and set the `defaulted` flag.
    """
    return _explode_column_definitions(_parse_preambles(lines))


def get_study_definitions(
    tables: Tables, entities: Sequence[str] = ENTITIES, *, sheets: bool = False
) -> DataFrame:
    """Return each file's column definitions per study that lists it and `entity` it applies to."""
    preambles = _parse_preambles(
        tables.lines(*entities, *(["sheet"] if sheets else []))
    )
    study_preambles = preambles.join(tables.listings(), ["source_id", "is_sheet"])
    return _explode_column_definitions(
        study_preambles.withColumn("entity", explode_entities(entities))
    ).drop("defaulted")


def get_first_definitions(definitions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per study, entity and attribute, from the first file that has the column."""
    return first_per_key(
        definitions, ATTRIBUTE_KEY, [*FILE_ORDER, "position"], **aggregates
    )


def with_dictionary_definition(
    definitions: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Add `agreed`, the dictionary's definition of the attribute; null if it has none."""
    dictionary_definition = F.struct(
        *(F.col(field).cast("string").alias(field) for field in FIELDS)
    )
    entries = dictionary.select("attribute", dictionary_definition.alias("agreed"))
    return lookup(
        definitions, entries, ["attribute"], spread_by=["source_id"], how="left"
    )


def get_candidate_definitions(
    tables: Tables, entities: Sequence[str] = ENTITIES, *, sheets: bool = True
) -> DataFrame:
    """Apply dictionary overrides to `get_study_definitions`, flagging them in `from_dictionary`.

    A sheet column that does not apply to the entity gets a null `attribute`. It is not dropped,
    because a study has a merged table even if its sheets contribute no columns.
    """
    definitions = get_study_definitions(tables, entities, sheets=sheets)
    attribute = F.col("attribute")
    from_dictionary = F.col("agreed").isNotNull()
    overrides = {
        "attribute": F.when(is_entity_attribute(attribute, from_dictionary), attribute),
        "definition": F.coalesce("agreed", "definition"),
        "from_dictionary": from_dictionary,
    }
    definitions = with_dictionary_definition(
        definitions, tables["attribute_dictionary"]
    )
    return definitions.withColumns(overrides).drop("agreed", "kind")


def resolve_definitions(
    tables: Tables, entities: Sequence[str] = ENTITIES, *, sheets: bool = True
) -> DataFrame:
    """Return `columns`, the merged table's ordered column definitions, per study and entity.

    Each entry has `attribute`, the four `FIELDS` and `from_dictionary`. The dictionary overrides
    file definitions but adds no columns. There is one entry per column of the merged file's header.
    """
    first_definitions = get_first_definitions(
        get_candidate_definitions(tables, entities, sheets=sheets)
    )
    entry = F.struct(
        *FILE_ORDER, "position", "attribute", "definition.*", "from_dictionary"
    )
    entries = F.collect_list(F.when(F.col("attribute").isNotNull(), entry))
    return first_definitions.groupBy("study_id", "entity").agg(
        F.sort_array(entries).alias("columns")
    )


def find_definition_conflicts(tables: Tables) -> DataFrame:
    """Return each `field` where a project's file differs from its study's resolved definition."""
    definitions = pin(
        with_dictionary_definition(
            get_study_definitions(tables), tables["attribute_dictionary"]
        )
    )
    not_in_dictionary = definitions.where(F.col("agreed").isNull()).drop(
        "agreed", "kind", "source_id"
    )
    first_definitions = get_first_definitions(
        not_in_dictionary, varies=F.min("definition") != F.max("definition")
    )
    conflicts = first_definitions.where("varies").select(
        *ATTRIBUTE_KEY, F.col("definition").alias("first")
    )
    joined = lookup(
        definitions, conflicts, ATTRIBUTE_KEY, spread_by=["source_id"], how="left"
    )
    expected = F.coalesce("agreed", "first")
    actual = F.col("definition")
    fields = (
        F.struct(
            F.lit(f).alias("field"),
            expected[f].alias("expected"),
            actual[f].alias("actual"),
        )
        for f in FIELDS
    )
    return (
        joined.where(expected != actual)
        .select(
            *ATTRIBUTE_KEY,
            "source_id",
            "file_name",
            F.inline(F.array(*fields)),
            F.col("agreed").isNotNull().alias("in_dictionary"),
        )
        .where(F.col("expected") != F.col("actual"))
    )
