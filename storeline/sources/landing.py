"""Landing folders: the files in them, and their rows exactly as written.

Files land under ``<landing_root>/<relative path>``; the relative path is the
row's ``source_file``. CSV files carry a header; JSON files hold one array of
flat objects. Each file is read whole (``wholetext``), which gives every row
its exact 1-based position in the file (``source_row``) and lets values be
bound to columns by the names that the file itself gives them, whatever their
order. Values are taken as written: a JSON number keeps all its digits.

A file that can't be parsed yields no rows, only the reason, so that it can be
set aside while other files are taken in. Fields that the schema doesn't know
are kept beside the row, by name.

The file source remembers every path it has ingested in its checkpoint and
never reads a path twice, even when it is overwritten with a newer
modification time; ``maxFileAge`` is set far beyond any landing history so
that memory is never purged.

Landed files are small batch files (hundreds to a few thousand rows); a
whole file is one value in memory.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from storeline.plans.entities import Entity

# A CSV record ends at a line break outside quotes; a quote inside quotes is doubled.
CSV_RECORD = r'(?:[^"\r\n]++|"(?:[^"]++|"")*+"|"|\r(?!\n))++'
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
# Everything up to the next number outside strings, and that number.
JSON_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Texts without any of these lose nothing when parsed as they are: fractions, exponents, -0 and nested values.
# It begins with the colon alone, as a search for one character is much faster; numbers in a list lie in a nested value.
JSON_CHANGED_BY_PARSING = r':\s*+(?:-0|-?[0-9]++[.eE]|[{\[])'
# Keep every ingested path in the source's memory (about 27,000 years).
NEVER_FORGET = "10000000d"


def _with_lineage(files: DataFrame, landing_root: str) -> DataFrame:
    return files.select("value", _relative_path(landing_root).alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("source_modified_at"))


def stream_files(spark: SparkSession, landing_root: str, entity: Entity,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of newly landed files: ``value`` (the whole text), ``source_file``, ``source_modified_at``."""
    reader = spark.readStream.format("text").option("wholetext", True) \
        .option("recursiveFileLookup", True).option("maxFileAge", NEVER_FORGET) \
        .option("pathGlobFilter", f"*.{entity.file_format}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_lineage(reader.load(f"{landing_root.rstrip('/')}/landing/{entity.name}"), landing_root)


def read_files(spark: SparkSession, landing_root: str, entity: Entity, source_files: list[str]) -> DataFrame:
    """The given files as they now stand, with the columns of ``stream_files``. Missing ones are left out."""
    files = spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True) \
        .option("pathGlobFilter", f"*.{entity.file_format}").load(f"{landing_root.rstrip('/')}/landing/{entity.name}")
    return _with_lineage(files.where(_relative_path(landing_root).isin(source_files)), landing_root)


def list_files(spark: SparkSession, landing_root: str, entity: Entity) -> DataFrame:
    """The files that lie in the landing folder now: ``source_file, file_time``. No content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True) \
        .option("pathGlobFilter", f"*.{entity.file_format}").load(f"{landing_root.rstrip('/')}/landing/{entity.name}")
    return files.select(_relative_path(landing_root).alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("file_time"))


def _relative_path(landing_root: str) -> Column:
    """The file path relative to the landing root (URI scheme and root removed)."""
    root = landing_root.rstrip("/").removeprefix("file:")
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "")
    return F.when(F.startswith(path, F.lit(root + "/")),
                  F.substring(path, len(root) + 2, 1 << 30)).otherwise(path)


def _csv_fields(record: Column) -> Column:
    """The fields of one record as written; an empty field without quotes is NULL."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), F.lit(1))
    return F.transform(fields, lambda x: F.when(
        F.startswith(x, F.lit('"')) & (F.length(x) > 1), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')))
        .when(x != "", x))


def _csv_rows(files: DataFrame, entity: Entity) -> DataFrame:
    """Each file's rows as arrays of named values, or what is wrong with the file."""
    files = files.withColumn("_lines", F.regexp_extract_all("value", F.lit(CSV_RECORD), F.lit(0)))
    names = F.transform(_csv_fields(F.get("_lines", F.lit(0))), lambda x: F.trim(x))
    keyless = ~F.coalesce(F.array_contains("_names", entity.key), F.lit(False))
    return files.withColumn("_names", names).select(
        F.when((F.size("_lines") > 0) & keyless, F.lit(f"no column {entity.key} in the header")).alias("reason"),
        F.transform(F.slice("_lines", 2, 1 << 30), lambda line: F.transform(
            F.arrays_zip(F.col("_names").alias("name"), _csv_fields(line).alias("value")),
            lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value")))).alias("_rows"),
        "source_file", "source_modified_at")


def _unusual_json(schema: StructType) -> str:
    """Matches a colon unless it stands between a known name and a value as the schema has it: an integer or a text."""
    def usual(fields: list[StructField], value: str) -> str:
        names = "|".join(rf'(?<=[^\\]"{re.escape(field.name)}":)' for field in fields)
        return rf"(?!(?:{names})\s*+(?:null|{value}))" if fields else ""
    integers = [field for field in schema.fields if isinstance(field.dataType, LongType)]
    return ":" + usual(integers, "-?[0-9]{1,18}+(?![0-9.eE])") + usual([f for f in schema.fields if f not in integers], '"')


def _json_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """Each file's rows as known fields and ``extra`` ones, or what is wrong with the file.

    Most files have known fields only, written as the schema has them, and are
    parsed straight into its columns. The others go through maps from name to value.
    """
    integer = lambda field: isinstance(field.dataType, LongType)
    row = StructType([StructField(f.name, LongType() if integer(f) else StringType()) for f in schema.fields]) \
        .add("_extra", ArrayType(StructType().add("name", "string").add("value", "string")))
    # Quoting numbers keeps their digits, but going through a whole text for them takes longer than parsing it.
    quoted = F.when(F.rlike("value", F.lit(JSON_CHANGED_BY_PARSING)), F.regexp_replace("value", JSON_NUMBER, '$1"$2"')).otherwise(F.col("value"))

    def from_map(fields: Column) -> Column:
        value_of = lambda field: F.try_element_at(fields, F.lit(field.name))
        unknown = F.map_filter(fields, lambda name, value: ~name.isin(schema.fieldNames()) & value.isNotNull())
        return F.when(fields.isNotNull(), F.struct(
            *[(value_of(f).try_cast("bigint") if integer(f) else value_of(f)).alias(f.name) for f in schema.fields],
            F.transform(F.map_entries(unknown), lambda x: F.struct(x["key"].alias("name"), x["value"].alias("value"))).alias("_extra")))

    files = files.withColumn("_rows", F.when(F.rlike("value", F.lit(_unusual_json(schema))),
                                             F.transform(F.from_json(quoted, "array<map<string,string>>"), from_map))
                             .otherwise(F.from_json("value", ArrayType(row))))
    whole = F.json_array_length("value").isNotNull() & F.col("_rows").isNotNull()
    return files.select(
        F.when(F.trim("value") == "", None).when(~whole, "not a JSON array")
        .when(F.exists("_rows", lambda row: row.isNull()), "not an array of objects").alias("reason"),
        "_rows", "source_file", "source_modified_at")


def landed_rows(files: DataFrame, entity: Entity, schema: StructType | None = None) -> DataFrame:
    """The rows of whole files (``value``, ``source_file``, ``source_modified_at``).

    Columns: those of the schema (bound by name; ids cast to their declared
    type), ``extra`` (other fields with a value, as ``name, value``),
    source_file, source_modified_at, source_row, and ``reason``. A file that
    can't be parsed has one row, with a ``reason`` and nothing else.
    """
    schema = schema or entity.source_schema()
    if entity.file_format == "csv":
        parsed = _csv_rows(files, entity)
        value_of = lambda name: F.get(F.filter("_fields", lambda x: x["name"] == name), F.lit(0))["value"]
        extra = F.filter("_fields", lambda x: ~x["name"].isin(schema.fieldNames()) & x["value"].isNotNull())
    else:
        parsed = _json_rows(files, schema)
        value_of = lambda name: F.col("_fields")[name]
        extra = F.when(F.col("_fields").isNotNull(), F.coalesce(F.col("_fields")["_extra"], F.array()))
    rows = parsed.select(
        "reason", "source_file", "source_modified_at",
        F.posexplode(F.when(F.col("reason").isNotNull(), F.array(F.lit(None)))
                     .otherwise(F.col("_rows"))).alias("_pos", "_fields"))
    return rows.select(
        *[value_of(field.name).try_cast(field.dataType).alias(field.name) for field in schema.fields],
        extra.alias("extra"), "source_file", "source_modified_at",
        F.when(F.col("reason").isNull(), F.col("_pos") + 1).cast("int").alias("source_row"), "reason")
