"""Parsing raw CSV lines of delivered files into typed rows, with a quarantine for the rest.

Input is one row per raw line: ``source_file``, ``line_no`` (1-based) and ``line``.  The
folder after ``landing/`` in the path names the entity.  Line 1 of a file is its header and
empty lines are skipped.  A record splits on commas; a field enclosed in double quotes may
hold commas, and a doubled quote inside it is one quote.  Fields are not trimmed and an
empty field is NULL.  A record is well-formed when it has exactly the entity's number of
fields and every non-empty field converts to its declared type; everything else goes to
the quarantine.  The parse is a column expression over each line (regular expressions
and higher-order array functions), so it runs inside whole-stage code generation and a
file's lines are spread over any number of tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, TimestampNTZType

from lodgeflow.sources.schemas import ENTITY_FIELDS

ENTITIES = tuple(ENTITY_FIELDS)

# One CSV field with the comma before it; the first one gets one, too.  A field that opens with a quote ends with one,
# has its inner quotes doubled and may hold commas; elsewhere a quote is part of the text.
FIELD_PATTERN = r',(?:"(?:[^"]|"")*+"(?=,|\z)|(?!")[^,]*+)'

# Text shapes accepted for each type before the conversion itself is tried.
_INTEGER = r'\A-?[0-9]+\z'
_DATE = r'\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z'
_TIMESTAMP = r'\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z'


def entity_of(source_file: Column) -> Column:
    """Folder after ``landing/`` in a file path."""
    return F.regexp_extract(source_file, r'^landing/([^/]+)/', 1)


def split_fields(line: Column) -> Column:
    """Unquoted fields of a CSV record, or NULL when the record is not valid CSV (for
    example an unclosed quote).  Empty fields come back as NULL.

    The fields with their commas must make up the whole line again.
    """
    whole = F.concat(F.lit(","), line)
    raw = F.regexp_extract_all(whole, F.lit(FIELD_PATTERN), F.lit(0))

    def unquote(part):
        f = F.substring(part, F.lit(2), F.length(part) - 1)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        value = F.when(f.startswith('"'), inner).otherwise(f)
        return F.nullif(value, F.lit(""))

    return F.when(F.array_join(raw, "") == whole, F.transform(raw, unquote))


def convert(text: Column, dtype) -> Column:
    """``text`` as ``dtype``, or NULL when it is not a valid value of that type."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, (LongType, IntegerType)):
        return F.when(text.rlike(_INTEGER), text.try_cast(dtype))
    if isinstance(dtype, DecimalType):
        shape = rf'\A-?[0-9]+(\.[0-9]{{1,{dtype.scale}}})?\z' if dtype.scale else _INTEGER
        return F.when(text.rlike(shape), text.try_cast(dtype))
    if isinstance(dtype, DateType):
        return F.when(text.rlike(_DATE), text.try_cast(dtype))
    if isinstance(dtype, TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP), text.try_cast(dtype))
    if isinstance(dtype, BooleanType):
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    raise TypeError(f"no text conversion for {dtype}")


def records(lines: DataFrame) -> DataFrame:
    """Data lines of the files: header lines and empty lines left out, entity attached."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != "")).withColumn(
        "entity", entity_of(F.col("source_file")))


def _typed(lines: DataFrame, entity: str) -> DataFrame:
    """An entity's records with typed columns and a ``well_formed`` flag."""
    fields = ENTITY_FIELDS[entity]
    rows = records(lines.where(F.col("source_file").startswith(f"landing/{entity}/")))
    rows = rows.withColumn("_f", split_fields(F.col("line")))
    typed, ok = [], []
    for i, (name, dtype) in enumerate(fields):
        text = F.get(F.col("_f"), i)
        value = convert(text, dtype)
        typed.append(value.alias(name))
        ok.append(text.isNull() | value.isNotNull())
    well_formed = F.col("_f").isNotNull() & (F.size("_f") == len(fields))
    well_formed = reduce(lambda a, b: a & b, ok, well_formed)
    return rows.select("source_file", "line_no", "entity", "line", *typed,
                       F.coalesce(well_formed, F.lit(False)).alias("well_formed"))


def parse_entity(lines: DataFrame, entity: str) -> DataFrame:
    """Well-formed records of one entity as typed rows with their file and line."""
    names = [n for n, _ in ENTITY_FIELDS[entity]]
    return _typed(lines, entity).where("well_formed").select("source_file", "line_no", *names)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every data line that is not a well-formed record of its entity, unchanged.

    Lines whose folder names no known entity are quarantined too.
    """
    parts = [_typed(lines, e).where(~F.col("well_formed")).select("source_file", "line_no", "entity", "line")
             for e in ENTITIES]
    unknown = records(lines).where(~F.col("entity").isin(list(ENTITIES))).select(
        "source_file", "line_no", "entity", "line")
    return reduce(DataFrame.unionByName, parts + [unknown])


def repairs(lines: DataFrame) -> DataFrame:
    """Why each quarantined line was rejected, and the fields of those that can be saved.

    ``reason`` is ``quoting`` (a field opens with a quote that isn't closed at its end), ``field_count`` (not the
    entity's number of fields, or no known entity) or ``bad_value``, for which ``bad_columns`` names the columns that
    don't convert.  A ``bad_value`` line with a sound key is ``repaired``: its ``fields`` have NULL in place of bad values.
    """
    rejected = quarantine(lines).withColumn("_f", split_fields(F.col("line")))
    right_count, bad = F.lit(False), F.array().cast("array<string>")
    for entity, fields in ENTITY_FIELDS.items():
        texts = [F.get(F.col("_f"), i) for i in range(len(fields))]
        faults = F.array_compact(F.array(*[F.when(text.isNotNull() & convert(text, dtype).isNull(), name)
                                           for text, (name, dtype) in zip(texts, fields)]))
        right_count = F.when(F.col("entity") == entity, F.size("_f") == len(fields)).otherwise(right_count)
        bad = F.when(F.col("entity") == entity, faults).otherwise(bad)
    names = F.create_map(*[x for e, fields in ENTITY_FIELDS.items() for x in (F.lit(e), F.array(*[F.lit(n) for n, _ in fields]))])
    reason = F.when(F.col("_f").isNull(), "quoting").when(~right_count, "field_count").otherwise("bad_value")
    judged = rejected.withColumn("reason", reason).withColumn(
        "bad_columns", F.when(F.col("reason") == "bad_value", bad).otherwise(F.array().cast("array<string>"))).withColumn(
        "_names", names[F.col("entity")])
    repaired = (F.col("reason") == "bad_value") & ~F.array_contains("bad_columns", F.get("_names", F.lit(0)))
    saved = F.zip_with("_f", "_names", lambda text, name: F.when(~F.array_contains("bad_columns", name), text))
    return judged.withColumn("repaired", F.coalesce(repaired, F.lit(False))).select(
        "source_file", "line_no", "entity", "reason", "bad_columns", "repaired", F.when(F.col("repaired"), saved).alias("fields"))


def repaired_records(repaired: DataFrame, entity: str) -> DataFrame:
    """The repaired lines of one entity as typed rows with their file and line."""
    return repaired.where((F.col("entity") == entity) & F.col("repaired")).select("source_file", "line_no", *[
        convert(F.get(F.col("fields"), i), dtype).alias(name) for i, (name, dtype) in enumerate(ENTITY_FIELDS[entity])])


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: entity, records loaded and records rejected (headers and empty lines in
    neither).  Files without a record count 0."""
    parts = [_typed(lines, e).groupBy("source_file", "entity").agg(
        F.count_if("well_formed").alias("records_loaded"),
        F.count_if(~F.col("well_formed")).alias("records_rejected")) for e in ENTITIES]
    files = lines.select("source_file", entity_of(F.col("source_file")).alias("entity")).where(
        F.col("entity").isin(*ENTITIES)).distinct().select(
        "*", F.lit(0).cast("bigint").alias("records_loaded"), F.lit(0).cast("bigint").alias("records_rejected"))
    return reduce(DataFrame.unionByName, parts, files).groupBy("source_file", "entity").agg(
        F.sum("records_loaded").alias("records_loaded"), F.sum("records_rejected").alias("records_rejected"))
