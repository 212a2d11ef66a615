"""Flatten all CRM lead fields into a wide table with schema evolution."""

import re
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.functions.json_tokens import (
    is_integer,
    is_object,
    token_members,
    token_text,
    token_type,
)
from patientflow.leads.responses import (
    LINEAGE_COLUMNS,
    entry_tokens,
    read_responses,
    is_successful,
)
from patientflow.operators.joins import filter_not_null
from patientflow.operators.rows import union_by_name, with_costly_column
from patientflow.operators.skipping import exclude_existing_ids
from patientflow.sinks.tables import StoredTable
from patientflow.sources.schemas import LEAD_RESPONSES
from patientflow.sources.tables import Source, require_columns
from patientflow.workspace import materialize_with_metrics, resolve_target_folder

# Leads that still contain nested objects after a flattening pass go through another pass.
LEVELS_PER_PASS = 3
WIDEST_TABLE = 10_000
# Placeholder type for a field with no non-null values yet.
NULL_TYPE = "null"


class TooManyFieldsError(ValueError):
    """Raised when the number of distinct lead fields exceeds the column limit, e.g. when a service uses ids as keys."""


class FieldColumn(NamedTuple):
    name: str
    type: str


# Maps each field's JSON pointer to its column.
FieldSchema = Mapping[str, FieldColumn]


class LeadFieldsTable:
    """A table with one column per field. Values are stored as strings and cast on read, so type widening is safe."""

    def __init__(self, spark: SparkSession, path: str):
        self.texts = StoredTable(spark, path)

    def layout(self) -> FieldSchema:
        return {
            path: FieldColumn(*column)
            for path, column in self.texts.version().notes.get("layout", {}).items()
        }

    def read(self) -> DataFrame:
        """Return one row per lead object. An object that is sometimes null or empty yields only its member columns."""
        schema = self.layout()
        object_paths = {
            path[:end]
            for path in schema
            for end, char in enumerate(path)
            if char == "/"
        }
        columns = [
            column
            for path, column in schema.items()
            if column.type != NULL_TYPE or path not in object_paths
        ]
        cast_exprs = [
            f"CAST(`{name}` AS {'string' if dtype == NULL_TYPE else dtype}) AS `{name}`"
            for name, dtype in columns
        ]
        return filter_not_null(self.texts.read(), "entry_no").selectExpr(
            *LINEAGE_COLUMNS, *cast_exprs
        )

    def load(self, responses: DataFrame) -> None:
        """Append responses that are not yet loaded and commit the evolved schema in the same write."""
        if self.texts.exists():
            responses = exclude_existing_ids(responses, self.texts.read(), "request_id")
            if responses.isEmpty():
                return
        leads = _flatten_leads(responses)
        schema = _evolve_schema(self.layout(), leads)
        text_df = leads.withColumn(
            "fields", F.transform_values("fields", lambda _, token: token_text(token))
        )
        columns = (
            F.col("fields")[path].alias(column.name) for path, column in schema.items()
        )
        self.texts.append(text_df.select(*LINEAGE_COLUMNS, *columns), layout=schema)


def lead_schema_evolution(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Load every lead object into a table with one column per field, at any nesting depth.

    Nested fields get names such as ``campaign_code``, and arrays remain JSON text. A new field adds
    a column. A type change widens the column from bigint to double, or otherwise to string.
    Neither requires rewriting existing files. Responses that are already loaded are skipped.
    """
    require_columns(spark, source, LEAD_RESPONSES)
    table = LeadFieldsTable(
        spark, f"{resolve_target_folder(spark, target)}/lead_fields"
    )
    table.load(read_responses(spark, source).filter(is_successful()))
    return table.read()


def _flatten_leads(responses: DataFrame) -> DataFrame:
    """Flatten each lead object into ``fields``, a map from JSON pointer to value token.

    A response with no leads produces a marker row with a null ``entry_no``, so it is still recorded as loaded.
    """
    is_lead = is_object(F.col("entry"))
    nested = responses.select(
        "*", F.posexplode_outer(entry_tokens()).alias("index", "entry")
    )
    nested = nested.withColumn("entry_no", F.when(is_lead, F.col("index") + 1))
    nested = nested.select(
        *LINEAGE_COLUMNS,
        F.when(is_lead, _extract_members(F.lit(""), F.col("entry"))).alias("fields"),
    )

    def expand_field(field: Column) -> Column:
        null_field = F.array(field.withField("token", F.lit(None).cast("string")))
        members = F.when(field.token == "{}", null_field).otherwise(
            _extract_members(field.path, field.token)
        )
        return F.when(is_object(field.token), members).otherwise(F.array(field))

    has_objects = F.exists("fields", lambda field: is_object(field.token)).eqNullSafe(
        True
    )
    expanded_fields = F.when(
        has_objects, F.flatten(F.transform("fields", expand_field))
    ).otherwise(F.col("fields"))
    flattened_dfs, remaining = [], True
    while remaining:
        for _ in range(LEVELS_PER_PASS):
            nested = with_costly_column(nested, "fields", expanded_fields)
        leads, (remaining,) = materialize_with_metrics(nested, F.count_if(has_objects))
        flattened_dfs.append(leads.filter(~has_objects))
        nested = leads.filter(has_objects)
    return union_by_name(flattened_dfs).withColumn(
        "fields", F.map_from_entries("fields")
    )


def _extract_members(path: Column, token: Column) -> Column:
    """Return the ``path`` and ``token`` of each member of the object at ``path``."""

    def build_field(member: Column) -> Column:
        escaped_key = F.replace(
            F.replace(member.key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
        )
        return F.struct(
            F.concat(path, F.lit("/"), escaped_key).alias("path"),
            member.token.alias("token"),
        )

    return F.transform(token_members(token), build_field)


def _evolve_schema(stored_schema: FieldSchema, leads: DataFrame) -> FieldSchema:
    """Return the stored schema with columns added and types widened to fit ``leads``."""
    inferred_types = dict(_infer_field_types(leads).take(WIDEST_TABLE + 1))
    if len(inferred_types.keys() | stored_schema.keys()) > WIDEST_TABLE:
        raise TooManyFieldsError(
            f"The leads have over {WIDEST_TABLE} fields, such as {[*inferred_types][-1]}; none was loaded."
        )
    schema = dict(stored_schema)
    used_names = {*LINEAGE_COLUMNS, *(column.name for column in stored_schema.values())}
    for path, types in inferred_types.items():
        name, stored_type = schema.get(path) or (
            _unique_column_name(path, used_names),
            NULL_TYPE,
        )
        schema[path] = FieldColumn(name, _widest_type({stored_type, *types}))
        used_names.add(name)
    return schema


def _infer_field_types(leads: DataFrame) -> DataFrame:
    """Infer the set of column types for each field's values, ordered by descending field frequency."""
    token = F.col("token")
    is_bigint = is_integer(token) & token.try_cast("bigint").isNotNull()
    json_to_spark_type = F.create_map(
        *map(F.lit, ("null", NULL_TYPE, "boolean", "boolean", "number", "double"))
    )
    inferred_type = F.coalesce(
        F.when(is_bigint, "bigint"),
        json_to_spark_type[token_type(token)],
        F.lit("string"),
    )
    return (
        leads.select(F.explode("fields").alias("path", "token"))
        .groupBy("path", inferred_type.alias("type"))
        .count()
        .groupBy("path")
        .agg(F.collect_set("type").alias("types"), F.sum("count").alias("uses"))
        .orderBy(F.desc("uses"), "path")
        .drop("uses")
    )


def _widest_type(types: set[str]) -> str:
    types = types - {NULL_TYPE}
    if len(types) <= 1:
        return next(iter(types), NULL_TYPE)
    return "double" if types == {"bigint", "double"} else "string"


def _unique_column_name(path: str, used_names: Collection[str]) -> str:
    """Return a sanitized column name. Fields that differ only in case or punctuation get a numeric suffix."""
    base_name = re.sub(r"(~[01]|\W)+", "_", path.lower()).strip("_") or "field"
    name, suffix = base_name, 1
    while name in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name
