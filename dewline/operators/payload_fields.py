"""Schema discovery for schemaless JSON payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.operators.documents import json_field, with_parsed_json

_OBJECT = "map<string,variant>"
_JSON_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def profile(messages: DataFrame) -> DataFrame:
    """Return the message count, site count and first arrival time per field path and JSON type.

    Nested objects are traversed to any depth; arrays are not traversed. Payloads with the same
    schema have the same fields, so only one sample per site and schema is inspected.
    """
    schema_samples = (
        with_parsed_json(messages, "payload")
        .groupBy("site_id", F.schema_of_variant(json_field("", "variant")))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_received"),
            F.first("payload").alias("example"),
        )
    )
    open_brace_count = F.regexp_count("example", F.lit(r"\{"))
    fields = _extract_nested_fields(json_field("", _OBJECT), max_depth=open_brace_count)
    return (
        with_parsed_json(schema_samples, "example")
        .select("site_id", "messages", "first_received", F.inline(fields))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.count_distinct("site_id").alias("sites"),
            F.min("first_received").alias("first_received"),
        )
    )


def _extract_members(json_object: Column, prefix: Column) -> Column:
    """Return an array with each member's path, JSON type and, for objects, nested members."""

    def describe_member(entry: Column) -> Column:
        type_lookup = F.create_map(
            *(
                F.lit(item)
                for pair in _JSON_TYPE_BY_FIRST_CHARACTER.items()
                for item in pair
            )
        )
        json_type = F.try_element_at(
            type_lookup, F.substring(F.to_json(entry["value"]), 1, 1)
        )
        return F.struct(
            F.concat(prefix, entry["key"]).alias("field_path"),
            F.coalesce(json_type, F.lit("number")).alias("json_type"),
            F.try_variant_get(entry["value"], "$", _OBJECT).alias("inner"),
        )

    return F.transform(F.map_entries(json_object), describe_member)


def _extract_nested_fields(json_object: Column, max_depth: Column) -> Column:
    """Collect an object's distinct field paths and types by breadth-first traversal."""

    def expand_level(acc: Column, _: Column) -> Column:
        nested_objects = F.filter(
            acc["level"], lambda member: member["inner"].isNotNull()
        )
        children = F.transform(
            nested_objects,
            lambda member: _extract_members(
                member["inner"], F.concat(member["field_path"], F.lit("."))
            ),
        )
        return F.struct(
            F.concat(acc["seen"], acc["level"]).alias("seen"),
            F.flatten(children).alias("level"),
        )

    members_schema = (
        f"array<struct<field_path:string,json_type:string,inner:{_OBJECT}>>"
    )
    initial_state = F.struct(
        F.array().cast(members_schema).alias("seen"),
        _extract_members(json_object, F.lit("")).cast(members_schema).alias("level"),
    )
    final_state = F.aggregate(
        F.array_repeat(F.lit(0), max_depth), initial_state, expand_level
    )
    return F.array_distinct(
        F.transform(final_state["seen"], lambda member: member.dropFields("inner"))
    )
