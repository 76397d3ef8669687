"""Schema inference for raw JSON dumps, reporting every field and its observed types."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.operators.joins import bitmap_filtered_join
from starshelf.session import default_settings
from starshelf.sources.json_lines import parse_lines
from starshelf.sources.scratch import materialize_with_metrics

# Maps variant types to JSON type names. Fractional numbers are parsed as DECIMAL.
JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def discover_schema(lines: DataFrame) -> DataFrame:
    """Count lines per field path and JSON type, and infer a type for each field.

    Nested objects are flattened, but arrays are not. Lines that are not JSON objects are ignored.
    """
    with default_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        fields = _flatten_fields(_group_by_structure(lines))
    # Deduplicate because a key containing a dot can have the same path as a nested field.
    grouped_fields = fields.distinct().groupBy("field", "json_type")
    counts = grouped_fields.agg(F.sum("lines").alias("line_count"))

    types = F.array_remove(
        F.collect_set("json_type").over(Window.partitionBy("field")), "null"
    )
    inferred_type = (
        F.when(F.size(types) == 1, F.get(types, 0))
        .when(F.array_sort(types) == F.lit(["double", "integer"]), "double")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type)


def _group_by_structure(lines: DataFrame) -> DataFrame:
    """Group lines by JSON schema, returning a line count and one parsed sample `value` for each."""
    lines = lines.select("line_id", "raw_line")
    truncated = _truncate_numbers(F.col("raw_line"))
    # The sentinel key makes a line with trailing content fail to parse or yield a different schema.
    wrapped_json = F.concat(F.lit('{"line":'), truncated, F.lit(',"end":true}'))
    schema_hash = F.xxhash64(F.schema_of_variant(F.try_parse_json(wrapped_json)))
    # Aggregating line IDs instead of text keeps this a hash aggregation and avoids a full sort.
    schemas = lines.groupBy(schema_hash.alias("shape")).agg(
        F.count("*").alias("lines"), F.min("line_id").alias("line_id")
    )
    samples = bitmap_filtered_join(lines, schemas, "line_id").withColumn(
        "raw_line", truncated
    )
    objects = parse_lines(samples, columns=()).filter("is_object")
    return objects.select("shape", "lines", F.try_parse_json("raw_line").alias("value"))


def _truncate_numbers(line: Column) -> Column:
    """Truncate numbers outside strings to 18 digits so large integers don't parse as decimals."""
    string_or_number_pattern = r'("(?:[^"\\]++|\\.)*+")|([0-9]{18})[0-9]++'
    truncated = F.regexp_replace(line, string_or_number_pattern, "$1$2")
    return F.when(line.rlike("[0-9]{19}"), truncated).otherwise(line)


def _flatten_fields(samples: DataFrame) -> DataFrame:
    """Flatten each schema's sample into field paths and JSON types, one nesting level at a time."""
    entries = samples.sparkSession.tvf.variant_explode(F.col("parent").outer())
    variant_type = F.regexp_extract(F.schema_of_variant("value"), "[A-Z]+", 0)
    type_map = F.create_map(
        *(F.lit(name) for pair in JSON_TYPES.items() for name in pair)
    )
    is_object = F.col("json_type") == "object"

    level_dfs = []
    objects = samples.withColumn("field", F.lit(None).cast("string"))
    while True:
        exploded = objects.withColumnRenamed("value", "parent").lateralJoin(entries)
        level_df, metrics = materialize_with_metrics(
            exploded.select(
                "shape",
                "lines",
                F.concat_ws(".", "field", "key").alias("field"),
                type_map[variant_type].alias("json_type"),
                "value",
            ),
            objects=F.count_if(is_object),
        )
        level_dfs.append(level_df.drop("value"))
        if not metrics["objects"]:
            return reduce(DataFrame.union, level_dfs)
        objects = level_df.filter(is_object)
