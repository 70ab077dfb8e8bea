"""How the fields of event payloads changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.vocab import CONTRACT_COLUMNS, ENVELOPE_COLUMNS

# JSON types by the start of the name that a variant's schema has.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def payload_fields(raw: DataFrame) -> DataFrame:
    """``batch_id``, ``field`` and ``json_type`` of every top-level key of every payload that is a JSON object."""
    spark = raw.sparkSession
    parsed = raw.select("batch_id", F.try_parse_json("payload").alias("parsed"))
    keys = parsed.where("parsed is not null").lateralJoin(spark.tvf.variant_explode(F.col("parsed").outer())).where("key is not null")
    name = F.schema_of_variant("value")
    kind = F.lit("number")
    for start, json_type in _JSON_TYPES.items():
        kind = F.when(name.startswith(start), json_type).otherwise(kind)
    return keys.select("batch_id", F.col("key").alias("field"), kind.alias("json_type"))


def payload_field_history(raw: DataFrame) -> DataFrame:
    """In how many rows and batches, and from which batch to which, each payload field came in each JSON type."""
    expected = [c for c in CONTRACT_COLUMNS if c not in ENVELOPE_COLUMNS]
    by_batch = payload_fields(raw).groupBy("field", "json_type", "batch_id").agg(F.count("*").alias("n"))
    return by_batch.groupBy("field", "json_type").agg(
        F.sum("n").alias("rows"), F.count("*").alias("batches"), F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")
    ).withColumn("in_contract", F.col("field").isin(expected))


# The same in DuckDB's dialect, over a view named ``raw_events``, for the fields' names and types.
FIELD_TYPES_SQL = """
WITH f AS (SELECT batch_id, unnest(json_keys(payload)) AS field, payload FROM raw_events WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
t AS (SELECT batch_id, field, json_type(payload, '$."' || field || '"') AS kind FROM f)
SELECT field, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
                        WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS rows, count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM t GROUP BY 1, 2
"""
