"""Stored catalogue lookup responses: decoding and merging into current catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import CATALOG_SCHEMAS, ENDPOINTS, record_schema


def envelope_schema(endpoint: str) -> T.StructType:
    """``{"<field>": [record, ...]}`` for one endpoint, records typed like its catalogue."""
    table, field, _ = ENDPOINTS[endpoint]
    return T.StructType([T.StructField(field, T.ArrayType(record_schema(CATALOG_SCHEMAS[table])))])


def decoded_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """Successful responses of ``endpoint`` exploded to one row per non-null element.

    Columns: response_id, position, fetched_at, then the record's fields. Only
    status 200 counts; a status-200 body that is not the endpoint's envelope
    fails the job rather than read as "no records".
    """
    _, field, _ = ENDPOINTS[endpoint]
    schema = envelope_schema(endpoint)
    ok = responses.where((F.col("status") == 200) & (F.col("endpoint") == endpoint))
    env = F.from_json("body", schema, {"mode": "FAILFAST"})
    arr = F.when(env[field].isNotNull(), env[field]).otherwise(F.raise_error(F.concat(
        F.lit(f"malformed {endpoint} response body, response_id "),
        F.col("response_id").cast("string"))))
    rec_cols = [f.name for f in record_schema(CATALOG_SCHEMAS[ENDPOINTS[endpoint][0]]).fields]
    return (ok.select("response_id", "fetched_at", F.posexplode(arr).alias("position", "_e"))
            .where(F.col("_e").isNotNull())
            .select("response_id", F.col("position").cast("int").alias("position"), "fetched_at",
                    *[F.col(f"_e.{c}").alias(c) for c in rec_cols]))


def decode_catalog_responses(responses: DataFrame) -> DataFrame:
    """All endpoints: (response_id, position, endpoint, id, name, fetched_at) per returned record."""
    parts = []
    for endpoint in ENDPOINTS:
        rec = decoded_records(responses, endpoint)
        name = F.col("name") if "name" in rec.columns else F.lit(None).cast("string")
        parts.append(rec.select("response_id", "position", F.lit(endpoint).alias("endpoint"), "id",
                                name.alias("name"), "fetched_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_catalog(stored: DataFrame, responses: DataFrame, endpoint: str) -> DataFrame:
    """One current record per id from stored rows plus decoded responses; newest fetch wins.

    On a fetched_at tie a response record beats a stored row; tied equal
    records collapse into one. Reduction is a single aggregation per id, with
    partial aggregation before the shuffle.
    """
    cols = stored.columns
    fresh = decoded_records(responses, endpoint).select(*cols)
    cand = (stored.withColumn("_src", F.lit(0)).unionByName(fresh.withColumn("_src", F.lit(1))))
    rest = [c for c in cols if c != "id"]
    return (cand.groupBy("id")
            .agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "_src")).alias("_r"))
            .select("id", *[F.col(f"_r.{c}").alias(c) for c in rest]))
