"""Publishing stored API responses as they arrive, never repeating an entity, person or response.

Each micro-batch of response rows is published against what earlier batches
left: a ledger of response digests (endpoint, request URL and body), so a
repeated fetch adds nothing, and a ledger of published entity and person
record ids.  Error and unreadable responses are set aside per batch.  All
outputs are partitioned by ``batch_id`` and a batch overwrites only its own
partition, so replaying it after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ownership_spark.config import FIXED_CONFIG, PublicationConfig
from ownership_spark.plans.api import export_like
from ownership_spark.plans.publish import FLAT_COLUMNS, Publication
from ownership_spark.sources import api_json
from ownership_spark.streaming.publish import _earlier, _write


STATEMENT_SCHEMA = ", ".join(f"{c} string" for c in FLAT_COLUMNS) + ", is_party boolean, batch_id long"
ERROR_SCHEMA = "fetch_id long, endpoint string, request_url string, http_status int, reason string, batch_id long"


def _paths(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {n: f"{base}/{n}" for n in ("statements", "ledger", "responses", "errors")}


def publish_api_batch(
    spark: SparkSession, pages: DataFrame, batch_id: int, out_dir: str, cfg: PublicationConfig = FIXED_CONFIG
) -> None:
    """Publishes one batch of stored responses into ``out_dir`` (idempotent for a given ``batch_id``)."""
    paths = _paths(out_dir)
    pages = pages.withColumn("digest", F.sha2(F.concat_ws("\u0001", "endpoint", "request_url", "body"), 256))
    seen = _earlier(spark, paths["responses"], batch_id, "digest string")
    new = api_json.first_fetches(pages.join(seen.drop("batch_id"), "digest", "left_anti"))
    reasons = api_json.response_reasons(new.drop("digest"))
    _write(reasons.where(F.col("reason").isNotNull()).select("fetch_id", "endpoint", "request_url", "http_status", "reason"),
           paths["errors"], batch_id)
    usable = api_json.usable(new.drop("digest")).drop("v")
    comp, off = export_like(usable)
    pub = Publication(spark, companies=comp, officers=off, cfg=cfg, single_phase=True)
    ledger = _earlier(spark, paths["ledger"], batch_id, "record_id string")
    stmts = pub.kept_beyond(ledger).unionByName(pub.edges).select(*FLAT_COLUMNS, (F.col("record_type") != "relationship").alias("is_party"))
    _write(stmts, paths["statements"], batch_id)
    written = spark.read.schema(STATEMENT_SCHEMA).parquet(paths["statements"]).where(F.col("batch_id") == batch_id)
    _write(written.where("is_party").select("record_id").distinct(), paths["ledger"], batch_id)
    _write(new.select("digest").distinct(), paths["responses"], batch_id)


def start(
    spark: SparkSession, pages_dir: str, schema, out_dir: str, checkpoint_dir: str, cfg: PublicationConfig = FIXED_CONFIG
) -> StreamingQuery:
    """Streams stored responses from ``pages_dir`` and publishes each micro-batch; processes what is there, then stops."""
    return (
        spark.readStream.schema(schema).parquet(pages_dir).writeStream
        .foreachBatch(lambda df, batch_id: publish_api_batch(spark, df, batch_id, out_dir, cfg))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def statements(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statements published so far."""
    return spark.read.schema(STATEMENT_SCHEMA).parquet(_paths(out_dir)["statements"]).select(*FLAT_COLUMNS)


def errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """The responses set aside so far, with their reason."""
    return spark.read.schema(ERROR_SCHEMA).parquet(_paths(out_dir)["errors"])
