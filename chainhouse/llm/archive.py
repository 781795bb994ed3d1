"""A content-addressed archive of WARC records that deduplicates payloads across captures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse.llm.tables import releasing_shuffles
from chainhouse.llm.warc import warc_field
from chainhouse.operators.joins import skew_join
from chainhouse.sources.folders import Folder

PAYLOADS_SCHEMA = "digest string, payload binary"
HEADS_SCHEMA = "digest string, has_body boolean, head binary"


class Archive:
    """Two Parquet tables in a folder: `payloads` keyed by SHA-256, and the verbatim `heads` that reference them."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def add(self, records: DataFrame) -> None:
        """Append records with `head` and `body` columns, treating null as empty. Other columns are ignored.

        Every head is appended, including duplicates, but only new payloads are stored. Fails if a record declares a
        hex SHA-256 digest that does not match its payload. Payloads are written first, so an interrupted write leaves
        no orphaned heads.
        """
        head, body = (
            F.coalesce(name, F.lit(b"")).alias(name) for name in ("head", "body")
        )
        declared_digest = F.lower(
            F.regexp_substr(
                warc_field("WARC-Payload-Digest"),
                F.lit(r"(?i)(?<=^sha256:)[0-9a-f]{64}$"),
            )
        )
        has_body = (F.length("body") > 0) | ~warc_field("WARC-Type").eqNullSafe(
            "revisit"
        )
        annotated = records.select(head, body).withColumns(
            {
                "declared": declared_digest,
                "has_body": has_body,
                "computed": F.sha2("body", 256),
            }
        )
        digest_matches = F.coalesce("declared", "computed") == F.col("computed")
        verified_digest = _value_or_raise(
            F.col("computed"),
            digest_matches,
            "A payload does not have its declared digest ",
            "declared",
        )
        with_digest = annotated.withColumn(
            "digest",
            F.when(F.col("has_body"), verified_digest).otherwise(F.col("declared")),
        )

        bodies = with_digest.where("has_body").select(
            "digest", F.col("body").alias("payload")
        )
        new_payloads = bodies.dropDuplicates(["digest"]).join(
            self.payloads().select("digest"), "digest", "left_anti"
        )
        with releasing_shuffles(records.sparkSession):
            self._append("payloads", new_payloads)
            self._append("heads", with_digest.select("digest", "has_body", "head"))

    def payloads(self) -> DataFrame:
        """Return every stored `payload` with its `digest` in lowercase hex."""
        return self._read("payloads", PAYLOADS_SCHEMA)

    def records(self) -> DataFrame:
        """Return every record's `head` and `body` exactly as added, with its full `payload` and `digest`.

        A revisit record resolves to the payload it references by SHA-256, or null if that is not in the archive.
        Reading a record fails if its own payload is missing or no longer matches its digest.
        """
        joined = skew_join(
            self._read("heads", HEADS_SCHEMA), self.payloads(), "digest", "left"
        )
        is_intact = F.coalesce(
            F.sha2("payload", 256) == F.col("digest"), ~F.col("has_body")
        )
        verified_payload = _value_or_raise(
            F.col("payload"), is_intact, "Lost or damaged payload ", "digest"
        )
        body = F.when(F.col("has_body"), F.col("payload")).otherwise(F.lit(b""))
        return joined.withColumn("payload", verified_payload).select(
            "head", body.alias("body"), "payload", "digest"
        )

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.parquet((self._folder / table).path, mode="append", compression="zstd")

    def _read(self, table: str, schema: str) -> DataFrame:
        spark = self._folder.spark
        folder = self._folder / table
        return spark.read.schema(schema).parquet(
            *([folder.path] if folder.exists() else [])
        )


def _value_or_raise(
    value: Column, condition: Column, error_message: str, digest_col: str
) -> Column:
    return F.when(condition, value).otherwise(
        F.raise_error(F.concat(F.lit(error_message), digest_col))
    )
