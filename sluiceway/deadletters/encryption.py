"""Encrypt dead-letter payloads while leaving routing fields in plaintext."""

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_encrypt,
    coalesce,
    col,
    from_json,
    get_json_object,
    lit,
    raise_error,
    try_aes_decrypt,
    try_to_binary,
)

from sluiceway.errors import ConfigurationError
from sluiceway.functions import json_values as js
from sluiceway.functions.columns import with_computed
from sluiceway.functions.text import base64_line
from sluiceway.schemas import (
    DEAD_LETTER_SCHEMA,
    DEAD_LETTER_FIELDS,
    DEAD_LETTER_JSON_FIELDS,
)


@dataclass(frozen=True)
class Encryption:
    """AES-GCM encryption with a 16-, 24- or 32-byte key. Only `key_id` is persisted, never the key."""

    key: bytes = field(repr=False)
    key_id: str

    def __post_init__(self) -> None:
        if len(self.key) not in (16, 24, 32):
            raise ConfigurationError("an encryption key has 16, 24 or 32 bytes")

    def envelope(self, spark: SparkSession, plaintext: Column) -> dict[str, Column]:
        """Encrypt `plaintext` and return the fields of its JSON envelope."""
        return {
            "payload_encoding": lit("encrypted"),
            "payload_algorithm": lit(f"AES-{8 * len(self.key)}-GCM"),
            "payload_key_id": lit(self.key_id),
            "payload_ciphertext": base64_line(
                aes_encrypt(plaintext, self._key_column(spark))
            ),
        }

    def decrypted(self, spark: SparkSession, ciphertext: Column) -> Column:
        """Decrypt a `payload_ciphertext`. Return null if it was modified or encrypted with a different key."""
        ciphertext_bytes = try_to_binary(ciphertext, lit("base64"))
        return try_aes_decrypt(ciphertext_bytes, self._key_column(spark)).cast("string")

    def protect(self, dlq_df: DataFrame) -> DataFrame:
        """Replace `record` with an encrypted envelope of all sixteen fields, and set the other JSON fields to null."""
        envelope = js.to_json_object(
            **self.envelope(
                dlq_df.sparkSession, js.row_to_json(list(DEAD_LETTER_FIELDS))
            )
        )
        null_columns = dict.fromkeys(DEAD_LETTER_JSON_FIELDS, lit(None).cast("string"))
        return dlq_df.withColumns({**null_columns, "record": envelope})

    def reveal(self, encrypted_df: DataFrame) -> DataFrame:
        """Decrypt the output of `protect`. The read fails if a dead letter cannot be decrypted with this key."""
        plaintext = self.decrypted(
            encrypted_df.sparkSession, get_json_object("record", "$.payload_ciphertext")
        )
        checked_plaintext = coalesce(
            plaintext,
            raise_error(f"a dead letter cannot be decrypted with key {self.key_id}"),
        )
        parsed_df = with_computed(
            encrypted_df.withColumn("_text", checked_plaintext),
            _letter=from_json("_text", DEAD_LETTER_SCHEMA, js.LOSSLESS_JSON_OPTIONS),
        )
        return parsed_df.withColumns(
            {name: col("_letter")[name] for name in DEAD_LETTER_FIELDS}
        ).drop("_text", "_letter")

    def _key_column(self, spark: SparkSession) -> Column:
        """Return the key as a scalar subquery, because a literal would leak into query plans and event logs."""
        return spark.createDataFrame(pa.table({"key": [self.key]})).scalar()
