"""Changing the payload key of a stored archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.payload import decrypt_payload, encrypt_payload, try_decrypt_payload
from flowsift.plans.archive import decrypt_payloads
from flowsift.schema import PAYLOAD_FIELDS
from flowsift.sinks import loads, writers
from flowsift.sources import stored

# Working copy inside the archive; readers ignore names with a leading underscore.
KEY_CHANGE = "_key_change"


def rotate_archive_key(spark: SparkSession, archive_root: str, old_key: str, new_key: str) -> DataFrame:
    """Encrypt every stored payload anew under ``new_key``; return the archive in clear.

    The whole archive is first re-encrypted into a working copy, so a wrong old
    key fails before anything changes; then the copy replaces the stored loads
    and is removed.  After a stop, run the same change again: a finished copy
    is put in place first, and payloads already under the new key are accepted.
    Nothing else may write to the archive meanwhile.
    """
    copy = f"{archive_root}/{KEY_CHANGE}"
    if writers.is_complete(spark, copy):
        writers.replace_loads(loads.read_parts(spark, copy), archive_root)
    old, new = F.lit(old_key), F.lit(new_key)
    anew = {c: encrypt_payload(F.coalesce(try_decrypt_payload(F.col(c), old), decrypt_payload(F.col(c), new)), new) for c in PAYLOAD_FIELDS}
    writers.write_loads(loads.read_parts(spark, archive_root).withColumns(anew), copy)
    writers.replace_loads(loads.read_parts(spark, copy), archive_root)
    writers.remove_written(spark, copy)
    return decrypt_payloads(stored.scan_archive(spark, archive_root), new_key)
