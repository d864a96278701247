"""Payload samples: decoding to printable text, encryption at rest.

Capture sensors write a payload sample as ``prefix=base64`` (``s[16]=...``).
The archive keeps a printable rendering of the bytes; at rest it is encrypted
with AES-GCM under the caller's key and a random IV per value, so equal
payloads are stored differently.  Everything here is a built-in Spark
expression and runs inside whole-stage code generation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a base64 body may hold; anything else is stray and dropped.
NOT_BASE64_CHARS = r"[^A-Za-z0-9+/=]"
BASE64_CHARS = string.ascii_letters + string.digits + "+/="
# Bytes, as characters, that do not survive decoding: all but printable ASCII, tab, vertical tab and form feed.
NOT_PRINTABLE = "".join(c for c in map(chr, range(256)) if not (" " <= c <= "~" or c in "\t\x0b\x0c"))


def decode_payload(value: Column) -> Column:
    """Printable form of a ``prefix=base64`` payload sample.

    The prefix runs through the first ``=`` (none if there is no ``=``).  Body
    characters outside the base64 alphabet are dropped; a body whose length is
    not a multiple of four, or that is not valid base64, leaves the value
    unchanged.  Decoded bytes are read one character per byte and every
    non-printable character becomes ``.``.  NULL stays NULL.
    """
    eq = F.instr(value, "=")
    prefix = F.when(eq > 0, value.substr(F.lit(1), eq)).otherwise(F.lit(""))
    body = F.when(eq > 0, value.substr(eq + 1, F.length(value))).otherwise(value)
    # Few bodies hold stray characters, and looking each character up costs far less than a pattern.
    clean = F.when(F.translate(body, BASE64_CHARS, "") == "", body).otherwise(F.regexp_replace(body, NOT_BASE64_CHARS, ""))
    raw = F.when(F.length(clean) % 4 == 0, F.try_to_binary(clean, F.lit("base64")))
    text = F.translate(F.decode(raw, "ISO-8859-1"), NOT_PRINTABLE, "." * len(NOT_PRINTABLE))
    # A body that does not decode makes the text NULL.  Testing ``raw`` for NULL would decode twice.
    # Most flows have no sample, and empty text needs no decoding.
    return F.when(value != "", F.coalesce(F.concat(prefix, text), value)).otherwise(value)


def encrypt_payload(value: Column, key: Column) -> Column:
    """AES-GCM with a random IV per value, base64 without line breaks; NULL stays NULL."""
    sealed = F.aes_encrypt(value.cast("binary"), key, F.lit("GCM"))
    return F.replace(F.base64(sealed), F.lit("\r\n"), F.lit(""))


def decrypt_payload(value: Column, key: Column) -> Column:
    """Reverse :func:`encrypt_payload`.  A wrong key fails the job (GCM tag check)."""
    return F.aes_decrypt(F.unbase64(value), key, F.lit("GCM")).cast("string")


def try_decrypt_payload(value: Column, key: Column) -> Column:
    """As :func:`decrypt_payload`, but NULL where ``key`` is not the value's key."""
    return F.try_aes_decrypt(F.unbase64(value), key, F.lit("GCM")).cast("string")
