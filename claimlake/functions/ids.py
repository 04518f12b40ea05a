"""Stable identifiers: name-based UUIDs (version 5) and SHA-256 trace ids."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Namespaces of the two derived ids: UUIDv5 of these names under the RFC 4122 URL namespace.
EVENT_ID_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:claims:event_id")
MEDIA_ID_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:claims:media_id")


def uuid5(name, namespace: uuid.UUID) -> Column:
    """RFC 4122 version-5 UUID of UTF-8 ``name`` under ``namespace``, lower-case and hyphenated."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(col_(name), "UTF-8")))
    variant_digit = F.element_at(
        F.array(*[F.lit(c) for c in "89ab"]),
        (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 1,
    )
    return F.when(
        col_(name).isNotNull(),
        F.concat_ws(
            "-",
            F.substring(digest, 1, 8),
            F.substring(digest, 9, 4),
            F.concat(F.lit("5"), F.substring(digest, 14, 3)),
            F.concat(variant_digit, F.substring(digest, 18, 3)),
            F.substring(digest, 21, 12),
        ),
    )


def sha256_joined(*parts) -> Column:
    """Lower-case hex SHA-256 of the non-null parts joined by '|'."""
    return F.sha2(F.concat_ws("|", *[col_(p) for p in parts]), 256)
