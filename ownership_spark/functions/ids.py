"""Record and statement identifiers.

Record ids are readable keys built from the register key; statement ids are
version-5 UUIDs of ``{record_id}:{publication_date}:new`` computed with
Spark's SHA-1, so they are deterministic and need no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownership_spark.config import PublicationConfig
from ownership_spark.functions.text import clean, lower_key, strip


def company_key(cfg: PublicationConfig, jurisdiction: Column, number: Column) -> Column:
    """``P-jur-num`` with jur stripped and lower-cased and num stripped."""
    return F.concat_ws("-", F.lit(cfg.record_prefix), lower_key(jurisdiction), strip(number))


def person_key(
    cfg: PublicationConfig, jurisdiction: Column, number: Column, officer_id: Column, person_uid: Column
) -> Column:
    """``P-person-uid`` when a person identifier exists, else the company-scoped key."""
    uid = clean(person_uid)
    scoped = F.concat(company_key(cfg, jurisdiction, number), F.lit("-officer-"), strip(officer_id))
    return F.when(uid.isNotNull(), F.concat(F.lit(f"{cfg.record_prefix}-person-"), uid)).otherwise(scoped)


def corporate_officer_key(cfg: PublicationConfig, jurisdiction: Column, officer_id: Column) -> Column:
    """``P-jur-id``; it may equal an unrelated company's key."""
    return company_key(cfg, jurisdiction, officer_id)


def relationship_key(subject: Column, party: Column) -> Column:
    return F.concat(subject, F.lit("-rel-"), party)


def statement_id(cfg: PublicationConfig, record_id: Column, date: Column | None = None, status: Column | None = None) -> Column:
    """Version-5 UUID (SHA-1, name-based) of ``record_id:date:status`` in the configured namespace.

    The date is that of the publication and the status ``new`` unless given.
    """
    ns = F.unhex(F.lit(cfg.statement_namespace.replace("-", "")))
    stamp = F.lit(f":{cfg.publication_date}:new") if date is None else F.concat(F.lit(":"), date, F.lit(":"), F.lit("new") if status is None else status)
    name = F.encode(F.concat(record_id, stamp), "UTF-8")
    h = F.substring(F.sha1(F.concat(ns, name)), 1, 32)
    # Version nibble (hex digit 13) becomes 5; variant nibble (digit 17) gets the RFC 4122 bits.
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
