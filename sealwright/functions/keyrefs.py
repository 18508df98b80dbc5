"""Key references: which KEK (label, version) seals an object.

An object names its key in user-metadata entry ``x-amz-matdesc`` as JSON, in one of two spellings
that differ in one letter's case, or, as older loads wrote it, as two plain metadata entries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .json import is_object, member_string, member_type, strict_json

# Metadata entry and member names, exact and case-sensitive.
MATDESC = "x-amz-matdesc"
CANONICAL_LABEL, CANONICAL_VERSION = "dpKeKLabel", "dpKeKVersion"
LEGACY_LABEL, LEGACY_VERSION = "dpKekLabel", "dpKekVersion"
RESERVED_PREFIX = "x-amz-"

OK, BAD_KEY_REF, NO_KEY_REF = "ok", "bad_key_ref", "no_key_ref"


def _entry(metadata: Column, name: str) -> Column:
    return F.try_element_at(metadata, F.lit(name))


def key_ref(metadata: Column) -> Column:
    """Struct(label, version, spelling, ref_status) parsed from a user-metadata map.

    If ``x-amz-matdesc`` is present it must be a strict JSON object. A ``dpKeKLabel`` member
    selects the ``dpKeK`` pair, else a ``dpKekLabel`` member selects the ``dpKek`` pair; the two
    are never mixed and both values must be JSON strings. If the entry is absent or names neither
    label, the plain entries ``dpKekLabel``/``dpKekVersion`` are used. A null map counts as empty.
    """
    has_matdesc = F.coalesce(F.map_contains_key(metadata, F.lit(MATDESC)), F.lit(False))
    doc = strict_json(_entry(metadata, MATDESC))
    doc_ok = is_object(doc)
    has_canonical = member_type(doc, CANONICAL_LABEL).isNotNull()
    has_legacy = member_type(doc, LEGACY_LABEL).isNotNull()
    canonical = F.struct(member_string(doc, CANONICAL_LABEL).alias("label"),
                         member_string(doc, CANONICAL_VERSION).alias("version"))
    legacy = F.struct(member_string(doc, LEGACY_LABEL).alias("label"),
                      member_string(doc, LEGACY_VERSION).alias("version"))
    plain_label = _entry(metadata, LEGACY_LABEL)
    plain_version = _entry(metadata, LEGACY_VERSION)

    def pair(p: Column, spelling: str) -> Column:
        ok = p["label"].isNotNull() & p["version"].isNotNull()
        return F.when(ok, F.struct(p["label"].alias("label"), p["version"].alias("version"),
                                   F.lit(spelling).alias("spelling"), F.lit(OK).alias("ref_status")))

    bad = F.struct(F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("version"),
                   F.lit(None).cast("string").alias("spelling"), F.lit(BAD_KEY_REF).alias("ref_status"))
    none = F.struct(F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("version"),
                    F.lit(None).cast("string").alias("spelling"), F.lit(NO_KEY_REF).alias("ref_status"))
    plain = F.struct(plain_label.alias("label"), plain_version.alias("version"))
    return (F.when(has_matdesc & ~doc_ok, bad)
            .when(has_matdesc & has_canonical, F.coalesce(pair(canonical, "dpKeK"), bad))
            .when(has_matdesc & has_legacy, F.coalesce(pair(legacy, "dpKek"), bad))
            .when(plain_label.isNotNull() & plain_version.isNotNull(), pair(plain, "plain"))
            .when(plain_label.isNotNull() | plain_version.isNotNull(), bad)
            .otherwise(none))


def canonical_matdesc(label: Column, version: Column) -> Column:
    """Compact JSON ``{"dpKeKLabel":L,"dpKeKVersion":V}``, RFC 8259 escaping, non-ASCII kept."""
    return F.to_json(F.struct(label.alias(CANONICAL_LABEL), version.alias(CANONICAL_VERSION)))


def pair_aad(label: Column, version: Column) -> Column:
    """Associated data binding a wrapped DEK to its KEK reference: ``{"label":L,"version":V}``."""
    return F.to_json(F.struct(label.alias("label"), version.alias("version")))


def without_key_entries(metadata: Column, drop_reserved: bool) -> Column:
    """User metadata minus plain key entries (and every ``x-amz-`` entry when ``drop_reserved``)."""
    base = F.coalesce(metadata, F.create_map().cast("map<string,string>"))

    def keep(k, v):
        cond = (k != F.lit(LEGACY_LABEL)) & (k != F.lit(LEGACY_VERSION)) & (k != F.lit(MATDESC))
        if drop_reserved:
            cond = cond & ~k.startswith(RESERVED_PREFIX)
        return cond

    return F.map_filter(base, keep)


def with_canonical_ref(metadata: Column, label: Column, version: Column, drop_reserved: bool) -> Column:
    """Metadata whose only key reference is the canonical ``x-amz-matdesc`` for (label, version)."""
    return F.map_concat(without_key_entries(metadata, drop_reserved),
                        F.create_map(F.lit(MATDESC), canonical_matdesc(label, version)))


def target_label(rule_label: Column, source_label: Column) -> Column:
    """Rule label + '_' + the last '_' token of the source label, trailing '_' ignored."""
    suffix = F.substring_index(F.regexp_replace(source_label, "_+\\z", ""), "_", -1)
    return F.when(source_label.isNotNull(), F.concat(rule_label, F.lit("_"), suffix))
