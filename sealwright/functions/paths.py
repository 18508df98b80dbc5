"""Object keys as file paths, and URL-encoded keys from store notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a key is unsafe as a relative file path, in reporting order.
UNSAFE_REASONS = ("absolute", "dot_segment", "empty_segment", "folder_marker", "edge_blank")


def unsafe_reasons(key: Column) -> Column:
    """Distinct reasons, in the order above, why ``key`` cannot be written safely as a file path."""
    segments = F.split(key, "/", -1)
    # A final empty segment belongs to a folder marker, not to an empty-segment defect.
    inner = F.when(key.endswith("/"), F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))).otherwise(segments)
    checks = [
        ("absolute", key.startswith("/")),
        ("dot_segment", F.exists(segments, lambda s: (s == ".") | (s == ".."))),
        ("empty_segment", F.exists(inner, lambda s: s == "")),
        ("folder_marker", key.endswith("/")),
        ("edge_blank", F.exists(segments, lambda s: s.rlike(r"^(?U)\s") | s.rlike(r"(?U)\s$"))),
    ]
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(tagged, lambda r: r.isNotNull())


def decode_event_key(key: Column) -> Column:
    """Decode a notification key: '+' is a space, each %XX one byte, the bytes read as UTF-8.
    A key that cannot be decoded stays as it came, so that different ones are not taken for one."""
    return F.coalesce(F.try_url_decode(key), key)
