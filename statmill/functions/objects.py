"""Column expressions for object keys, ETags and content hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an empty, "." or ".." path segment, a backslash or a control character.
UNSAFE_KEY_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|[\\\x00-\x1f]"


def file_key() -> Column:
    """Build a file's ``object_key`` from the ``directory`` and ``name`` columns."""
    return F.concat("directory", "name").alias("object_key")


def directory_of(object_key: Column | str) -> Column:
    """Return the key prefix up to and including the last slash; empty if there is no slash."""
    return F.regexp_extract(object_key, r"(?s)\A.*/", 0)


def name_of(object_key: Column | str) -> Column:
    """Return the part of the key after the last slash."""
    return F.substring_index(object_key, "/", -1)


def is_safe_key(object_key: Column) -> Column:
    """Check whether the key is a valid relative file path with no path traversal."""
    return ~object_key.rlike(UNSAFE_KEY_PATTERN)


def unquote_etag(etag: Column | str) -> Column:
    """Strip the double quotes that object stores put around an ETag."""
    return F.btrim(etag, F.lit('"'))


def compute_etag(content: Column | str) -> Column:
    """Compute the ETag of a single-part upload: the quoted MD5 of the content."""
    return F.concat(F.lit('"'), F.md5(content), F.lit('"'))


def content_hash(content: Column | str) -> Column:
    """Compute a 32-byte digest to compare, group or shuffle in place of the full content.

    Uses SHA-256 because MD5 has known collisions.
    """
    return F.unhex(F.sha2(content, 256)).alias("content_id")
