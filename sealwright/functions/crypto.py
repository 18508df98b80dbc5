"""AES-GCM envelope encryption as Spark expressions.

Envelope: ``content`` = 12-byte IV || AES-GCM ciphertext || 16-byte tag under a fresh 32-byte DEK,
so a sealed body is ``size + 28`` bytes. ``wrapped_key`` = the DEK sealed the same way under the
KEK, with the key reference ``{"label":L,"version":V}`` as associated data (60 bytes), so an
object relabelled to another key fails to open.

Randomness: ``rand()`` and ``uuid()`` are seeded and repeat when a DataFrame is recomputed, so DEKs
and IVs come from ``java.util.UUID.randomUUID`` (a SecureRandom) through ``reflect``, which
Catalyst treats as nondeterministic. ``aes_encrypt`` itself is treated as deterministic, so IVs
are always passed explicitly, computed in their own projection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keyrefs import pair_aad

ENVELOPE_OVERHEAD = 28
WRAPPED_KEY_BYTES = 60
VALID_KEY_LENGTHS = (16, 24, 32)


def _uuid() -> Column:
    return F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))


def random_dek() -> Column:
    """32 fresh random bytes: SHA-256 over three secure random UUIDs."""
    return F.unhex(F.sha2(F.concat(_uuid(), _uuid(), _uuid()), 256))


def random_iv() -> Column:
    """12 fresh random bytes for a GCM nonce."""
    return F.unhex(F.substring(F.sha2(F.concat(_uuid(), _uuid()), 256), 1, 24))


def gcm_encrypt(data: Column, key: Column, iv: Column, aad: Column) -> Column:
    return F.aes_encrypt(data, key, F.lit("GCM"), F.lit("DEFAULT"), iv, aad)


def gcm_open(data: Column, key: Column, aad: Column) -> Column:
    """Plaintext, or null for a wrong key, wrong associated data or damaged input."""
    return F.try_aes_decrypt(data, key, F.lit("GCM"), F.lit("DEFAULT"), aad)


def md5_base64(data: Column) -> Column:
    """Standard padded base64 of the MD5 digest (24 characters, so no line breaks)."""
    return F.base64(F.unhex(F.md5(data)))


def with_fresh_keys(df: DataFrame, prefix: str = "_") -> DataFrame:
    """Add a DEK and two IVs per row in one nondeterministic projection."""
    return df.withColumns({f"{prefix}dek": random_dek(), f"{prefix}iv_body": random_iv(),
                           f"{prefix}iv_key": random_iv()})


def seal_columns(plaintext: Column, kek: Column, label: Column, version: Column,
                 guard: Column, prefix: str = "_") -> dict:
    """Sealed ``content`` and ``wrapped_key`` for rows where ``guard`` holds, else null.

    Expects the columns added by :func:`with_fresh_keys`. The guard sits inside the expression so
    a missed key lookup can never produce an empty object.
    """
    dek, iv_body, iv_key = F.col(f"{prefix}dek"), F.col(f"{prefix}iv_body"), F.col(f"{prefix}iv_key")
    return {
        "content": F.when(guard, gcm_encrypt(plaintext, dek, iv_body, F.lit(""))),
        "wrapped_key": F.when(guard, gcm_encrypt(dek, kek, iv_key, pair_aad(label, version))),
    }


def open_envelope(content: Column, wrapped_key: Column, kek: Column, label: Column, version: Column) -> Column:
    """Plaintext of a sealed body, or null when the wrapped key or the body does not open."""
    dek = gcm_open(wrapped_key, kek, pair_aad(label, version))
    return gcm_open(content, dek, F.lit(""))


def key_check(key_bytes: Column) -> Column:
    """Public fingerprint of a key: lowercase hex SHA-256 of its bytes."""
    return F.sha2(key_bytes, 256)
