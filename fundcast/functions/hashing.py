"""Hash expressions for deterministic sampling and efficient comparison of wide rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.settings import SEED

# Matches the per-write UUID that Spark adds to output file names.
_WRITE_ID = "-[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def uniform_hash_by_key(key: Column, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) determined only by the key and seed.

    Uses the first 32 bits of the MD5 of ``<seed>:<key>``, so other systems can reproduce it.
    A null key is treated as an empty string.
    """
    salted_key = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    return F.conv(F.substring(F.md5(salted_key), 1, 8), 16, 10).cast("bigint") / float(
        2**32
    )


def uniform_hash_by_stored_row(key: Column, salt: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) per Parquet row; duplicate rows get independent values.

    Hashes the row's key, file name and row index. Unlike ``rand``, the result is stable across
    scans, task retries and Spark rewrites of the same table. Different salts give independent
    values.
    """
    file_name = F.regexp_replace("_metadata.file_name", _WRITE_ID, "")
    return uniform_hash(salt, seed, key, file_name, F.col("_metadata.row_index"))


def uniform_hash(salt: str, seed: int, *key_cols: Column) -> Column:
    """Hash the columns that identify a row to a uniform value in [0, 1)."""
    hashed = F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)
    return F.shiftrightunsigned(hashed, 11) / float(2**53)


def row_digest(df: DataFrame) -> Column:
    """Return the SHA-256 of each row, so shuffles move 32 bytes instead of wide text columns.

    Digests follow GROUP BY equality: null equals null but not the empty string, and -0.0 is
    normalized to 0.0 by adding zero.
    """
    normalized_cols = [
        (F.col(name) + 0.0 if data_type in ("float", "double") else F.col(name)).alias(
            str(index)
        )
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    options = {
        "timestampFormat": f"{timestamp_format}XXX",
        "timestampNTZFormat": timestamp_format,
    }
    return F.unhex(F.sha2(F.to_json(F.struct(*normalized_cols), options), 256))
