"""Content codecs and digests.

Base64, UTF-8 and the SHA-2 family run as built-in JVM expressions.  gzip and
SHA-3 have no built-in Spark function; they run as Arrow-batched pandas UDFs
that receive a null for every row that does not need them.
"""

from __future__ import annotations

import base64
import hashlib
import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUPPORTED_METHODS = ("sha256", "sha384", "sha512", "sha3-256", "sha3-384", "sha3-512")

# Standard base64: groups of four, then an optional tail of two or three
# characters with optional padding.  Nothing else, not even white space.
_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?\z"


def strict_unbase64(text: Column) -> Column:
    """Decode standard base64, padding optional; null for anything else."""
    return F.when(F.coalesce(text.rlike(_BASE64), F.lit(False)), F.try_to_binary(text, F.lit("base64")))


def base64_text(body: Column) -> Column:
    """Standard padded base64 on one line (``base64`` breaks long output)."""
    return F.regexp_replace(F.base64(body), r"[\r\n]", "")


@F.pandas_udf(T.BinaryType())
def _gunzip(data: pd.Series) -> pd.Series:
    def one(b):
        if b is None:
            return None
        out, rest = [], bytes(b)
        try:
            while True:
                member = zlib.decompressobj(16 + zlib.MAX_WBITS)
                out.append(member.decompress(rest))
                rest = member.unused_data
                if not member.eof:
                    return None
                if not rest:
                    return b"".join(out)
        except zlib.error:
            return None

    return data.map(one)


def gunzip(data: Column) -> Column:
    """Decompress all gzip members; null when anything is invalid or cut off."""
    return _gunzip(data)


def decode_content(encoding: Column, value: Column) -> Column:
    """Bytes of inline content by its encoding name, case-insensitive.

    A null encoding means base64.  ``utf-8``/``utf8`` take the text's UTF-8
    bytes; ``gzip`` is base64 of a gzip member.  Other names give null.
    """
    enc = F.coalesce(F.lower(encoding), F.lit("base64"))
    raw = strict_unbase64(value)
    gz = gunzip(F.when(enc == "gzip", raw))
    return (
        F.when(enc == "base64", raw)
        .when(enc.isin("utf-8", "utf8"), F.encode(value, "UTF-8"))
        .when(enc == "gzip", gz)
    )


@F.pandas_udf(T.StringType())
def _sha3_base64(method: pd.Series, body: pd.Series) -> pd.Series:
    def one(m, b):
        if m is None or b is None:
            return None
        return base64.b64encode(hashlib.new(m.replace("-", "_"), bytes(b)).digest()).decode("ascii")

    return pd.Series([one(m, b) for m, b in zip(method, body)], dtype=object)


def digest(method: Column, body: Column) -> Column:
    """Base64 digest of ``body`` with the named method (lower-cased).

    SHA-2 runs in the JVM; only rows naming a SHA-3 method reach Python.
    Unsupported or absent methods give null.
    """
    m = F.lower(method)
    is_sha3 = m.isin("sha3-256", "sha3-384", "sha3-512")
    sha3 = _sha3_base64(F.when(is_sha3, m), F.when(is_sha3, body))
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for bits in (256, 384, 512):
        out = out.when(m == f"sha{bits}", base64_text(F.unhex(F.sha2(body, bits))))
    return out.when(is_sha3, sha3)
