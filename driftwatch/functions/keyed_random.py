"""Repeatable randomness keyed by data, not by partitioning.

``rand(seed)`` depends on how rows are split into partitions, so the same
job on a repartitioned table would draw differently. Here every random number
is a hash of ``"seed|purpose|key"``: the first 13 hex digits of its MD5 read as
a 52-bit integer, plus one half, divided by 2**52. The result lies strictly in
(0, 1), is the same on any cluster layout, and can be recomputed by any engine
that has MD5.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 52)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform number in (0, 1) determined by ``seed``, ``purpose`` and ``keys``."""
    parts = [F.lit(f"{seed}|{purpose}")]
    for key in keys:
        parts.append(F.lit("|"))
        parts.append(key.cast("string"))
    digest = F.md5(F.concat(*parts))
    integer = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long").cast("double")
    return (integer + F.lit(0.5)) / F.lit(_SCALE)


def normal(seed: int, purpose: str, *keys: Column) -> Column:
    """A standard normal number by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, f"{purpose}:r", *keys)
    u2 = uniform(seed, f"{purpose}:a", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_py(seed: int, purpose: str, *keys) -> float:
    """The same number as :func:`uniform`, computed in Python (for small driver-side tables)."""
    import hashlib
    text = "|".join([f"{seed}|{purpose}", *[str(k) for k in keys]]) if keys else f"{seed}|{purpose}"
    digest = hashlib.md5(text.encode("utf-8")).hexdigest()
    return (int(digest[:13], 16) + 0.5) / _SCALE
