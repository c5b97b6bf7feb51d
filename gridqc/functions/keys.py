"""Printable slice keys, their parsing, and name-based field identities."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY = ["collection", "variable", "level", "stratum"]

_SCI = r"^-?(\d+)\.(\d+)E(-?\d+)$"


def py_float_text(x: Column) -> Column:
    """Shortest round-trip decimal of a double, printed the way Python does.

    Spark prints doubles with Java's rules (``1.0E-4``, ``1.0E7``); Python keeps
    plain notation from 1e-4 up to 1e16 and otherwise writes ``1e-05`` or
    ``1.5e+16``.  The digits are the same, so only the layout is rewritten.
    """
    s = x.cast("string")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    ip = F.regexp_extract(s, _SCI, 1)
    fp = F.regexp_extract(s, _SCI, 2)
    ex = F.regexp_extract(s, _SCI, 3)
    exi = F.when(ex == "", F.lit(0)).otherwise(ex).cast("int")
    digits = F.regexp_replace(F.concat(ip, fp), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    frac_trim = F.regexp_replace(fp, "0+$", "")
    ax = F.abs(x)
    plain = (ax >= F.lit(1e-4)) & (ax < F.lit(1e16))
    n = F.length(digits)
    # plain layout for a negative exponent: 0.000ddd
    neg_plain = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exi - 1), digits)
    # plain layout for a positive exponent: integer digits, then the rest
    int_part = F.when(n <= exi + 1, F.concat(digits, F.repeat(F.lit("0"), exi + 1 - n))) \
        .otherwise(F.substring(digits, 1, 10_000).substr(F.lit(1), exi + 1))
    frac_part = F.when(n <= exi + 1, F.lit("0")).otherwise(digits.substr(exi + 2, F.lit(10_000)))
    pos_plain = F.concat(sign, int_part, F.lit("."), frac_part)
    mant = F.when(frac_trim == "", ip).otherwise(F.concat(ip, F.lit("."), frac_trim))
    exp_txt = F.concat(F.when(exi < 0, F.lit("-")).otherwise(F.lit("+")),
                       F.lpad(F.abs(exi).cast("string"), 2, "0"))
    sci = F.concat(sign, mant, F.lit("e"), exp_txt)
    has_e = s.contains("E")
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == F.lit(float("inf")), F.lit("inf"))
            .when(x == F.lit(float("-inf")), F.lit("-inf"))
            .when(~has_e, s)
            .when(plain & (exi < 0), neg_plain)
            .when(plain, pos_plain)
            .otherwise(sci))


def level_text(level: Column) -> Column:
    """Level as printed in slice keys: ``None`` for 2-D fields, else ``850.0``."""
    return F.coalesce(py_float_text(level), F.lit("None"))


def slice_id(collection: Column | str = "collection", variable: Column | str = "variable",
             level: Column | str = "level", stratum: Column | str = "stratum") -> Column:
    """The four-part key ``collection|variable|level|stratum``."""
    parts = [c if isinstance(c, Column) else F.col(c) for c in (collection, variable, level, stratum)]
    return F.concat_ws("|", parts[0], parts[1], level_text(parts[2]), parts[3])


def rounded_text(x: Column, places: int = 6) -> Column:
    """Round half-to-even on the scaled binary value and print like Python."""
    scale = float(10 ** places)
    return py_float_text(F.rint(x * F.lit(scale)) / F.lit(scale))


def bound_text(x: Column) -> Column:
    """A bounding-box number for identities: ``0`` for zero, else rounded."""
    return F.when(x == 0, F.lit("0")).otherwise(rounded_text(x))


def uuid3(name: Column, namespace: bytes | uuid.UUID = uuid.NAMESPACE_DNS) -> Column:
    """RFC 4122 version-3 UUID of a UTF-8 name in a namespace.

    MD5 of the namespace bytes followed by the name, with the version nibble
    set to 3 and the variant bits to 10, printed lower-case with hyphens.
    """
    ns = namespace.bytes if isinstance(namespace, uuid.UUID) else bytes(namespace)
    digest = F.md5(F.concat(F.unhex(F.lit(ns.hex())), F.encode(name, "UTF-8")))
    variant_nibble = F.lower(F.conv(
        (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)
        .cast("string"), 10, 16))
    hexs = F.concat(F.substring(digest, 1, 12), F.lit("3"), F.substring(digest, 14, 3),
                    variant_nibble, F.substring(digest, 18, 15))
    return F.concat_ws("-", F.substring(hexs, 1, 8), F.substring(hexs, 9, 4),
                       F.substring(hexs, 13, 4), F.substring(hexs, 17, 4),
                       F.substring(hexs, 21, 12))
