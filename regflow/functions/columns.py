"""Column rules of the registry: validation, normalisation, typing and masking.

Every function returns a Column expression built from Spark's own functions, so the
rules run inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of a company key in characters.
KEY_LENGTH = 8

# Text that reads as an integer: spaces, optional sign, digits, optional fraction, spaces.
_LENIENT_INT = r"^ *([+-]?[0-9]+)(\.[0-9]+)? *\z"

# Text that reads as a plain decimal amount with '.' as the decimal mark.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Default for a missing size code, and for a missing partner name.
SIZE_CODE_DEFAULT = "99"
PARTNER_NAME_DEFAULT = "NAO INFORMADO"

# Prefix that marks an already masked document, and the marks around a masked value.
MASK_PREFIX = "***"
MASK_SUFFIX = "**"
MASK_VISIBLE = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_valid_key(c: Column | str, length: int = KEY_LENGTH) -> Column:
    """True when the key is present and exactly ``length`` characters long; never NULL."""
    c = _col(c)
    return F.coalesce(F.length(c) == length, F.lit(False))


def has_numeric_key(c: Column | str, length: int = KEY_LENGTH) -> Column:
    """True when the key is exactly ``length`` ASCII digits; never NULL."""
    return F.coalesce(_col(c).rlike(rf"^[0-9]{{{length}}}\z"), F.lit(False))


def normalize_text(c: Column | str) -> Column:
    """Strip outer U+0020 spaces and upper-case; accents, tabs, no-break spaces and ``ß`` stay."""
    text = F.trim(_col(c), F.lit(" "))
    return F.when(text.contains("ß"), F.array_join(F.transform(F.split(text, "ß"), F.upper), "ß")).otherwise(F.upper(text))


def lenient_int(c: Column | str) -> Column:
    """Integer of a code text; a fraction is dropped, anything else or an overflow is NULL."""
    c = _col(c)
    digits = F.regexp_extract(c, _LENIENT_INT, 1)
    return F.when(c.rlike(_LENIENT_INT), digits.try_cast("int"))


def parse_amount(c: Column | str, decimal_mark: str = ".", dtype: str = "decimal(18,2)") -> Column:
    """Amount of a text: NULL gives 0, a plain number its value, anything else NULL.

    ``decimal_mark=','`` accepts a decimal comma instead of a point.
    """
    c = _col(c)
    text = F.coalesce(c, F.lit("0"))
    if decimal_mark != ".":
        pattern = r"^[+-]?[0-9]+(" + "\\" + decimal_mark + r"[0-9]+)?\z"
        return F.when(text.rlike(pattern), F.translate(text, decimal_mark, ".").try_cast(dtype))
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(dtype))


def fill_default(c: Column | str, default: str) -> Column:
    """``default`` only where the value is NULL; present values are returned unchanged."""
    return F.coalesce(_col(c), F.lit(default))


def mask_document(c: Column | str) -> Column:
    """Display mask: NULL stays NULL, a value starting with '***' is kept, otherwise
    '***' + the last six characters (all of a shorter value) + '**'."""
    c = _col(c)
    tail = F.when(F.length(c) <= MASK_VISIBLE, c).otherwise(F.substring(c, -MASK_VISIBLE, MASK_VISIBLE))
    return F.when(c.startswith(MASK_PREFIX), c).otherwise(
        F.concat(F.lit(MASK_PREFIX), tail, F.lit(MASK_SUFFIX)))


def is_foreign_document(c: Column | str, pattern: str = r"^9+\z") -> Column:
    """True when the delivered (unmasked) document matches ``pattern``; NULL gives False."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def encode_boolean(c: Column | str) -> Column:
    """1 for true, 0 for false or NULL, for export to databases without booleans."""
    return F.coalesce(_col(c).cast("int"), F.lit(0))


def amount_text(c: Column | str) -> Column:
    """Plain decimal text of an amount ('1000.50', '0.00'), never an exponent."""
    return _col(c).cast("string")


def fingerprint(cols: list[Column | str], null_safe: bool = True) -> Column:
    """Lower-case hex SHA-256 of the given values.

    With ``null_safe=False`` the values are joined with '||' and NULLs are skipped, so
    (NULL, 5) and (5, NULL) collide. With ``null_safe=True`` every value is written as
    ``<length>:<text>`` and NULL as '~', so two rows share a fingerprint exactly when
    their values are equal.
    """
    texts = [_col(c).cast("string") for c in cols]
    if not null_safe:
        return F.sha2(F.concat_ws("||", *texts), 256)
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("~")) for t in texts]
    return F.sha2(F.concat_ws("|", *parts), 256)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def period_of_path(path: Column | str) -> Column:
    """Release period of a landed file: the path segment after 'landing/'."""
    return F.regexp_extract(_col(path), r"(^|/)landing/([^/]+)/", 2)


def file_name(path: Column | str) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def release_id(period: Column | str, version: Column | str) -> Column:
    """'<period>_v<yyyyMMdd>' of a release period and its version date."""
    return F.concat(_col(period), F.lit("_v"), F.date_format(_col(version), "yyyyMMdd"))
