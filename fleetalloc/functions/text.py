"""Column expressions for the task form's text: integer parse, labels, JSON.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space the form's integer parse skips before the number: tab, line
# feed, vertical tab, form feed, carriage return, U+FEFF, U+2028, U+2029, and
# every Unicode space separator (category Zs: space, U+00A0, U+2003, U+3000...).
_LEADING_SPACE = r"[\t\n\x{0B}\f\r\x{FEFF}\x{2028}\x{2029}\p{Zs}]*"

# Sign, then either 0x / 0X and hexadecimal digits, or decimal ASCII digits.
_NUMBER = rf"^{_LEADING_SPACE}([+-]?)(0[xX][0-9a-fA-F]*|[0-9]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_priority(text) -> Column:
    """The leading integer of ``text`` as the form's ``parseInt`` reads it, else null.

    Leading white space is skipped; an optional sign follows; ``0x``/``0X``
    starts hexadecimal digits, anything else decimal ASCII digits; reading
    stops at the first other character.  No digit, null text, or a value
    outside the signed 64-bit range gives null.
    """
    t = _col(text)
    sign = F.regexp_extract(t, _NUMBER, 1)
    body = F.regexp_extract(t, _NUMBER, 2)
    is_hex = F.lower(F.substring(body, 1, 2)) == F.lit("0x")
    hex_digits = F.regexp_replace(F.substring(body, 3, 1 << 30), "^0+", "")
    # Up to 16 significant hex digits fit the unsigned conversion exactly; more
    # cannot fit 64 bits anyway.
    hex_value = F.when(F.length(hex_digits) == 0, F.lit("0")).otherwise(
        F.conv(hex_digits, 16, 10)
    )
    hex_ok = (F.length(F.substring(body, 3, 1 << 30)) > 0) & (F.length(hex_digits) <= 16)
    digits = F.when(is_hex, F.when(hex_ok, hex_value)).otherwise(body)
    return F.when(
        (body != F.lit("")) & digits.isNotNull(),
        F.concat(sign, digits).try_cast("bigint"),
    )


def priority_label(task_id, priority) -> Column:
    """``'<task_id> - Priority: <priority>'``; a null priority prints ``NaN``.

    A null id contributes nothing; ids are used verbatim, however long.
    """
    return F.concat(
        F.coalesce(_col(task_id), F.lit("")),
        F.lit(" - Priority: "),
        F.coalesce(_col(priority).cast("string"), F.lit("NaN")),
    )


# Short escapes JSON gives these control characters; every other one below
# U+0020 is written as \u00xx in lower-case hex.
_SHORT_ESCAPES = {0x08: "\\b", 0x0C: "\\f", 0x0A: "\\n", 0x0D: "\\r", 0x09: "\\t"}


def json_string(value) -> Column:
    """``value`` as a JSON string literal, or the text ``null``.

    Only the quote, the backslash and control characters below U+0020 are
    escaped; every other character, non-ASCII included, is written raw, so
    the output is fixed byte for byte.
    """
    v = _col(value)
    out = F.replace(v, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    for code in range(0x20):
        escape = _SHORT_ESCAPES.get(code, f"\\u{code:04x}")
        out = F.replace(out, F.lit(chr(code)), F.lit(escape))
    return F.when(v.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), out, F.lit('"')))


def json_long(value) -> Column:
    """A bigint as a JSON number, or ``null``."""
    return F.coalesce(_col(value).cast("string"), F.lit("null"))


def task_item_json(task_id, priority) -> Column:
    """One envelope item: ``{"task_id":...,"priority":...}`` with no white space."""
    return F.concat(
        F.lit('{"task_id":'), json_string(task_id), F.lit(',"priority":'), json_long(priority), F.lit("}")
    )


def envelope_json(items) -> Column:
    """``{"tasks":[...]}`` around an array of already serialised items."""
    return F.concat(F.lit('{"tasks":['), F.array_join(_col(items), ","), F.lit("]}"))
