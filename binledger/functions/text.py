"""Column expressions for the text rules of bins, zones, names and notes.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters Python's str.strip() removes: the Unicode White_Space
# characters plus the four information separators U+001C..U+001F.
STRIP_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_STRIP_PATTERN = rf"\A{STRIP_CLASS}+|{STRIP_CLASS}+\z"

# Zones of the Warehouse location, and the location that has zones.
ZONES = ("A", "B", "C", "D", "E")
WAREHOUSE = "Warehouse"

# Status and action values that carry logic; compared exactly.
ACTIVE = "active"
ACTIONS = ("move", "deplete", "delete")

# Purposes counted on the dashboard; compared exactly.
EVENT_PURPOSE = "Event"
CARRYOVER_PURPOSE = "Carryover"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Python-style strip of Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col_(c), _STRIP_PATTERN, "")


def clean_text(c: str | Column) -> Column:
    """NULL becomes '' and surrounding Unicode white space is removed."""
    return strip(F.coalesce(col_(c), F.lit("")))


def pad_bin_number(c: str | Column) -> Column:
    """Zero-pad to six characters after a leading sign; never truncate; '' stays ''."""
    s = col_(c)
    signed = F.substring(s, 1, 1).isin("+", "-")
    padded = F.when(
        signed, F.concat(s.substr(F.lit(1), F.lit(1)), F.lpad(s.substr(F.lit(2), F.length(s)), 5, "0"))
    ).otherwise(F.lpad(s, 6, "0"))
    return F.when((s == "") | (F.length(s) >= 6), s).otherwise(padded)


def is_numeric_bin(c: str | Column) -> Column:
    """Made only of ASCII digits and fits a signed 64-bit integer."""
    s = col_(c)
    return s.rlike(r"\A[0-9]+\z") & s.try_cast("long").isNotNull()


def numeric_bin_value(c: str | Column) -> Column:
    """The integer value of a numeric bin number, else NULL."""
    s = col_(c)
    return F.when(is_numeric_bin(s), s.try_cast("long"))


def normalize_zone(location_name: str | Column, zone: str | Column) -> Column:
    """The stripped, upper-cased zone for a Warehouse location when it is A..E, else NULL."""
    z = F.upper(clean_text(zone))
    return F.when((col_(location_name) == WAREHOUSE) & z.isin(*ZONES), z)


def fold(c: str | Column) -> Column:
    """Case-folded match key."""
    return F.lower(col_(c))


def ledger_note(kind: str, bin_number: str | Column) -> Column:
    """Audit note text: 'Bin <n> moved', 'Bin <n> marked depleted', ..."""
    suffix = {
        "move": " moved",
        "deplete": " marked depleted",
        "delete": " marked deleted",
        "created": " created",
        "csv": " uploaded from CSV",
        "dashboard": " created from dashboard",
    }[kind]
    return F.concat(F.lit("Bin "), col_(bin_number), F.lit(suffix))


def action_note(action: str | Column, bin_number: str | Column) -> Column:
    """The audit note of a bulk action row, chosen by its action."""
    a = col_(action)
    return (
        F.when(a == "move", ledger_note("move", bin_number))
        .when(a == "deplete", ledger_note("deplete", bin_number))
        .when(a == "delete", ledger_note("delete", bin_number))
    )


def like_contains(term: str) -> str:
    """A SQL LIKE pattern that finds ``term`` anywhere, ready for Spark's LIKE.

    '%' and '_' in the term stay wildcards, and a backslash makes the next
    character literal. Spark refuses a backslash before an ordinary
    character, so such a pair is reduced to the character itself. The wildcards
    around the term come first, so a term ending in a lone backslash finds text
    that ends with the term and a percent sign.
    """
    pattern = f"%{term}%"
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            if i + 1 < len(pattern):
                nxt = pattern[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def display_values(df: DataFrame) -> DataFrame:
    """Every column as display text: NULL text as '', NULL numbers as 0, booleans as Yes / No."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            shown = F.when(c, F.lit("Yes")).when(~c, F.lit("No")).otherwise(F.lit(""))
        elif isinstance(field.dataType, T.NumericType):
            shown = F.coalesce(c, F.lit(0)).cast("string")
        else:
            shown = F.coalesce(c.cast("string"), F.lit(""))
        cols.append(shown.alias(field.name))
    return df.select(*cols)
