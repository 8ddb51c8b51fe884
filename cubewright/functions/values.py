"""Scalar column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optional sign followed by digits, nothing else ("12", "-3", "+007").
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: Column | str) -> Column:
    """True when the text, trimmed of spaces, is an optional sign and digits.

    '..', '', '1.5', '1e3' and '1_000' are not integers; ' 12 ', '+7' and
    '007' are. Null input gives null.
    """
    return F.trim(_col(c)).rlike(INTEGER_PATTERN)


def counted_long(c: Column | str) -> Column:
    """The text as a long when it is an integer, otherwise null (a missing figure)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def strict_long(c: Column | str, what: str = "value") -> Column:
    """The text as a long; any non-integer text (or null) fails the job."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.cast("long")).otherwise(
        F.raise_error(
            F.concat(F.lit(f"{what} is not an integer: "), F.coalesce(_col(c), F.lit("null")))
        )
    )


def strip_bom(c: Column | str) -> Column:
    """Remove one leading U+FEFF byte-order mark, if present."""
    c = _col(c)
    return F.when(c.startswith(BOM), F.substr(c, F.lit(2))).otherwise(c)


END = "end_of_text"


def json_objects(c: Column | str, fields: T.StructType, options: dict[str, str] | None = None) -> Column:
    """The objects of the JSON array that makes up the whole text, else null.

    Spark's JSON reader stops at the end of the first value and would accept
    any text after it. So the text is parsed, once, as the first of two
    elements, and the second, which holds the text's own hash, must follow.
    """
    text = _col(c)
    check = F.xxhash64(text).cast("string")
    both = F.concat(F.lit("["), text, F.lit(f',[{{"{END}":"'), check, F.lit('"}]]'))
    kind = T.ArrayType(T.ArrayType(T.StructType([*fields.fields, T.StructField(END, T.StringType())])))
    whole = lambda found: (F.size(found) == 2) & F.get(F.get(found, 1), 0)[END].eqNullSafe(check)
    # Inside the function the parsed value has a name, so it is computed once.
    return F.get(F.transform(F.array(F.from_json(both, kind, options)), lambda found: F.when(whole(found), F.get(found, 0))), 0)


def json_object(c: Column | str, fields: T.StructType, options: dict[str, str] | None = None) -> Column:
    """The JSON object that makes up the whole text, else null."""
    found = json_objects(F.concat(F.lit("["), _col(c), F.lit("]")), fields, options)
    return F.get(F.transform(F.array(found), lambda objects: F.when(F.size(objects) == 1, F.get(objects, 0))), 0)


def case_when_zero(selector: Column | str, code, value: Column | str) -> Column:
    """The measure when the selector equals the code, otherwise 0.

    A null selector counts as "not equal" (0); a null measure on a matching
    row stays null, so ``sum`` skips it.
    """
    return F.when(_col(selector) == F.lit(code), _col(value)).otherwise(F.lit(0))


def require(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Fail the job on the first row for which ``condition`` is not true.

    The check is a filter, so column pruning cannot drop it; rows that pass
    flow on unchanged.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(condition, F.lit(True)).otherwise(F.raise_error(msg)))
