"""Lenient JSON decoding with fixed schemas, as Spark column expressions.

Producers send numbers as JSON numbers or as quoted text, booleans as
``true`` or ``"true"``, and string fields sometimes as numbers.  The decoder
accepts exactly those forms and rejects anything else in a known field,
while ignoring unknown fields.

How: the message is parsed with ``from_json`` against its typed schema, if need
be once more without the quotes around its numbers and booleans (:func:`unquoted`).  Where
that leaves any doubt, it is parsed against a schema whose leaves are all
strings (Spark hands back the text of any scalar), then each leaf is validated
and converted with ``try_cast``.  Everything stays inside the JVM; no Python
runs per row.

Two things get lost when a scalar is handed back as text: how a decimal number
was written, and whether ``[1]`` was a list or a text.  Where a string field holds
one of these, the message is edited before it is parsed (:func:`explicit`).

Outcome of a message:

* ``decoded`` – a JSON object whose known fields all hold acceptable values;
* ``null``    – a null value or the JSON text ``null`` (a tombstone);
* ``rejected``– blank or broken JSON, a non-object, or a bad known field.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow import schemas as S

DECODED = "decoded"
NULL_MESSAGE = "null"
REJECTED = "rejected"

# Options that make Spark's JSON reader as strict as standard JSON.
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

# Integer text: optional minus sign and digits.
_INT_RE = r"^-?[0-9]+$"
# Decimal text as JSON or Java would print a finite number.
_NUM_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Texts that are surely good for their kind, or the NUL that stands for a missing one.
_PLAIN = {
    S.LONG: r"(?:-?[0-9]{1,18}|\x00)",
    S.INT: r"(?:-?[0-9]{1,9}|\x00)",
    S.DOUBLE: r"(?:-?[0-9]{1,30}(?:[.][0-9]{1,30})?(?:[eE][+-]?[0-9]{1,3})?|\x00)",
    S.BOOLEAN: r"(?:true|false|\x00)",
    S.STRING: r"(?![\[{\x01])[^\x1f]*+",
}
# Texts that may have been something else in the message: a list, an object, a marked text or a decimal number.
_DOUBTFUL = r'(?:^|\x1f)(?:[\[{"\x01]|-?[0-9]+[.eE])'
# A decimal number as JSON writes it, up to the end of its field.
_DECIMAL = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))(?=[ \t\n\r]*[,}\]])"
# Quoted values that mean the same without their quotes; others are left to the check of single fields.
_UNQUOTABLE = {
    S.LONG: r"0|-?[1-9][0-9]{0,17}",
    S.INT: r"0|-?[1-9][0-9]{0,8}",
    S.DOUBLE: r"0|-?[1-9][0-9]{0,14}|-?(?:0|[1-9][0-9]{0,14})[.][0-9]{1,15}",
    S.BOOLEAN: r"true|false",
}
# The start of a JSON text that begins with a bracket or brace, written plainly or escaped.
_BRACED = r"(?=[\[{]|\\u00[57][bB])"
# Put before such a text, escaped and as Spark returns it.
_TEXT_MARK, _MARK = r"\\u0001\\u0002", "\x01\x02"


@dataclass(frozen=True)
class Leaf:
    kind: str  # one of the type names in perkflow.schemas


@dataclass(frozen=True)
class Obj:
    fields: tuple  # ((json_name, shape), ...)
    defaults: dict = field(default_factory=dict, hash=False, compare=False)


@dataclass(frozen=True)
class Arr:
    elem: object


def obj(fields: list[tuple[str, str, str]], defaults: dict | None = None) -> Obj:
    """Shape of a flat record from a field list of ``perkflow.schemas``."""
    return Obj(tuple((j, Leaf(t)) for j, _, t in fields), dict(defaults or {}))


PAYMENT = obj(S.PAYMENT_FIELDS)
USER = obj(S.USER_FIELDS, S.USER_DEFAULTS)
CAMPAIGN = obj(S.CAMPAIGN_FIELDS)


def envelope(row: Obj) -> Obj:
    """Change envelope with before and after images of ``row``."""
    return Obj(
        (
            ("tableName", Leaf(S.STRING)),
            ("operationType", Leaf(S.STRING)),
            ("before", row),
            ("after", row),
        )
    )


def composite(action: Obj, actor: Obj, campaign: Obj) -> Obj:
    """Joined reward-ready record: ``{action: {action, actor}, campaign}``."""
    return Obj(
        (
            ("action", Obj((("action", action), ("actor", actor)))),
            ("campaign", campaign),
        )
    )


BILL = Obj(
    tuple((j, Leaf(t)) for j, _, t in S.BILL_FIELDS) + (("payments", Arr(PAYMENT)),),
    dict(S.BILL_DEFAULTS),
)
PAYMENT_ENVELOPE = envelope(PAYMENT)
USER_ENVELOPE = envelope(USER)
REWARDABLE = composite(BILL, USER, CAMPAIGN)


def text_ddl(shape) -> str:
    """Spark DDL of ``shape`` with every leaf read as text."""
    if isinstance(shape, Leaf):
        return S.STRING
    if isinstance(shape, Arr):
        return f"array<{text_ddl(shape.elem)}>"
    return "struct<" + ", ".join(f"`{n}`: {text_ddl(s)}" for n, s in shape.fields) + ">"


def _leaf_ok(kind: str, x: Column) -> Column:
    if kind in (S.LONG, S.INT):
        return x.isNull() | (x.rlike(_INT_RE) & x.try_cast(kind).isNotNull())
    if kind == S.DOUBLE:
        return x.isNull() | (x.rlike(_NUM_RE) & x.try_cast(kind).isNotNull())
    if kind == S.BOOLEAN:
        return x.isNull() | x.isin("true", "false")
    # A string field takes any scalar; an object or list in it is refused.
    return x.isNull() | ~(x.startswith("{") | x.startswith("["))


def _leaf_value(kind: str, x: Column) -> Column:
    if kind in (S.LONG, S.INT, S.DOUBLE):
        return x.try_cast(kind)
    if kind == S.BOOLEAN:
        return x == F.lit("true")
    return F.when(x.startswith(_MARK), F.substring(x, len(_MARK) + 1, 2**31 - 1)).otherwise(x)


def text_fields(shape) -> set[str]:
    """JSON names of all string fields in ``shape``."""
    if isinstance(shape, Arr):
        return text_fields(shape.elem)
    return {n for n, s in shape.fields if s == Leaf(S.STRING)}.union(
        *(text_fields(s) for _, s in shape.fields if not isinstance(s, Leaf)))


def explicit(message: Column, shape: Obj) -> Column:
    """Make values of string fields keep their exact text when parsed.

    Decimal numbers are put in quotes, and texts that begin like a list or an
    object get a mark.  Quotes inside JSON texts are escaped, so a quoted field
    name is only found where there is a field.
    """
    field = f'("(?:{"|".join(sorted(text_fields(shape)))})"[ \\t\\n\\r]*:[ \\t\\n\\r]*)'
    edited = F.regexp_replace(F.regexp_replace(message, field + _DECIMAL, '$1"$2"'), field + '"' + _BRACED, f'$1"{_TEXT_MARK}')
    return F.when(message.rlike(f'{field}(?:"{_BRACED}|-?[0-9]+[.eE])'), edited).otherwise(message)


def field_kinds(shape: Obj) -> dict[str, set[str]]:
    """Kinds of value by JSON name in ``shape``, which has no lists."""
    kinds: dict[str, set[str]] = {}
    for name, sub in shape.fields:
        for n, some in ({name: {sub.kind}} if isinstance(sub, Leaf) else field_kinds(sub)).items():
            kinds.setdefault(n, set()).update(some)
    return kinds


def unquoted(message: Column, shape: Obj) -> Column:
    """The message without the quotes around plain values of number and boolean fields.

    Field names are found as in :func:`explicit`.
    """
    space = r"[ \t\n\r]*"
    kinds = field_kinds(shape)
    fields = [f'(?:{"|".join(names)})"{space}:{space}(?="(?:{value})")' for kind, value in _UNQUOTABLE.items()
              if (names := sorted(n for n, some in kinds.items() if some == {kind}))]
    if not fields:
        return message
    return F.regexp_replace(message, f'("(?:{"|".join(fields)}))"([^"]*)"(?={space}[,}}])', "$1$2")


def problems(shape, c: Column, path: str = "") -> list[tuple[Column, str]]:
    """``(is_bad, field_path)`` checks for every known field under ``c``."""
    if isinstance(shape, Leaf):
        return [(~_leaf_ok(shape.kind, c), path)]
    if isinstance(shape, Arr):

        def bad_elem(e: Column) -> Column:
            checks = problems(shape.elem, e, "")
            out = F.lit(False)
            for b, _ in checks:
                out = out | F.coalesce(b, F.lit(False))
            return out

        return [(F.coalesce(F.exists(c, bad_elem), F.lit(False)), path + "[]")]
    out: list[tuple[Column, str]] = []
    for name, sub in shape.fields:
        out.extend(problems(sub, c.getField(name), f"{path}.{name}" if path else name))
    return out


def typed(shape, c: Column) -> Column:
    """Typed value of ``c`` (already validated) following ``shape``."""
    if isinstance(shape, Leaf):
        return _leaf_value(shape.kind, c)
    if isinstance(shape, Arr):
        return F.transform(c, lambda e: typed(shape.elem, e))
    parts = []
    for name, sub in shape.fields:
        v = typed(sub, c.getField(name))
        if name in shape.defaults:
            v = F.coalesce(v, F.lit(shape.defaults[name]))
        parts.append(v.alias(name))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*parts))


def leaves(shape: Obj, c: Column) -> list[tuple[str, Column]]:
    """``(kind, value)`` of every known field under ``c``; ``shape`` has no lists."""
    return [leaf for name, sub in shape.fields
            for leaf in ([(sub.kind, c.getField(name))] if isinstance(sub, Leaf) else leaves(sub, c.getField(name)))]


def has_lists(shape) -> bool:
    return isinstance(shape, Arr) or isinstance(shape, Obj) and any(has_lists(s) for _, s in shape.fields)


def has_defaults(shape) -> bool:
    return isinstance(shape, Obj) and (bool(shape.defaults) or any(has_defaults(s) for _, s in shape.fields))


def typed_ddl(shape) -> str:
    """Spark DDL of ``shape`` with its real types; ``shape`` has no lists."""
    if isinstance(shape, Leaf):
        return shape.kind
    return "struct<" + ", ".join(f"`{n}`: {typed_ddl(s)}" for n, s in shape.fields) + ">"


def plain(shape: Obj, message: Column, c: Column) -> Column:
    """Whether one look at all fields together shows that they are good and hold no marks.

    ``c`` has the fields as text.  Nearly every good message passes.  For others
    this is false or null, and the checks of single fields decide.
    """
    if has_lists(shape):
        return F.lit(False)
    found = leaves(shape, c)
    # A text with a separator in it changes their number; only an escaped NUL could pose as a missing value.
    joined = F.array_join(F.array(*[x for _, x in found]), "\x1f", "\x00")
    return joined.rlike(r"\A" + r"\x1f".join(_PLAIN[kind] for kind, _ in found) + r"\z") & ~message.contains("\\u0000")


def filled(shape, c: Column) -> Column:
    """``c``, which has its real types, with the defaults of ``shape``."""
    if not has_defaults(shape):
        return c
    parts = [filled(sub, c.getField(n)) for n, sub in shape.fields]
    parts = [F.coalesce(v, F.lit(shape.defaults[n])) if n in shape.defaults else v for v, (n, _) in zip(parts, shape.fields)]
    return F.when(c.isNotNull(), F.struct(*[v.alias(n) for v, (n, _) in zip(parts, shape.fields)]))


def wrapped(message: Column, ddl: str) -> Column:
    """The message parsed in a list of one with a field after it, so that text that follows the object is seen."""
    return F.from_json(F.concat(F.lit('{"m": ['), message, F.lit('], "end": "."}')),
                       f"struct<`m`: array<{ddl}>, `end`: string, `_corrupt`: string>", JSON_OPTIONS)


def read_typed(message: Column, shape: Obj) -> Column:
    """The message as :func:`wrapped` with its real types, read again without needless quotes if that fails."""
    ddl = typed_ddl(shape)
    return bound(wrapped(message, ddl), lambda w: F.when(w.getField("_corrupt").isNull(), w).otherwise(wrapped(unquoted(message, shape), ddl)))


def whole(w: Column) -> Column:
    """Whether the result of :func:`wrapped` is one object and nothing else; never null."""
    m = w.getField("m")
    return (w.isNotNull() & w.getField("_corrupt").isNull() & w.getField("end").isNotNull()
            & F.coalesce((F.size(m) == 1) & F.get(m, F.lit(0)).isNotNull(), F.lit(False)))


def certain(shape: Obj, c: Column) -> Column:
    """Whether values that Spark has read with their real types are surely those of the message."""
    found = leaves(shape, c)
    # Spark also reads texts like "NaN" as numbers; only for finite ones is the product 0.
    finite = [F.coalesce(x, F.lit(0.0)) * 0 == 0 for kind, x in found if kind == S.DOUBLE]
    return reduce(Column.__and__, finite, ~F.concat_ws("\x1f", *[x for kind, x in found if kind == S.STRING]).rlike(_DOUBTFUL))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def materialize(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    The value goes through a one-element ``explode``: the optimizer neither
    pushes later filters below it nor inlines it into later projections, so a
    costly expression (the JSON parse, the field checks) is never duplicated.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def checked(shape: Obj, v: Column, alone: Column) -> Column:
    """Struct ``(outcome, reason, rec)`` of a message, all fields read as text and checked one by one."""
    body = F.trim(v, F.lit(" \t\n\r"))
    null = v.isNull() | (body == F.lit("null"))

    def of_parsed(w: Column) -> Column:
        p = F.get(w.getField("m"), F.lit(0))
        reason = (
            F.when(null, F.lit(None).cast("string"))
            .when(body == F.lit(""), F.lit("blank message"))
            .when(~body.startswith("{"), F.lit("not a JSON object"))
            .when(~body.endswith("}"), F.lit("broken JSON"))
            .when(~whole(w), F.lit("broken JSON or a field of the wrong shape"))
        )
        quick = None if has_lists(shape) else F.struct(
            F.lit(DECODED).alias("outcome"), F.lit(None).cast("string").alias("reason"), filled(shape, p.try_cast(typed_ddl(shape))).alias("rec"))
        for bad, path in problems(shape, p, ""):
            reason = reason.when(bad, F.lit(f"bad value in {path}"))
        slow = bound(reason, lambda r: F.struct(
            F.when(null, F.lit(NULL_MESSAGE)).when(r.isNotNull(), F.lit(REJECTED)).otherwise(F.lit(DECODED)).alias("outcome"),
            r.alias("reason"),
            F.when(~null & r.isNull(), typed(shape, p)).alias("rec"),
        ))
        return slow if quick is None else F.when(whole(w) & plain(shape, v, p), quick).otherwise(slow)

    parsed = F.when(body.startswith("{") & body.endswith("}") & alone, wrapped(explicit(v, shape), text_ddl(shape)))
    return bound(parsed, of_parsed)


def decode_frame(df: DataFrame, shape: Obj, value: str = "value") -> DataFrame:
    """Decode the JSON text column ``value`` of ``df`` following ``shape``.

    Adds ``outcome``, ``reason`` (null unless rejected) and ``rec``, the typed
    top-level object when decoded.  Most messages have plain JSON values of the
    right types, quoted or not, which Spark's parser can return.  Only the others are
    read as text and checked field by field.  Either happens once per row,
    whatever filters follow.
    """
    v = F.col(value)
    # Text that closes the list around the message is no object on its own.
    inner = F.from_json(F.concat(F.lit('{"m": '), v, F.lit(', "end": "."}')), "struct<`end`: string, `_corrupt`: string>", JSON_OPTIONS)
    alone = ~v.rlike(r'\}[ \t\n\r]*\][ \t\n\r]*,[ \t\n\r]*"') | (inner.getField("_corrupt").isNull() & inner.getField("end").isNotNull())
    result = checked(shape, v, alone)
    if not has_lists(shape):
        df = materialize(df, read_typed(v, shape), "_w")
        p = F.get(F.col("_w.m"), F.lit(0))
        good = F.struct(F.lit(DECODED).alias("outcome"), F.lit(None).cast("string").alias("reason"), filled(shape, p).alias("rec"))
        result = F.when(whole(F.col("_w")) & certain(shape, p) & alone, good).otherwise(result)
    return materialize(df, result, "_d").select("*", "_d.*").drop("_w", "_d")
