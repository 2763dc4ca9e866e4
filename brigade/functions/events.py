"""JSON codec of order events.

An order event is one flat JSON object per order line, keyed by restaurant.
Encoding uses ``to_json`` over a struct; decoding parses the payload once as
a VARIANT and checks the JSON type of every field, so a payload either
decodes completely or is kept verbatim in ``raw_data``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.schemas import COMPACT_EVENT_FIELDS, EVENT

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_DATE_FORMAT = "yyyy-MM-dd"

# Text sent in place of a missing text field; event consumers read it as a
# missing item.
MISSING_TEXT = "nan"

_INTEGER_FIELDS = {"event_id", "order_hour", "quantity", "total_products"}
_NUMBER_FIELDS = {"product_price", "order_item_value"}
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _event_field(name: str, null_text: str | None) -> Column:
    if name == "event_time":
        c = F.date_format(F.col("event_time"), EVENT_TIME_FORMAT)
    elif name == "order_date":
        c = F.date_format(F.col("order_date"), EVENT_DATE_FORMAT)
    else:
        c = F.col(name)
    is_text = name not in _INTEGER_FIELDS and name not in _NUMBER_FIELDS
    if is_text and null_text is not None:
        c = F.coalesce(c, F.lit(null_text))
    return c.alias(name)


def order_event_json(fields=None, null_text: str | None = MISSING_TEXT) -> Column:
    """JSON text of the order event of a prepared line.

    event_time is written as 'yyyy-MM-dd HH:mm:ss' and order_date as
    'yyyy-MM-dd'.  A null text field becomes ``null_text`` ('nan' by default,
    None to write JSON null); null numbers are written as JSON null.
    """
    names = fields or [f.name for f in EVENT.fields]
    return F.to_json(F.struct(*[_event_field(n, null_text) for n in names]), _JSON_OPTIONS)


def compact_event_json() -> Column:
    """JSON text of the nine-field compact event; nulls stay JSON null."""
    return order_event_json(COMPACT_EVENT_FIELDS, null_text=None)


_DEFAULTS = {"bigint": 0, "int": 0, "double": 0.0, "string": ""}


def with_event_columns(df: DataFrame, compact: bool = False) -> DataFrame:
    """Add the event fields ``df`` lacks, so any table of order lines can
    be encoded: absent fields default to 0, 0.0 or '' in the full event and
    to null in the compact one.  Present columns, null values included, are
    left as they are."""
    names = COMPACT_EVENT_FIELDS if compact else tuple(f.name for f in EVENT.fields)
    types = {f.name: f.dataType.simpleString() for f in EVENT.fields}
    missing = {}
    for name in names:
        if name in df.columns:
            continue
        kind = types[name]
        if name in ("event_time", "order_date"):
            kind = "timestamp_ntz" if name == "event_time" else "date"
            missing[name] = F.lit(None).cast(kind)
        elif compact:
            missing[name] = F.lit(None).cast(kind)
        else:
            missing[name] = F.lit(_DEFAULTS[kind]).cast(kind)
    return df.withColumns(missing) if missing else df


_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_KINDS = (*_INTEGER_KINDS, "DOUBLE", "FLOAT")


def _field_ok(kind: Column, value: Column, v: Column, name: str) -> Column:
    """Whether a field's JSON type fits: absent or null always does; integer
    fields take integral numbers, number fields any number, text fields
    strings."""
    absent = kind.isNull() | (kind == "VOID")
    if name in _INTEGER_FIELDS:
        ok = (
            kind.isin(*_INTEGER_KINDS)
            | (kind.startswith("DECIMAL(") & kind.endswith(",0)"))
            | ((kind == "DOUBLE") & (F.try_variant_get(v, f"$.{name}", "double") == value.cast("double")))
        ) & value.isNotNull()
    elif name in _NUMBER_FIELDS:
        ok = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL(")
    else:
        ok = kind == "STRING"
    return absent | ok


def decode_payloads(df: DataFrame, data: str = "data", keep=None) -> DataFrame:
    """Decode the payload column ``data`` into the 13 event fields plus
    ``raw_data``, keeping the columns ``keep``.

    A JSON object whose present fields have the right JSON types decodes:
    absent or null fields are null, extra fields are ignored and raw_data is
    null.  Anything else (empty, malformed, not an object, a field of the
    wrong type, an integer field holding a fraction) leaves every field null
    and raw_data equal to the payload.

    The payload is parsed once into a VARIANT column in its own projection;
    the type checks and field extraction then read that column, so the JSON
    text is not parsed again per field.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != data])
    text = F.col(data)
    # The parser stops after the first value and ignores what follows.  As the
    # only element of an array the payload must be whole; one that closes the
    # array itself does not fit into an object as well.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    closes = text.contains("]") & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNull()
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & ~closes
    parsed = df.select(*keep, text.alias("_data"), F.when(alone, F.try_variant_get(listed, "$[0]", "variant")).alias("_v"))
    v = F.col("_v")
    # Each field is read once for its JSON type and once as its typed value.
    kinds = [F.schema_of_variant(F.try_variant_get(v, f"$.{f.name}", "variant")).alias(f"_k_{f.name}") for f in EVENT.fields]
    values = [F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f"_x_{f.name}") for f in EVENT.fields]
    read = parsed.select(*keep, "_data", "_v", *kinds, *values)
    ok = F.col("_v").isNotNull() & F.col("_data").rlike(r"^[ \t\r\n]*\{")
    for f in EVENT.fields:
        ok = ok & _field_ok(F.col(f"_k_{f.name}"), F.col(f"_x_{f.name}"), F.col("_v"), f.name)
    fields = [F.when(F.col("_ok"), F.col(f"_x_{f.name}")).alias(f.name) for f in EVENT.fields]
    raw = F.when(~F.col("_ok") | F.col("_data").isNull(), F.col("_data")).alias("raw_data")
    checked = read.select(*keep, "_data", *[F.col(f"_x_{f.name}") for f in EVENT.fields], ok.alias("_ok"))
    # Emitting the decoded struct through a one-row generator keeps later
    # filters on decoded fields above this point; pushed further down they
    # would repeat the parse inside the filter.
    return checked.select(*keep, F.inline(F.array(F.struct(*fields, raw))))
