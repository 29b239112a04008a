"""Message payload codecs: broker envelope to text, contact JSON, and bare Avro records.

Everything here is a Spark column expression evaluated on the executors, in batch and streaming
plans alike, with no Python: JSON parsing and Avro encoding compile into whole-stage generated
code; the Avro decoder is one ``aggregate`` fold over the payload's bytes.

Contact payloads carry five strings in this order (the Avro field order of the contact record):
username, first_name, last_name, email, date_created.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field order of a contact record; also the Avro field order.
CONTACT_FIELDS = ("username", "first_name", "last_name", "email", "date_created")

# Zone-less UTC text, optional fraction of one to six digits.
PLAIN_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# ISO 8601 date-time with a zone offset ('Z', '+01:00', '+0100' or '+01').
ISO_OFFSET_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)
# Smallest and largest epoch second Spark timestamps can hold (years 1 and 9999).
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_to_text(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Cast the binary payload to text and keep only it and ``keep`` from the envelope."""
    return df.select(F.col(value).cast("string").alias(value), *keep)


def plain_timestamp(text: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]' read as UTC; anything else, or an impossible date, is null."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_TIMESTAMP), t.try_cast("timestamp"))


def iso_offset_timestamp(text: str | Column) -> Column:
    """ISO 8601 text with a zone offset converted to a UTC instant; null otherwise."""
    t = _col(text)
    return F.when(t.rlike(ISO_OFFSET_TIMESTAMP), t.try_cast("timestamp"))


def epoch_seconds_timestamp(seconds: Column) -> Column:
    """Epoch seconds (decimal) to a timestamp, null outside the representable range."""
    return F.when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_micros((seconds * 1000000).cast("bigint"))
    )


def evaluated_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a costly column such that nothing later evaluates it again.

    Spark copies a plain column's expression into each filter that is pushed below it; the rows that a
    generator makes are read where they are.
    """
    return df.select("*", F.explode_outer(F.array(expression)).alias(name))


def _seal(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def _sealed(text: Column) -> Column:
    """A payload as the first of two array elements; the second holds the payload's hash.

    JSON parsers stop after one document. What follows it, even text that closes the array itself, puts
    something else in the second place, because no payload can hold its own hash.
    """
    return F.concat(F.lit("["), text, F.lit('\n,{"end":"'), _seal(text), F.lit('"}]'))


def sealed_document(value: str | Column) -> Column:
    """Parse a payload together with its seal (a VARIANT); see :func:`opened_document`."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), F.try_parse_json(_sealed(text)))


def opened_document(value: str | Column, sealed: Column) -> Column:
    """The document of a payload parsed by :func:`sealed_document`, null unless it is all that the payload holds."""
    whole = F.try_variant_get(sealed, "$[1].end", "string") == _seal(_col(value).cast("string"))
    return F.when(whole, F.try_variant_get(sealed, "$[0]", "variant"))


def json_document(value: str | Column) -> Column:
    """Parse a binary or text payload as one JSON document (a VARIANT).

    Null for a null or empty payload, invalid UTF-8 or malformed JSON, text after the document included.
    Repeated keys are malformed too, unless the session allows them (:func:`tidelake.session.allow_repeated_keys`).
    """
    return opened_document(value, sealed_document(value))


def is_json_object(value: str | Column, doc: Column) -> Column:
    """True when a parsed payload is a JSON object: valid, and its first non-blank character is '{'."""
    return doc.isNotNull() & _col(value).cast("string").rlike(r"^[ \t\r\n]*\{")


def _is_number(field: Column) -> Column:
    kind = F.schema_of_variant(field)
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def _typed_date(field: Column, text: Column, number: Column) -> Column:
    return (
        F.when(F.schema_of_variant(field) == F.lit("STRING"), F.coalesce(plain_timestamp(text), iso_offset_timestamp(text)))
        .when(_is_number(field), epoch_seconds_timestamp(number))
    )


def date_from_variant(field: Column) -> Column:
    """A date_created value (VARIANT) as a UTC timestamp.

    Accepts zone-less 'YYYY-MM-DD HH:MM:SS[.ffffff]', ISO 8601 with an offset, and a JSON number of
    epoch seconds. Any other value gives null.
    """
    return _typed_date(field, F.try_variant_get(field, "$", "string"),
                       F.try_variant_get(field, "$", "decimal(38,6)"))


def contact_date_is_bad(doc: Column) -> Column:
    """True when date_created is present, but neither JSON null, nor a number, nor text that is a timestamp."""
    field = F.try_variant_get(doc, "$.date_created", "variant")
    present = field.isNotNull() & ~F.is_variant_null(field) & ~_is_number(field)
    return F.coalesce(present & date_from_variant(field).isNull(), F.lit(False))


# The contact schema as parsed: four text fields and the raw date_created value.
_CONTACT_JSON_FIELDS = "username: string, first_name: string, last_name: string, email: string, date_created: variant"
# Strict JSON: no single-quoted strings and no NaN or Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _contact_pair(value: str | Column) -> Column:
    text = _col(value).cast("string")
    pair = F.from_json(_sealed(text), f"array<struct<{_CONTACT_JSON_FIELDS}, end: string>>", STRICT_JSON)
    return F.when(F.is_valid_utf8(text), pair)


def _contact_of(value: str | Column, pair: Column) -> Column:
    whole = F.get(pair, F.lit(1)).getField("end") == _seal(_col(value).cast("string"))
    return F.when(whole, F.get(pair, F.lit(0)))


def contact_struct(value: str | Column) -> Column:
    """Parse a JSON contact payload with ``from_json`` into the contact struct.

    Text fields keep their text (a JSON number becomes its decimal text); keys are case-sensitive, the last
    of repeated keys counts and extra keys are ignored; a payload that is not just one JSON object in UTF-8
    gives null fields.
    """
    return _contact_of(value, _contact_pair(value))


def contact_fields(parsed: Column) -> list[Column]:
    """The five contact columns from :func:`contact_struct` (date_created as TIMESTAMP)."""
    cols = [parsed.getField(name).alias(name) for name in CONTACT_FIELDS[:4]]
    return cols + [date_from_variant(parsed.getField("date_created")).alias("date_created")]


def parse_contact_json(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Parse each payload as a JSON contact; every input row gives one output row.

    Output columns: the five contact fields (date_created as TIMESTAMP) followed by ``keep``. A payload is
    parsed once, whatever later steps filter or group by.
    """
    parsed = evaluated_once(df.select(value, *(k for k in keep if k != value)), "__pair", _contact_pair(value))
    return parsed.select(*contact_fields(_contact_of(value, F.col("__pair"))), *keep)


def parse_json_payload(df: DataFrame, schema, value: str = "value", keep: tuple[str, ...] = ("timestamp",),
                       corrupt_column: str | None = None) -> DataFrame:
    """Parse JSON payloads by a declared schema (StructType or DDL) with ``from_json``; bad rows stay, with null fields.

    The struct's fields are lifted to columns followed by ``keep``. With ``corrupt_column``, rows that
    are not one JSON object get a true flag in that column.
    """
    text = F.col(value).cast("string")
    parsed = df.withColumn("__parsed", F.from_json(text, schema))
    out = [F.col("__parsed.*")] + [F.col(k) for k in keep]
    if corrupt_column:
        is_object = F.coalesce(F.schema_of_variant(json_document(value)).startswith("OBJECT"), F.lit(False))
        out.append((~is_object).alias(corrupt_column))
    return parsed.select(*out)


# ---------------------------------------------------------------------------------------------
# Bare Avro records of string fields: each field is its UTF-8 byte count as a zigzag varint
# (7 bits per byte, low group first, high bit set on every byte but the last), then the bytes.
# ---------------------------------------------------------------------------------------------

_MAX_VARINT_BYTES = 5  # enough for any length below 2**34


def _varint_hex(n: Column) -> Column:
    """Hex text of the zigzag varint of a non-negative length ``n``."""
    z = n.cast("bigint") * 2
    parts = []
    for k in range(_MAX_VARINT_BYTES):
        group = F.shiftright(z, 7 * k).bitwiseAND(127)
        more = F.shiftright(z, 7 * (k + 1)) > 0
        byte = F.when(more, group.bitwiseOR(128)).otherwise(group)
        text = F.lpad(F.hex(byte), 2, "0")
        parts.append(text if k == 0 else F.when(F.shiftright(z, 7 * k) > 0, text).otherwise(F.lit("")))
    return F.concat(*parts)


def avro_string(col: str | Column) -> Column:
    """One Avro string field: varint byte length followed by the UTF-8 bytes."""
    data = F.encode(_col(col), "UTF-8")
    return F.concat(F.unhex(_varint_hex(F.octet_length(data))), data)


def encode_avro_record(fields: list[str | Column]) -> Column:
    """A bare Avro datum (no header) of string fields; null when any field is null."""
    return F.concat(*[avro_string(c) for c in fields])


def _avro_strings_expr(bin_col: str, hex_col: str, size_col: str, n: int) -> str:
    """SQL expression folding over the payload: odd steps read a varint length, even steps the text.

    The accumulator carries the read position, so the expression grows linearly with the number of
    fields instead of re-deriving each position from the previous ones.
    """
    byte = f"cast(conv(substring({hex_col}, 2 * (a.pos + k) - 1, 2), 16, 10) as int)"
    read_length = (
        f"aggregate(sequence(0, {_MAX_VARINT_BYTES - 1}), named_struct('v', 0L, 'w', 0, 'done', false), "
        f"(s, k) -> if(s.done, s, named_struct("
        f"'v', s.v | shiftleft(cast({byte} & 127 as bigint), 7 * k), 'w', k + 1, 'done', {byte} < 128)), "
        f"s -> named_struct('pos', a.pos + s.w, 'len', shiftright(s.v, 1), 'vals', a.vals, "
        f"'ok', coalesce(s.done, false) and (s.v & 1) = 0))"
    )
    text = f"cast(substring({bin_col}, cast(a.pos as int), cast(least(a.len, {size_col}) as int)) as string)"
    read_text = (
        f"named_struct('pos', a.pos + a.len, 'len', -1L, 'vals', concat(a.vals, array({text})), "
        f"'ok', a.pos + a.len <= {size_col} + 1 and is_valid_utf8({text}))"
    )
    start = f"named_struct('pos', 1L, 'len', -1L, 'vals', cast(array() as array<string>), 'ok', {bin_col} is not null)"
    return (
        f"aggregate(sequence(1, {2 * n}), {start}, "
        f"(a, i) -> case when not a.ok then a when i % 2 = 1 then {read_length} else {read_text} end, "
        f"a -> case when a.ok and a.pos = {size_col} + 1 then a.vals end)"
    )


def decode_avro_strings(df: DataFrame, names: tuple[str, ...] = CONTACT_FIELDS, value: str = "value",
                        keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Decode a bare Avro datum of string fields into columns ``names``, followed by ``keep``.

    A payload decodes only when it holds exactly these fields, each with a well-formed length and
    valid UTF-8, and no bytes are left over; otherwise every field is null.
    """
    work = df.select(
        F.col(value).alias("__bin"), F.hex(F.col(value)).alias("__hex"), F.octet_length(F.col(value)).alias("__size"),
        *keep,
    )
    work = work.withColumn("__vals", F.expr(_avro_strings_expr("__bin", "__hex", "__size", len(names))))
    return work.select(*[F.col("__vals")[i].alias(name) for i, name in enumerate(names)], *keep)


def decode_avro_contacts(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Decode bare Avro contact records; date_created text is read as a UTC timestamp."""
    decoded = decode_avro_strings(df, CONTACT_FIELDS, value, keep)
    return decoded.withColumn("date_created", plain_timestamp("date_created"))
