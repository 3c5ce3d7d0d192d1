"""Decoding of balance-change payloads.

A payload is a JSON object ``{"name": STRING, "balance": INT, "publishedAt": LONG}``
where ``balance`` is a change (not a total) and ``publishedAt`` is epoch
milliseconds. The decoder is tolerant in the ways a lenient JSON mapper is,
and strict elsewhere:

* unknown fields are ignored; the literal ``null`` payload is a null value;
* ``name`` is a string, or absent/null;
* ``balance`` is an integer, a quoted integer, or a number with a fraction
  (its integer part); absent or null is 0; outside the 32-bit range is an error;
* ``publishedAt`` is epoch milliseconds or ISO-8601 text with a zone;
* anything that is not a JSON object, or a field of the wrong type, is malformed.

A change is *accepted* when the payload and name are not null and the
balance is positive; an accepted change without ``publishedAt`` is an error.

Decoding uses Spark's VARIANT type (``try_parse_json``), so type checks run
on the JVM without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Record outcomes of decoding. The first three are errors.
MALFORMED = "malformed"
BALANCE_RANGE = "balance_range"
NO_TIME = "no_time"
NULL_VALUE = "null"
DROPPED = "dropped"
ACCEPTED = "accepted"
ERROR_REASONS = (MALFORMED, BALANCE_RANGE, NO_TIME)

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
# Epoch milliseconds of 9999-12-31T23:59:59.999Z, the largest representable time we accept.
_MAX_EPOCH_MS = 253402300799999
_INT32_MIN, _INT32_MAX = -2147483648, 2147483647


_QUOTED_INTEGER = r"^-?\d+$"
# The payload is parsed as the first item of an array that this mark closes. Text after the
# payload's end then either breaks the array or moves the mark.
_END_MARK = "end"
_OPENS_OBJECT = r"^[ \t\n\r]*\{"


def _field_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$[0].{field}", "variant"))


def with_decoded_balance_change(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status, name, balance, published_at`` decoded from the payload column ``value``.

    ``status`` is one of ``null``, ``malformed``, ``balance_range``,
    ``no_time``, ``dropped`` or ``accepted``. ``balance`` is an INT (0 when
    absent) and ``published_at`` a TIMESTAMP; both are null for payloads that
    cannot be decoded.

    The work is staged in three projections (parse, extract, classify) so
    the JSON is parsed once per row: Spark does not share subexpressions
    across the branches of a CASE, and the optimizer keeps a projection
    whose expensive aliases are referenced more than once.
    """
    cols = df.columns
    parsed = df.withColumn("_v", F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(f',"{_END_MARK}"]'))))
    v = F.col("_v")
    # The mark must be the second item and the last, or else text follows the payload.
    whole = (F.try_variant_get(v, "$[1]", "string") == _END_MARK) & F.try_variant_get(v, "$[2]", "variant").isNull()
    typed = parsed.select(
        *cols, "_v", F.coalesce(whole, F.lit(False)).alias("_whole"),
        *[_field_type(v, field).alias(t) for field, t in (("name", "_name_t"), ("balance", "_bal_t"), ("publishedAt", "_pub_t"))])
    name_t, bal_t, pub_t = F.col("_name_t"), F.col("_bal_t"), F.col("_pub_t")

    def read(field: str, kind: str, when: Column) -> Column:
        """A field of this type, read only where it has it."""
        return F.when(when, F.try_variant_get(v, f"$[0].{field}", kind))

    extracted = typed.select(
        *cols, "_name_t", "_bal_t", "_pub_t",
        (F.col(value).isNull() | (F.col("_whole") & F.is_variant_null(F.try_variant_get(v, "$[0]", "variant")))).alias("_is_null"),
        (F.col("_whole") & F.col(value).rlike(_OPENS_OBJECT)).alias("_is_object"),
        read("name", "string", name_t == "STRING").alias("_name_s"),
        read("balance", "bigint", bal_t.isin(*_INT_TYPES)).alias("_bal_l"),
        read("balance", "decimal(38,9)", ~bal_t.isin(*_INT_TYPES)).alias("_bal_dec"),
        read("balance", "string", bal_t == "STRING").alias("_bal_s"),
        read("publishedAt", "bigint", pub_t.isin(*_INT_TYPES)).alias("_pub_l"),
        read("publishedAt", "string", pub_t == "STRING").alias("_pub_s"),
    )
    bal_dec = F.col("_bal_dec")

    name_ok = name_t.isNull() | name_t.isin("STRING", "VOID")
    name = F.col("_name_s")

    bal_absent = bal_t.isNull() | (bal_t == "VOID")
    bal_numeric = bal_t.isin(*_INT_TYPES, "DOUBLE", "FLOAT") | bal_t.startswith("DECIMAL")
    bal_ok = bal_absent | bal_numeric | ((bal_t == "STRING") & F.col("_bal_s").rlike(_QUOTED_INTEGER))
    # Integer part (truncation toward zero) of the amount.
    bal_int = F.coalesce("_bal_l", F.when(bal_dec >= 0, F.floor(bal_dec)).otherwise(F.ceil(bal_dec)).try_cast("bigint"))
    in_range = bal_absent | (bal_int.isNotNull() & bal_int.between(_INT32_MIN, _INT32_MAX))
    balance = F.when(bal_absent, F.lit(0)).otherwise(bal_int).try_cast("int")

    pub_ms, pub_text = F.col("_pub_l"), F.col("_pub_s")
    pub_from_text = F.when(pub_text.rlike(_ISO_WITH_ZONE), F.try_to_timestamp(pub_text))
    pub_ms_ok = pub_ms.isNotNull() & (F.abs(pub_ms) <= _MAX_EPOCH_MS)
    pub_ok = (pub_t.isNull() | (pub_t == "VOID") | pub_ms_ok
              | ((pub_t == "STRING") & pub_from_text.isNotNull()))
    published_at = F.when(pub_ms_ok, F.timestamp_millis(pub_ms)).otherwise(pub_from_text)

    fields = extracted.select(
        *cols, "_is_null", "_is_object",
        name_ok.alias("_name_ok"), name.alias("_name"),
        bal_ok.alias("_bal_ok"), in_range.alias("_in_range"), balance.alias("_balance"),
        pub_ok.alias("_pub_ok"), published_at.alias("_published_at"))

    name, balance, published_at = F.col("_name"), F.col("_balance"), F.col("_published_at")
    accepted = name.isNotNull() & (balance > 0)
    status = (
        F.when(F.col("_is_null"), F.lit(NULL_VALUE))
        .when(~F.col("_is_object") | ~F.col("_name_ok") | ~F.col("_bal_ok") | ~F.col("_pub_ok"), F.lit(MALFORMED))
        .when(~F.col("_in_range"), F.lit(BALANCE_RANGE))
        .when(accepted & published_at.isNull(), F.lit(NO_TIME))
        .when(accepted, F.lit(ACCEPTED))
        .otherwise(F.lit(DROPPED))
    )
    classified = fields.withColumn("status", status)
    decoded = F.col("status").isin(ACCEPTED, DROPPED, NO_TIME)
    # Emitting the row through a generator stops filters on the decoded
    # columns from being pushed (and the whole decoder inlined, once per
    # reference) into the scan: Spark never pushes a predicate on generator
    # output below the generator.
    # The input columns stay outside the generator, so they keep their
    # identity and any partitioning of the input (e.g. on the record id)
    # carries through to later aggregates.
    out = F.struct(
        F.col("status"),
        F.when(decoded, name).alias("name"),
        F.when(decoded, balance).alias("balance"),
        F.when(decoded, published_at).alias("published_at"),
    )
    return classified.select(*cols, F.inline(F.array(out)))
