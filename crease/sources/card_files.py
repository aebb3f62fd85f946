"""Parsing delivered card files into typed card rows, permissively or strictly.

A card file arrives as one row of ``card_files`` whose ``body`` is the whole
CSV text: a header line, then one record per card row, fields bound to the
card's columns by position. Parsing stays inside Spark:

1. ``regexp_extract_all`` splits the body into records at LF or CRLF outside
   quotes (a quoted field may hold commas, doubled quotes and line breaks),
   and ``posexplode`` numbers them; the header is record 0.
2. ``from_csv`` tokenizes each record into text fields (Spark's own CSV
   tokenizer, with ``"`` as quote and escape).
3. Each field is converted to its column's type by explicit rules, so that
   the same rules decide both the permissive load (a bad value becomes NULL)
   and the strict validation (a bad value is reported).

Every step is a per-row expression, so files are parsed in parallel across
tasks and nothing passes through the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.schemas import CARD_FIELDS

# One record: runs of unquoted characters (a lone CR included) or quoted
# sections with doubled quotes; an unterminated quote runs to the end of the
# body. Possessive quantifiers match whole runs at a time, so long fields cost
# no backtracking state.
RECORD_PATTERN = r'((?:[^"\r\n]++|\r(?!\n)|"(?:[^"]++|"")*+(?:"|\z))*+)(?:\r?\n|\z)'
QUOTED_PATTERN = r'"(?:[^"]++|"")*+(?:"|\z)'
BOM = "\ufeff"

_INT = r"^[+-]?[0-9]+\z"
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_records(files: DataFrame) -> DataFrame:
    """One row per record of each file: file columns plus ``pos`` and ``record``.

    ``pos`` 0 is the header line; 1 is the first record after it. Empty
    records keep their position and are left for the caller to drop.
    """
    body = F.regexp_replace(F.coalesce(F.col("body"), F.lit("")), f"^{BOM}", "")
    recs = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1)
    # a body ending in a line break yields one empty match after it
    return files.select("*", F.posexplode(recs).alias("pos", "record"))


def field_count(record: Column) -> Column:
    """Number of fields of a CSV record: separators outside quotes, plus one."""
    unquoted = F.regexp_replace(record, QUOTED_PATTERN, "")
    return F.size(F.split(unquoted, ",", -1))


def tokenize(record: Column, width: int) -> Column:
    """The record's first ``width`` fields as a struct of text (NULL when empty or absent)."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    return F.from_csv(record, schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def typed_value(raw: Column, dtype: T.DataType) -> Column:
    """Convert one text field the way a permissive CSV scan does; bad text gives NULL.

    Doubles accept plain and exponent numbers, 'NaN' and 'Inf'; integers
    accept only digits with an optional sign (so '12.0' is bad); booleans
    read true or false in any case; decimals round half up to their scale.
    """
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (
            F.when(raw == "NaN", F.lit(float("nan")))
            .when(raw.isin("Inf", "Infinity", "+Infinity"), F.lit(float("inf")))
            .when(raw.isin("-Inf", "-Infinity"), F.lit(float("-inf")))
            .when(raw.rlike(_NUMBER), raw.try_cast("double"))
            .cast(dtype)
        )
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return F.when(raw.rlike(_INT), raw.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        low = F.lower(raw)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, T.DecimalType):
        return F.when(raw.rlike(_DECIMAL), raw.try_cast(dtype))
    raise TypeError(f"unsupported column type {dtype}")


def card_records(files: DataFrame, card: str) -> DataFrame:
    """Tokenized, non-empty records of the files of one card.

    Columns: file_id, received_at, record_no, record, nfields, tok (a struct
    of the card's fields as text).
    """
    recs = split_records(files.where(F.col("card") == F.lit(card)).select("file_id", "received_at", "body"))
    return _tokenized(recs.where(F.col("pos") > 0), card)


def _tokenized(recs: DataFrame, card: str) -> DataFrame:
    width = len(CARD_FIELDS[card])
    return recs.where(F.col("record") != "").select(
        "file_id",
        "received_at",
        F.col("pos").cast("int").alias("record_no"),
        "record",
        field_count(F.col("record")).alias("nfields"),
        tokenize(F.col("record"), width).alias("tok"),
    )


def typed_columns(card: str, tok: str = "tok") -> list:
    """The card's columns converted from the tokenized struct, in card order."""
    return [typed_value(F.col(f"{tok}.f{i}"), dt).alias(name) for i, (name, dt) in enumerate(CARD_FIELDS[card])]


def parse_card_files(files: DataFrame, card: str, keep_received: bool = False) -> DataFrame:
    """Permissive typed rows of every non-empty record of the card's files.

    Columns: file_id, record_no, then the card's columns with their types
    (match_id a bigint). A field that does not parse becomes NULL and the row
    is kept; a short record is padded with NULL and extra fields are dropped.
    With ``keep_received`` the file's received_at is kept after file_id.
    """
    recs = card_records(files, card)
    lead = ["file_id", "received_at"] if keep_received else ["file_id"]
    return recs.select(*lead, "record_no", *typed_columns(card))


def validate_card_files(files: DataFrame) -> DataFrame:
    """Strict validation of every delivered file and record, before loading.

    A file whose body is empty, whose card is unknown, or whose header does
    not have the card's field count gives one 'bad_file' row (record_no 0).
    Otherwise each non-empty record is 'ok' or 'bad' with the first reason
    that applies: 'field_count', 'missing_key' (match_id or fullName blank),
    'bad_value' (a field other than '' and '-' that the permissive load would
    turn into NULL). Columns: file_id, record_no, card, status, reason.

    One pass: each body is split once; the header check reads the first
    element of the same record array, and records of both cards share one
    tokenization, wide enough for either, with each card's typed checks
    chosen by its name. No join and no second scan.
    """
    widest = max(len(f) for f in CARD_FIELDS.values())
    widths = F.create_map(*[x for card, fields in CARD_FIELDS.items() for x in (F.lit(card), F.lit(len(fields)))])
    body = F.regexp_replace(F.coalesce(F.col("body"), F.lit("")), f"^{BOM}", "")
    split = files.select(
        "file_id",
        "card",
        (F.coalesce(F.col("body"), F.lit("")) == "").alias("_empty"),
        F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1).alias("_recs"),
    )
    width = widths[F.col("card")]
    bad_file = F.col("_empty") | width.isNull() | (field_count(F.col("_recs")[0]) != width)
    rows = split.select(
        "file_id", "card", bad_file.alias("_bad_file"), F.posexplode("_recs").alias("pos", "record")
    ).where(((F.col("pos") == 0) & F.col("_bad_file")) | ((F.col("pos") > 0) & ~F.col("_bad_file") & (F.col("record") != "")))
    rows = rows.select(
        "file_id", "card", "_bad_file", "pos", field_count(F.col("record")).alias("_n"), tokenize(F.col("record"), widest).alias("tok")
    )
    reason = F.when(F.col("_bad_file"), "bad_file")
    for card, fields in CARD_FIELDS.items():
        idx = {name: i for i, (name, _) in enumerate(fields)}
        blank = [F.btrim(F.coalesce(F.col(f"tok.f{idx[k]}"), F.lit("")), F.lit(" \t\n\r\f\v")) == "" for k in ("match_id", "fullName")]
        bad_vals = [
            F.col(f"tok.f{i}").isNotNull() & (F.col(f"tok.f{i}") != "-") & typed_value(F.col(f"tok.f{i}"), dt).isNull()
            for i, (_, dt) in enumerate(fields)
            if not isinstance(dt, T.StringType)
        ]
        any_bad = bad_vals[0]
        for b in bad_vals[1:]:
            any_bad = any_bad | b
        this = F.col("card") == card
        reason = (
            reason.when(this & (F.col("_n") != len(fields)), "field_count")
            .when(this & (blank[0] | blank[1]), "missing_key")
            .when(this & any_bad, "bad_value")
        )
    return rows.select(
        "file_id",
        F.col("pos").cast("int").alias("record_no"),
        "card",
        F.when(reason.isNull(), "ok").otherwise("bad").alias("status"),
        reason.alias("reason"),
    )
