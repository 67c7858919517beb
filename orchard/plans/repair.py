"""Data repair, drift checks and feed preparation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orchard.functions.dates import hours_between
from orchard.functions.nested import fit
from orchard.functions.synthetic import keep_by_hash, synthetic_choice, synthetic_flag


def one_correction_per_key(fixes: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Reduce a correction feed to its latest correction per key, so a
    repeated correction can never multiply base rows."""
    rest = [c for c in fixes.columns if c not in keys]
    pick = F.max_by(F.struct(*rest), F.col(order_col)).alias("__f")
    return fixes.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"__f.{c}").alias(c) for c in rest])


def patch_columns(base: DataFrame, fixes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Left-join corrections on ``keys``; for each of ``columns`` a non-null
    correction wins, otherwise the base value stays. Every base column
    passes through, no row is added, and patching twice with the same
    corrections changes nothing. ``fixes`` must hold one row per key."""
    f = fixes.select(*keys, *[F.col(c).alias(f"__fix_{c}") for c in columns])
    j = base.join(f, list(keys), "left")
    out = [F.coalesce(F.col(f"__fix_{c}"), F.col(c)).alias(c) if c in columns else F.col(c) for c in base.columns]
    return j.select(*out)


def timestamp_drift(df: DataFrame, gaps: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add an hour-gap column per (name -> (later, earlier)) pair."""
    return df.withColumns({name: hours_between(a, b) for name, (a, b) in gaps.items()})


def derive_feed(df: DataFrame, key: str, fraction: float, seed: int, overrides: Mapping[str, Column]) -> DataFrame:
    """A repeatable sample of rows (by a hash of ``key`` and ``seed``) with
    columns overwritten by constants or stamps."""
    return df.filter(keep_by_hash([key], fraction, seed)).withColumns(dict(overrides))


# Fulfilment modes of the extended sales feed.
FULFILMENT_MODES = ("PICKUP", "SHIP", "COURIER")


def _digits_in_order(text: str) -> Column:
    """The place of a digit text among all digit texts, shorter ones first,
    so that texts which differ only in leading zeros stay apart."""
    shorter = F.concat(F.repeat(F.lit("1"), F.length(text) - 1), F.lit("0"))
    return F.col(text).try_cast("bigint") + shorter.try_cast("bigint")


def packed_line_id(order_number: str, line_number: str, seed: int) -> Column:
    """A 64-bit id of an order line that is distinct for distinct keys.

    Orders of up to 15 and lines of up to 3 digits are numbered exactly, as
    non-negative ids scrambled by a constant of the seed. All other keys, such
    as ones with letters, get a hash in the negative range, where two keys
    collide with a chance of one in 2^63."""
    digits = F.col(order_number).rlike(r"^[0-9]{1,15}$") & F.col(line_number).rlike(r"^[0-9]{1,3}$")
    packed = _digits_in_order(order_number) * F.lit(1110) + _digits_in_order(line_number)
    salt = (seed * 0x9E3779B97F4A7C15) & 0x3FFFFFFFFFFFFFFF
    hashed = F.xxhash64(F.lit(seed), F.col(order_number), F.col(line_number)).bitwiseOR(F.lit(-(2**63)))
    return F.when(digits, packed.bitwiseXOR(F.lit(salt))).otherwise(hashed)


def extend_feed(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Append fulfilment mode, gift wrap flag and feed id to every row, each
    a pure function of the key and ``seed``."""
    return df.withColumns({
        "fulfilment": synthetic_choice(keys, FULFILMENT_MODES, seed),
        "gift_wrap": synthetic_flag(keys, seed),
        "feed_id": packed_line_id(keys[0], keys[1], seed),
    })


def conform_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Bring ``df`` to a declared schema: each declared field is taken by
    name and cast leniently, so a value that does not fit its type becomes
    null instead of failing the job; within nested columns, texts that hold
    JSON included, only the inner value does. Fields absent from ``df`` are
    typed nulls; columns not declared are dropped."""
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in target.fields:
        src = have.get(f.name.lower())
        value = fit(F.col(src), df.schema[src].dataType, f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return df.select(*cols)


# Marketplace channel names looked for in a header's sales-channel text.
CHANNEL_PATTERN = "alpha|beta"


def header_feed_fields(headers: DataFrame) -> DataFrame:
    """Order headers formatted for a fixed-width downstream feed.

    ``store_code`` is the store number left-padded with zeros to five
    characters (longer text stays whole); ``channel`` the first
    marketplace name found in the lower-cased subtype, upper-cased, or
    ``OTHER``; ``terminal_suffix`` the terminal's last two characters;
    ``submit_lag_days`` the days from the sale to the submit date, or to the
    record's creation when the submit date is missing; ``customer_kind``
    ``member`` with a loyalty id and ``guest`` without; ``sale_day`` the
    sale date as ``yyyyMMdd``; a missing customer id becomes 0."""
    found = F.regexp_extract(F.lower(F.col("subtype")), CHANNEL_PATTERN, 0)
    out = headers.select(
        "order_number",
        F.lpad(F.col("store"), F.greatest(F.length("store"), F.lit(5)), F.lit("0")).alias("store_code"),
        F.nullif(F.upper(found), F.lit("")).alias("channel"),
        F.substring(F.col("terminal"), -2, 2).alias("terminal_suffix"),
        F.datediff(F.ifnull(F.col("submit_date"), F.to_date("created_ts")), F.to_date("transaction_ts")).alias(
            "submit_lag_days"
        ),
        F.nvl2(F.col("loyalty_id"), F.lit("member"), F.lit("guest")).alias("customer_kind"),
        F.date_format("transaction_ts", "yyyyMMdd").alias("sale_day"),
        "customer_id",
    )
    return out.na.fill({"channel": "OTHER", "customer_id": 0})
