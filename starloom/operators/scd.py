"""Slowly changing dimensions: type 1 (overwrite in place) and type 2 (history).

Type 1 keeps one current row per natural key with a surrogate key and audit dates;
existing keys and create dates never change. Type 2 keeps one row per version with
a half-open validity interval ``[__START_AT, __END_AT)``, the end being the next
version's sequence value, or NULL for the current version.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import latest_per_key
from starloom.operators.keys import assign_keys
from starloom.operators.scan import neighbours

START, END = "__START_AT", "__END_AT"


def _ts(value) -> Column:
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def scd1_load(
    incoming: DataFrame,
    existing: DataFrame | None,
    *,
    natural_key: str,
    key_col: str,
    max_existing_key: int,
    load_time=None,
    compare_cols: Sequence[str] | None = None,
    create_col: str = "create_date",
    update_col: str = "update_date",
) -> DataFrame:
    """Rows to upsert into a type-1 dimension for one load.

    ``incoming`` holds one row per natural key. Keys already in ``existing`` keep
    their surrogate key and create date; new ones get keys above
    ``max_existing_key`` in ascending natural-key order. ``update_col`` is the load
    time on every row, or, with ``compare_cols``, only on rows whose compared
    attributes changed (NULL equal to NULL). A compared attribute that the dimension does
    not have yet counts as NULL there.
    """
    ts = _ts(load_time)
    attrs = incoming.columns
    if existing is None:
        fresh = incoming
        matched = None
    else:
        old = existing.select(
            *[F.col(c).alias(f"_old_{c}") for c in existing.columns]
        )
        joined = incoming.join(
            old, incoming[natural_key].eqNullSafe(old[f"_old_{natural_key}"]), "left"
        )
        is_new = F.col(f"_old_{key_col}").isNull()
        fresh = joined.filter(is_new).select(*attrs)
        matched_rows = joined.filter(~is_new)
        if compare_cols:
            before = {c: F.col(f"_old_{c}") if c in existing.columns else F.lit(None) for c in compare_cols}
            changed = reduce(
                lambda a, b: a | b,
                [~F.col(c).eqNullSafe(before[c]) for c in compare_cols if c in attrs],
                F.lit(False),
            )
            upd = F.when(changed, ts).otherwise(F.col(f"_old_{update_col}"))
        else:
            upd = ts
        matched = matched_rows.select(
            F.col(f"_old_{key_col}").alias(key_col),
            *attrs,
            F.col(f"_old_{create_col}").alias(create_col),
            upd.alias(update_col),
        )
    keyed = assign_keys(fresh, natural_key, key_col, base=max_existing_key).select(
        key_col, *attrs, ts.alias(create_col), ts.alias(update_col)
    )
    return keyed if matched is None else keyed.unionByName(matched)


def scd2_history(
    versions: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    *,
    arrival_col: str | None = None,
) -> DataFrame:
    """Type-2 history from change rows: one row per distinct (keys, sequence).

    Rows with a NULL sequence value must be set aside by the caller. When several
    rows share (keys, sequence), the one with the latest ``arrival_col`` wins (ties
    broken deterministically). ``__START_AT`` is the sequence value and
    ``__END_AT`` the next greater sequence value of the same key, so versions that
    arrive late are placed by sequence, not by arrival.
    """
    keys = list(keys)
    cols = versions.columns
    one = latest_per_key(versions, [*keys, sequence_col], arrival_col or sequence_col)
    with_next = neighbours(one, keys, [sequence_col], [sequence_col])
    return with_next.select(
        *cols,
        F.col(sequence_col).alias(START),
        F.col(f"next_{sequence_col}").alias(END),
    )


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.filter(F.col(END).isNull())


def versions_as_of(history: DataFrame, instant) -> DataFrame:
    """The version of every key valid at ``instant``: start <= instant < end."""
    at = _ts(instant)
    return history.filter((F.col(START) <= at) & (F.col(END).isNull() | (F.col(END) > at)))


def fold_changes(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    *,
    arrival_col: str | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """History after applying one batch of change rows.

    Only the keys present in ``changes`` are recomputed: their stored versions and
    the new rows are deduplicated and re-linked; other keys pass through. Replaying
    a batch gives the same history. A column that is new in ``changes`` becomes part of
    the history, NULL in the versions stored before. ``extra_cols`` are columns that follow
    from the key, such as its partition.
    """
    keys = list(keys)
    touched = changes.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    on = reduce(lambda a, b: a & b, [history[k].eqNullSafe(touched[f"_t_{k}"]) for k in keys])
    untouched = history.join(touched, on, "left_anti")
    affected = history.join(touched, on, "left_semi").drop(START, END)
    versions = affected.unionByName(changes, allowMissingColumns=True)
    # Among rows of one version the greatest wins, so what follows from the key comes last.
    attributes = [c for c in versions.columns if c not in extra_cols]
    rebuilt = scd2_history(
        versions.select(*attributes, *extra_cols), keys, sequence_col, arrival_col=arrival_col
    )
    return untouched.unionByName(rebuilt, allowMissingColumns=True)
