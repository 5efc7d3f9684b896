"""Merge a keyed batch of changes into a target table, as DataFrame joins.

Spark's ``MERGE INTO`` needs a table format with row-level operations. These
functions express the same statement over plain DataFrames: one outer join of
the target with the (deduplicated) source on the key columns, followed by an
ordered chain of ``when`` expressions that picks, per joined row, which clause
applies. The result is the whole target table after the merge, ready to be
written back (see ``tributary.sinks``).

Keys follow SQL: a null key never matches. The source side of every merge is
usually the output of ``latest_per_key``, which is already hash-partitioned by
the key, so the join only shuffles the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.schema import KEY_COLUMNS, NON_KEY_COLUMNS, PARTITION_COLUMN

_KEEP = 0
_DROP = -1


def _as_column(value: str | Column) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _keyed(df: DataFrame, keys: Sequence[str], side: str, columns: Sequence[str],
           extra: Sequence[Column] = ()) -> DataFrame:
    return df.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.struct(*[F.col(c) for c in columns]).alias(side),
        *extra,
    )


def _conformed_source(source: DataFrame, target: DataFrame) -> list[Column]:
    types = dict(target.dtypes)
    out = []
    for c in target.columns:
        if c in source.columns:
            out.append(F.col(c).cast(types[c]).alias(c))
        else:
            out.append(F.lit(None).cast(types[c]).alias(c))
    return out


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Whole-row upsert of a source with one row per key.

    Target rows whose key is absent from the source are kept unchanged,
    repeated rows included. Every target row matching a source row is replaced
    by that source row (so a key held twice in the target stays twice), and a
    source row matching nothing is inserted once. Values are cast to the
    target's types; an update to null is kept, not replaced by the old value.
    """
    cols = target.columns
    src = source.select(*_conformed_source(source, target))
    t = _keyed(target, keys, "t", cols)
    s = _keyed(src, keys, "s", cols)
    joined = t.join(s, [f"_k{i}" for i in range(len(keys))], "full")
    row = F.when(F.col("s").isNotNull(), F.col("s")).otherwise(F.col("t"))
    return joined.select(row.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert_written(target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """The same as ``upsert`` for a source that is read from files, so that its size is known.

    Target rows stay where they are as long as the source is small enough to
    be broadcast; beyond that, a key that the target holds very often is split
    over several tasks. The source and the target's keys are read twice.
    """
    cols = target.columns
    src = source.select(*_conformed_source(source, target))
    names = [f"_k{i}" for i in range(len(keys))]
    replaced = _keyed(target, keys, "t", cols).join(_keyed(src, keys, "s", cols), names, "left").select(
        F.coalesce("s", "t").alias("_r")).select("_r.*")
    matched = target.select(*keys).join(src.select(*keys), list(keys), "left_semi").distinct()
    return replaced.union(src.join(matched, list(keys), "left_anti").select(*cols))


@dataclass(frozen=True)
class Clause:
    """One ``WHEN`` clause of a merge.

    ``action`` is ``update``, ``delete`` or ``insert``. ``condition`` is an
    optional SQL expression (or Column) over ``t.<column>`` and ``s.<column>``.
    ``values`` maps target columns to expressions; ``None`` means every column
    from the source (``UPDATE SET *`` or ``INSERT *``); a column left out of an
    update keeps its target value.
    """

    action: str
    condition: str | Column | None = None
    values: Mapping[str, str | Column] | None = field(default=None)


def _clause_chain(target: DataFrame, source_columns: Sequence[str], keys: Sequence[str], when_matched: Sequence[Clause],
                  when_not_matched: Sequence[Clause],
                  when_not_matched_by_source: Sequence[Clause]) -> tuple[Column, list[Column]]:
    """What the clauses do with a joined row (``t``, ``s``, ``_dup``): an action code, and the values it sets.

    The values hold under the name ``_action`` for the code.
    """
    cols, types = target.columns, dict(target.dtypes)
    in_t, in_s = F.col("t").isNotNull(), F.col("s").isNotNull()
    matched = in_t & in_s
    actions: list[tuple[Column, int]] = []
    setters: dict[int, Mapping[str, Column]] = {}

    def add(group: Sequence[Clause], where: Column, base: int, default_from: str) -> None:
        for i, clause in enumerate(group):
            code = base + i
            cond = where if clause.condition is None else where & _as_column(clause.condition)
            if clause.action == "delete":
                actions.append((cond, _DROP))
                continue
            if clause.action not in ("update", "insert"):
                raise ValueError(f"unknown merge action {clause.action!r}")
            if clause.values is None:
                vals = {c: F.col(f"s.{c}") for c in cols if c in source_columns}
                if clause.action == "update":
                    vals = {c: v for c, v in vals.items() if c not in keys}
            else:
                vals = {c: _as_column(v) for c, v in clause.values.items()}
            unknown = set(vals) - set(cols)
            if unknown:
                raise ValueError(f"merge sets unknown columns {sorted(unknown)}")
            if default_from == "null":
                vals = {c: vals.get(c, F.lit(None)) for c in cols}
            actions.append((cond, code))
            setters[code] = vals

    add(when_matched, matched, 100, "t")
    add(when_not_matched, ~in_t, 200, "null")
    add(when_not_matched_by_source, ~in_s, 300, "t")

    conflict = F.raise_error(F.lit("merge: several source rows match one target row"))
    action = F.when(matched & F.coalesce(F.col("_dup"), F.lit(False)), conflict.cast("int"))
    for cond, code in actions:
        action = action.when(cond, F.lit(code))
    # Rows no clause claims: target rows stay, source-only rows are not inserted.
    action = action.when(in_t, F.lit(_KEEP)).otherwise(F.lit(_DROP))

    values = []
    for c in cols:
        expr = None
        for code, vals in setters.items():
            if c in vals:
                branch = vals[c]
                expr = F.when(F.col("_action") == code, branch) if expr is None else expr.when(
                    F.col("_action") == code, branch)
        keep = F.col(f"t.{c}")
        v = keep if expr is None else expr.otherwise(keep)
        values.append(v.cast(types[c]).alias(c))
    return action, values


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    when_matched: Sequence[Clause] = (),
    when_not_matched: Sequence[Clause] = (),
    when_not_matched_by_source: Sequence[Clause] = (),
    source_unique: bool = False,
) -> DataFrame:
    """A general merge whose clauses are given as arguments; returns the target afterwards.

    Clauses of each group are tried in order and the first whose condition
    holds applies. A matched or target-only row to which no clause applies is
    kept unchanged; a source-only row to which no insert applies is dropped.
    As in SQL, the merge raises an error when several source rows match the
    same target row, since it could not choose between them. A caller whose
    source has one row per key by construction (``latest_per_key`` output)
    passes ``source_unique`` and saves that check's aggregate and join.
    """
    if source_unique:
        flagged = source.withColumn("_dup", F.lit(False))
    else:
        flagged = source.join(repeated_keys(source, keys).withColumn("_dup", F.lit(True)), list(keys), "left")
    t = _keyed(target, keys, "t", target.columns)
    s = _keyed(flagged, keys, "s", source.columns, extra=[F.col("_dup")])
    joined = t.join(s, [f"_k{i}" for i in range(len(keys))], "full")
    action, values = _clause_chain(target, source.columns, keys, when_matched, when_not_matched, when_not_matched_by_source)
    return joined.select("t", "s", action.alias("_action")).where(F.col("_action") != _DROP).select(*values)


def repeated_keys(source: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keys that several rows hold."""
    return source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)


def merge_outcomes(target: DataFrame, source: DataFrame, keys: Sequence[str], when_matched: Sequence[Clause] = (),
                   when_not_matched_by_source: Sequence[Clause] = ()) -> DataFrame:
    """Every target row after the clauses, as ``new`` (null if deleted), beside ``old``; nothing is inserted.

    ``source`` has one row per key and is read from files, so that it is
    broadcast if it is small: target rows then stay where they are.
    """
    t = _keyed(target, keys, "t", target.columns)
    s = _keyed(source, keys, "s", source.columns, extra=[F.lit(False).alias("_dup")])
    joined = t.join(s, [f"_k{i}" for i in range(len(keys))], "left")
    action, values = _clause_chain(target, source.columns, keys, when_matched, (), when_not_matched_by_source)
    rows = joined.select("t", "s", action.alias("_action"))
    return rows.select(F.col("t").alias("old"), F.when(F.col("_action") != _DROP, F.struct(*values)).alias("new"))


def merge_inserts(target: DataFrame, source: DataFrame, keys: Sequence[str], when_not_matched: Sequence[Clause]) -> DataFrame:
    """Rows that the clauses insert for source rows whose key the target lacks.

    Only the target's keys are read, and only those that the source shares are
    gathered, so a target of any size is no more than scanned for a small source.
    """
    matched = target.select(*keys).join(source.select(*keys), list(keys), "left_semi").distinct()
    alone = source.join(matched, list(keys), "left_anti")
    s = _keyed(alone, keys, "s", source.columns, extra=[
        F.lit(False).alias("_dup"), F.lit(None).cast(target.schema).alias("t")])
    action, values = _clause_chain(target, source.columns, keys, (), when_not_matched, ())
    return s.select("t", "s", action.alias("_action")).where(F.col("_action") != _DROP).select(*values)


def apply_deletes(target: DataFrame, winners: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
                  op_column: str = "op", delete_flag: str = "D") -> DataFrame:
    """Upsert the newest change per key and remove keys whose newest change is a delete.

    ``winners`` must hold one row per key (``latest_per_key`` output).
    """
    is_delete = F.col(f"s.{op_column}") == F.lit(delete_flag)
    return merge(
        target,
        winners,
        keys,
        when_matched=[Clause("delete", is_delete), Clause("update")],
        when_not_matched=[Clause("insert", ~is_delete)],
        source_unique=True,
    )


def sequence_guarded_upsert(target: DataFrame, winners: DataFrame, sequence_column: str,
                            keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Upsert where a change replaces the stored row only if its sequence value is greater.

    A null stored sequence always loses to a non-null one, and a null new
    sequence never wins, so late-arriving older changes cannot overwrite.
    ``winners`` must hold one row per key (``latest_per_key`` output).
    """
    newer = F.col(f"s.{sequence_column}").isNotNull() & (
        F.col(f"t.{sequence_column}").isNull()
        | (F.col(f"s.{sequence_column}") > F.col(f"t.{sequence_column}"))
    )
    return merge(target, winners, keys, when_matched=[Clause("update", newer)],
                 when_not_matched=[Clause("insert")], source_unique=True)


def match_keys(target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Classify keys: how many target rows hold each, and whether the source has it."""
    valid = F.lit(True)
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    t = target.where(valid).groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows"))
    s = source.where(valid).select(*keys).distinct().withColumn("in_source", F.lit(True))
    return t.join(s, list(keys), "full").select(
        *keys,
        F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce(F.col("in_source"), F.lit(False)).alias("in_source"),
    )


def matched_updates(target: DataFrame, winners: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
                    columns: Sequence[str] = NON_KEY_COLUMNS) -> DataFrame:
    """The matched branch: each target row whose key has a winner, with ``columns`` taken from it."""
    types = dict(target.dtypes)
    w = winners.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in columns])
    joined = target.select(*target.columns).join(w, list(keys), "inner")
    return joined.select(
        *[F.col(f"_s_{c}").cast(types[c]).alias(c) if c in columns else F.col(c) for c in target.columns]
    )


def unmatched_inserts(target: DataFrame, winners: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """The not-matched branch: winners whose key has no target row, in the target's types."""
    return winners.join(target.select(*keys), list(keys), "left_anti").select(
        *_conformed_source(winners, target))


def conflicting_matches(target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Keys that several distinct source rows would match in the target: the merge must raise on them."""
    cols = list(columns) if columns is not None else source.columns
    distinct_rows = source.select(*cols).distinct()
    counts = (
        distinct_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows")).where(F.col("source_rows") > 1)
    )
    t = target.groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows"))
    return counts.join(t, list(keys), "inner").select(*keys, "source_rows", "target_rows")


def partition_moves(target: DataFrame, winners: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
                    partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """Keys whose winner lands in another partition than a matching target row."""
    t = target.select(*keys, F.col(partition_column).alias("old_state"))
    s = winners.select(*keys, F.col(partition_column).alias("new_state"))
    moved = t.join(s, list(keys), "inner").where(~F.col("old_state").eqNullSafe(F.col("new_state")))
    return moved.select(*keys, "old_state", "new_state").distinct()


def merge_summary(target: DataFrame, winners: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
                  partition_column: str = PARTITION_COLUMN, op_column: str = "op",
                  delete_flag: str = "D") -> DataFrame:
    """One row saying what an upsert of ``winners`` does to ``target``, from a single join."""
    t = _keyed(target, keys, "t", [partition_column])
    s = _keyed(winners, keys, "s", [partition_column, op_column])
    j = t.join(s, [f"_k{i}" for i in range(len(keys))], "full")
    in_t, in_s = F.col("t").isNotNull(), F.col("s").isNotNull()
    matched = in_t & in_s
    moved = matched & ~F.col(f"t.{partition_column}").eqNullSafe(F.col(f"s.{partition_column}"))
    flagged = matched & (F.col(f"s.{op_column}") == F.lit(delete_flag))
    summary = j.agg(
        F.count_if(matched).alias("updated"),
        F.count_if(~in_t).alias("inserted"),
        F.count_if(~in_s).alias("untouched"),
        F.count_if(moved).alias("partition_moves"),
        F.count_if(flagged).alias("matched_delete_flags"),
    )
    return summary.select(
        (F.col("updated") + F.col("untouched") + F.col("inserted")).alias("result_rows"),
        "updated", "inserted", "untouched", "partition_moves", "matched_delete_flags",
    )


def partitions_to_rewrite(target: DataFrame, winners: DataFrame, keys: Sequence[str] = KEY_COLUMNS,
                          partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """Partition values a copy-on-write upsert must rewrite, with their sizes.

    A partition must be rewritten when a winner lands in it or when it holds a
    target row whose key has a winner (the old copy must go). Null is a
    partition value of its own.
    """
    p = partition_column
    # Null-safe, as an ordinary equality would filter the winners for this join alone and have them computed twice.
    changed = winners.select(*[F.col(k).alias(f"_changed_{k}") for k in keys], F.lit(True).alias("_touched"))
    same = [F.col(k).isNotNull() & F.col(k).eqNullSafe(F.col(f"_changed_{k}")) for k in keys]
    held = target.select(*keys, p).join(changed, same, "left").select(
        p, F.lit(1).alias("_held"), F.lit(0).alias("_new"), F.coalesce("_touched", F.lit(False)).alias("_touched"))
    arriving = winners.select(F.col(p).cast(target.schema[p].dataType), F.lit(0), F.lit(1), F.lit(True))
    sizes = held.union(arriving).groupBy(p).agg(
        F.sum("_held").alias("rows_before"), F.sum("_new").alias("winners_in"), F.max("_touched").alias("_touched"))
    return sizes.where("_touched").drop("_touched")
