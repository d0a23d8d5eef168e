"""Map, list and JSON column functions used by the enrolment and score repairs.

All are built-in higher-order expressions (``map_filter``, ``aggregate``,
``exists``...), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prune_status_map(map_col, keys_col) -> Column:
    """Drop map keys that are not in the list; a null map (or list) leaves the map unchanged."""
    m, keys = _col(map_col), _col(keys_col)
    return F.when(m.isNull() | keys.isNull(), m).otherwise(F.map_filter(m, lambda k, v: F.array_contains(keys, k)))


def status_map_changed(before, after) -> Column:
    """True when pruning removed at least one key."""
    b, a = _col(before), _col(after)
    return F.coalesce(F.size(b) > F.size(a), F.lit(False)) & b.isNotNull() & a.isNotNull()


def flag_completed(map_col, count_col) -> Column:
    """True when the map is non-empty and its number of values equal to 2 equals the leaf count."""
    m, n = _col(map_col), _col(count_col)
    done = F.size(F.map_filter(m, lambda k, v: v == 2))
    return F.coalesce(m.isNotNull() & (F.size(m) > 0) & (done == n), F.lit(False))


def flag_svg_template(col) -> Column:
    """True when the serialised template map contains '.svg', in any case."""
    return F.coalesce(F.lower(F.to_json(_col(col))).contains(".svg"), F.lit(False))


def _bound(value, use) -> Column:
    """``use(value)`` with the value computed once, however often the lambdas in ``use`` refer to it."""
    return F.transform(F.array(_col(value)), use)[0]


def _first_of_key(ranked, keep_null: bool = False) -> Column:
    """From an array of structs sorted by ``key``, those that differ from the one before them."""
    def chosen(rows):
        def is_first(row, i):
            other = (i == 0) | ~row["key"].eqNullSafe(F.get(rows, i - 1)["key"])
            return row["key"].isNull() | other if keep_null else other
        return F.filter(rows, is_first)
    return _bound(ranked, chosen)


def merge_entries(entries) -> Column:
    """Fold an array of (key, value) structs into a map where a later entry wins on equal keys.

    ``map_from_entries`` rejects repeated keys, so entries that a later one
    replaces are dropped first. Sorting brings equal keys together, so the time
    grows with the number of entries and hardly faster.
    """
    def folded(e):
        newest_first = F.array_sort(F.transform(e, lambda x, i: F.struct(x["key"].alias("key"), (-i).alias("at"))))
        places = F.array_sort(F.transform(_first_of_key(newest_first), lambda x: -x["at"]))
        return F.map_from_entries(F.transform(places, lambda at: F.get(e, at)))
    return _bound(entries, folded)


def merge_maps(*maps) -> Column:
    """Merge maps left to right; the rightmost value wins on equal keys. Null maps are skipped."""
    entries = F.flatten(F.array(*[F.coalesce(F.map_entries(_col(m)), F.array()) for m in maps]))
    return merge_entries(entries)


def append_new_by_id(old, new, id_field: str = "attempt_id") -> Column:
    """Append the JSON items of ``new`` whose ``id_field`` is in no item of ``old`` and in no earlier one of ``new``.

    Items without the field are always appended.
    """
    path = f"$.{id_field}"

    def ranked(items, source: int):
        return F.transform(items, lambda x, i: F.struct(F.get_json_object(x, path).alias("key"), F.lit(source).alias("source"), i.alias("at")))

    def appended(lists):
        both = F.array_sort(F.concat(ranked(lists["old"], 0), ranked(lists["new"], 1)))
        fresh = F.filter(_first_of_key(both, keep_null=True), lambda x: x["source"] == 1)
        places = F.array_sort(F.transform(fresh, lambda x: x["at"]))
        return F.concat(lists["old"], F.transform(places, lambda at: F.get(lists["new"], at)))

    none = F.array().cast("array<string>")
    return _bound(F.struct(F.coalesce(_col(old), none).alias("old"), F.coalesce(_col(new), none).alias("new")), appended)


def collect_merged(df, keys: list[str], maps: list[str] = (), lists: list[str] = (), order: str | None = None):
    """Per group, fold maps into one map (a later row wins on equal keys) and lists into one list.

    Rows are ordered by ``order`` inside each group before folding, so "later"
    is defined; the fold runs over ``collect_list`` of one group, which holds
    one entity's rows (e.g. one learner's activity), never a whole table.
    """
    row = F.struct(*([F.col(order).alias("__order")] if order else []), *[F.col(c) for c in [*maps, *lists]])
    rows = F.collect_list(row)
    if order:
        rows = F.array_sort(rows, lambda a, b: F.when(a["__order"] < b["__order"], -1)
                            .when(a["__order"] > b["__order"], 1).otherwise(0))
    g = df.groupBy(*keys).agg(rows.alias("__rows"))
    def entries_of(field: str):
        return lambda r: F.coalesce(F.map_entries(r[field]), F.array())

    def items_of(field: str):
        return lambda r: F.coalesce(r[field], F.array())

    out = [F.col(k) for k in keys]
    for m in maps:
        out.append(merge_entries(F.flatten(F.transform("__rows", entries_of(m)))).alias(m))
    for lst in lists:
        out.append(F.flatten(F.transform("__rows", items_of(lst))).alias(lst))
    return g.select(*out)
