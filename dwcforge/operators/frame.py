"""Exact, case-sensitive column access.

Spark resolves names case-insensitively by default, so ``Identifier`` and
``identifier`` in one table are ambiguous to ``F.col``. Operators resolve
names in Python against ``df.columns``. When no two names collide ignoring
case (the usual table) columns are addressed directly and updates go through
one ``withColumns`` call. When names do collide, every column first gets a
unique temporary name and the result is renamed back in one projection. The
caller's ``spark.sql.caseSensitive`` is left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

class Ref:
    """An unchanged input column, named rather than built as a Column object."""

    __slots__ = ("name",)

    def __init__(self, name: str):
        self.name = name


Output = list[tuple[str, "Column | Ref"]]


def quoted(name: str) -> str:
    """A column name as an identifier Spark parses literally."""
    return "`" + name.replace("`", "``") + "`"


def needs_exact_names(names: Iterable[str]) -> bool:
    """True when two names are equal ignoring case."""
    names = list(names)
    return len({n.lower() for n in names}) != len(names)


class Columns:
    """Exact-name view of a DataFrame's columns."""

    def __init__(self, df: DataFrame):
        self.names = list(df.columns)
        self.types = [f.dataType for f in df.schema.fields]
        self.exact = needs_exact_names(self.names)
        if self.exact:
            self.temp = [f"__c{i}" for i in range(len(self.names))]
            self.frame = df.toDF(*self.temp)
        else:
            self.temp = list(self.names)
            self.frame = df
        self._index = {}
        for i, n in enumerate(self.names):
            self._index.setdefault(n, i)

    def __contains__(self, name: str) -> bool:
        return name in self._index

    def __getitem__(self, name: str) -> Column:
        return F.col(quoted(self.temp[self._index[name]]))

    def is_string(self, name: str) -> bool:
        return isinstance(self.types[self._index[name]], StringType)

    def passthrough(self) -> Output:
        """Every column unchanged, in order (as references, built only when needed)."""
        return [(n, Ref(t)) for n, t in zip(self.names, self.temp)]

    def string_names(self) -> list[str]:
        return [n for n, t in zip(self.names, self.types) if isinstance(t, StringType)]

    def restore(self, df: DataFrame) -> DataFrame:
        """Give a row-filtered ``frame`` its original names back."""
        return df.toDF(*self.names) if self.exact else df


def _as_column(value) -> Column:
    return F.col(quoted(value.name)) if isinstance(value, Ref) else value


def rebuild(df: DataFrame, build: Callable[[Columns], Output]) -> DataFrame:
    """Project ``df`` to the (name, column) pairs that ``build`` returns.

    Computed columns are added in one ``withColumns`` call and the result is
    ordered and named in one ``selectExpr`` call, so a wide table costs two
    driver round trips rather than two per column.
    """
    cols = Columns(df)
    out = build(cols)
    computed = {f"__out{i}": v for i, (_, v) in enumerate(out) if not isinstance(v, Ref)}
    if any(k in cols for k in computed):
        return cols.frame.select(*[_as_column(c).alias(n) for n, c in out])
    staged = cols.frame.withColumns(computed) if computed else cols.frame
    exprs = [
        f"{quoted(v.name if isinstance(v, Ref) else f'__out{i}')} AS {quoted(n)}" for i, (n, v) in enumerate(out)
    ]
    return staged.selectExpr(*exprs)


def replace_or_append(out: Output, name: str, value) -> Output:
    """Replace the column named exactly ``name`` in place, or append it."""
    for i, (n, _) in enumerate(out):
        if n == name:
            out[i] = (name, value)
            return out
    out.append((name, value))
    return out


def with_exact(df: DataFrame, updates: Callable[[Columns], dict[str, Column]]) -> DataFrame:
    """Replace or append columns by exact name, keeping the others in order."""
    cols = Columns(df)
    changes = updates(cols)
    if not changes:
        return df
    if not cols.exact and not needs_exact_names(list(cols.names) + [n for n in changes if n not in cols]):
        return cols.frame.withColumns(changes)
    out = cols.passthrough()
    for name, value in changes.items():
        replace_or_append(out, name, value)
    return cols.frame.select(*[_as_column(c).alias(n) for n, c in out])


def with_sql(df: DataFrame, updates: dict[str, str], fallback: Callable[[Columns], dict[str, Column]]) -> DataFrame:
    """Replace columns by SQL expressions in one ``selectExpr`` call.

    ``updates`` maps exact names to SQL expressions that refer to other columns
    by quoted name. Used for wide, column-wise steps, where building one
    Column object per column costs a driver round trip each. Tables whose
    names collide ignoring case use ``fallback`` through ``with_exact``.
    """
    names = list(df.columns)
    if needs_exact_names(names) or any(n not in names for n in updates):
        return with_exact(df, fallback)
    if not updates:
        return df
    return df.selectExpr(*[f"{updates[n]} AS {quoted(n)}" if n in updates else quoted(n) for n in names])


def chosen(cols: Columns, only: Mapping[str, Iterable[str]]) -> Column:
    """True for rows that hold, in each column that ``only`` names, one of its values."""
    require(cols, only, KeyError, "only")
    out = F.lit(True)
    for name, values in only.items():
        out = out & F.coalesce(cols[name].isin(*values), F.lit(False))
    return out


def require(df_or_cols: DataFrame | Columns, names: Iterable[str], error=KeyError, what: str = "") -> None:
    """Raise ``error`` naming the columns that are absent."""
    present = df_or_cols.names if isinstance(df_or_cols, Columns) else df_or_cols.columns
    missing = [n for n in names if n not in present]
    if missing:
        raise error(f"{what or 'operator'}: missing column(s) {missing}")
