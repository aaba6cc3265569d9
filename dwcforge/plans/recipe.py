"""Declarative recipes: renames, constants, then named steps with parameters.

A recipe is a plain dict::

    {
        "mapping": {"createdDate": "modified"},          # renames, all at once
        "defaults": {"institutionCode": "XNM"},          # constants (or Columns)
        "transformations": [{"function": "clean_whitespace", "params": {}}, ...],
        "unmapped": ["synonyms"],                       # for drop_unmapped_columns
        "load": {"database_table_pk_column": "occurrenceID"},  # for drop_duplicate_rows
        "order_by": "line_no",                          # source row order
    }

``apply_recipe`` folds the steps over a DataFrame with ``DataFrame.transform``;
nothing runs until a sink acts. Step names are those the export recipes use,
plus the operator names of this package. ``custom_steps`` adds a user's own
table-to-table functions, called with the step's params as keyword arguments.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import operators as O
from ..operators.frame import rebuild, replace_or_append

log = logging.getLogger(__name__)

Step = Callable[..., DataFrame]


def _constants(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Constants may be plain values or Columns over the input (per-row defaults)."""
    if not defaults:
        return df
    given = [(n, v) for n, v in defaults.items() if isinstance(v, Column)]
    temp_of = {n: f"__default_{i}" for i, (n, _) in enumerate(given)}
    staged = df.select("*", *[v.alias(temp_of[n]) for n, v in given]) if given else df

    def build(c):
        out = [(n, col) for n, col in c.passthrough() if n not in temp_of.values()]
        for name, value in defaults.items():
            replace_or_append(out, name, c[temp_of[name]] if name in temp_of else F.lit(value))
        return out

    return rebuild(staged, build)


def _order(recipe: Mapping) -> str:
    order = recipe.get("order_by")
    if not order:
        raise ValueError("this step needs the recipe's order_by (source row order)")
    return order


def _split_and_explode(df: DataFrame, recipe: Mapping, column: str, delimiter: str) -> DataFrame:
    return O.split_and_explode(df, column, delimiter)


# Each entry: name -> (function(df, recipe, **params)).
def _steps() -> dict[str, Callable[..., DataFrame]]:
    s: dict[str, Callable[..., DataFrame]] = {
        "clean_whitespace": lambda df, r, columns=None, **p: O.clean_whitespace(df, columns),
        "forward_fill": lambda df, r, column: O.forward_fill(df, column, _order(r)),
        "addprefix": lambda df, r, target_column, prefix: O.add_prefix(df, target_column, prefix),
        "generate_occ_id_triplet": lambda df, r, **p: O.occurrence_id(df),
        "drop_columns": lambda df, r, columns_to_drop: O.drop_columns(df, columns_to_drop),
        "drop_unmapped_columns": lambda df, r, **p: O.drop_unmapped_columns(df, r.get("unmapped")),
        "drop_duplicate_rows": lambda df, r, **p: O.drop_duplicate_rows(
            df, _pk(r), _order(r)
        ),
        "drop_matched_string": lambda df, r, column_to_check, string_to_match: O.drop_matched_string(
            df, column_to_check, string_to_match
        ),
        "select_matched_string": lambda df, r, column_to_check, string_to_match: O.select_matched_string(
            df, column_to_check, string_to_match
        ),
        "drop_empty_rows": lambda df, r, column_to_check, only=None: O.drop_empty_rows(df, column_to_check, only),
        "generate_dms_coordinates_column": lambda df, r, degrees_column_name, minutes_column_name,
        seconds_column_name, direction_column_name, dms_column_name: O.dms_coordinates(
            df, degrees_column_name, minutes_column_name, seconds_column_name, direction_column_name, dms_column_name
        ),
        "create_date": lambda df, r, col_year, col_month, col_day, col_date: O.partial_date(
            df, col_year, col_month, col_day, col_date
        ),
        "replace_values": lambda df, r, columns_to_replace, to_replace, value="": O.replace_values(
            df, columns_to_replace, to_replace, value
        ),
        "merge_columns": lambda df, r, firstcolumn, secondcolumn, targetcolumn: O.fuzzy_merge_columns(
            df, firstcolumn, secondcolumn, targetcolumn
        ),
        "update_coordinates": lambda df, r, coordinate_column: O.normalize_coordinates(df, coordinate_column),
        "create_dynamicproperties": lambda df, r, list_of_columns: O.dynamic_properties(df, list_of_columns),
        "trim_value": lambda df, r, column, value, only=None: O.trim_value(df, column, value, only),
        "pal_move_continents": lambda df, r, **p: O.move_continents(df),
        "pal_move_oceans": lambda df, r, **p: O.move_oceans(df),
        "pal_adhoc_transform": lambda df, r, **p: O.fossil_fields(df),
        "pal_fix_synonyms": lambda df, r, **p: O.collapse_synonyms(
            df, p.get("key", "catalogNumber"), p.get("species", "Species name"), p.get("author", "Author"), _order(r)
        ),
        "clean_column_sex": lambda df, r, **p: O.standardize_sex(df),
        "clean_column_lifestage": lambda df, r, **p: O.standardize_life_stage(df),
        "split_and_explode": _split_and_explode,
        "convert_date_columns": lambda df, r, date_column, extra_formats=(): O.normalize_timestamp(
            df, date_column, tuple(extra_formats)
        ),
    }
    # The same steps under this package's operator names.
    s.update(
        {
            "add_prefix": s["addprefix"],
            "occurrence_id": s["generate_occ_id_triplet"],
            "dms_coordinates": s["generate_dms_coordinates_column"],
            "partial_date": s["create_date"],
            "fuzzy_merge_columns": s["merge_columns"],
            "normalize_coordinates": s["update_coordinates"],
            "dynamic_properties": s["create_dynamicproperties"],
            "move_continents": s["pal_move_continents"],
            "move_oceans": s["pal_move_oceans"],
            "fossil_fields": s["pal_adhoc_transform"],
            "collapse_synonyms": s["pal_fix_synonyms"],
            "standardize_sex": s["clean_column_sex"],
            "standardize_life_stage": s["clean_column_lifestage"],
            "normalize_timestamp": s["convert_date_columns"],
            "move_entities": lambda df, r, source_col, target_col, entities: O.move_entities(
                df, source_col, target_col, entities
            ),
            "normalize_nulls": lambda df, r, **p: O.normalize_nulls(df),
            "standardize_sex_and_life_stage": lambda df, r, **p: O.standardize_sex_and_life_stage(df),
        }
    )
    return s


def _pk(recipe: Mapping) -> str:
    pk = (recipe.get("load") or {}).get("database_table_pk_column")
    if not pk:
        raise ValueError("drop_duplicate_rows: load.database_table_pk_column is not set")
    return pk


STEPS = _steps()


def apply_recipe(
    df: DataFrame,
    recipe: Mapping,
    custom_steps: Mapping[str, Step] | None = None,
    strict: bool = False,
    counter: O.StepCounter | None = None,
    label: str = "",
) -> DataFrame:
    """Renames, then constants, then each named step in order.

    An unknown step name is skipped with a warning, or raises with ``strict``.
    Custom steps are called as ``f(df, **params)``. With a ``counter``, the
    rows read and the rows after each step are observed (named
    ``label:read``, ``label:1:step_name``, ...) and become available once a
    sink has run the plan; no extra pass over the data is made.
    """
    prefix = f"{label}:" if label else ""
    if counter is not None:
        df = counter.count(df, prefix + "read")
    out = O.rename_columns(df, recipe.get("mapping") or {})
    out = _constants(out, recipe.get("defaults") or {})
    custom = dict(custom_steps or {})
    for number, step in enumerate(recipe.get("transformations") or [], start=1):
        name = step.get("function")
        params = dict(step.get("params") or {})
        if name in custom:
            out = out.transform(custom[name], **params)
        elif name in STEPS:
            out = STEPS[name](out, recipe, **params)
        elif strict:
            raise KeyError(f"unknown recipe step {name!r}")
        else:
            log.warning("recipe step %r unknown, skipped", name)
            continue
        if counter is not None:
            out = counter.count(out, f"{prefix}{number}:{name}")
    return out
