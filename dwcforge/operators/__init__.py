"""DataFrame -> DataFrame operators for ``DataFrame.transform``.

Operators are lazy: they build plans and start no Spark job.
"""

from .audit import StepCounter, approx_key_audit, approx_value_profile, key_audit
from .cleaning import (
    CONTINENTS,
    OCEANS,
    add_prefix,
    clean_whitespace,
    fossil_fields,
    move_continents,
    move_entities,
    move_oceans,
    normalize_nulls,
    occurrence_id,
    replace_values,
    trim_value,
)
from .columns import (
    constant_columns,
    drop_columns,
    drop_unmapped_columns,
    empty_extension,
    ensure_extension,
    rename_columns,
    select_output_fields,
)
from .filters import drop_empty_rows, drop_matched_string, select_matched_string, valid_media_rows
from .joins import chained_lookup_join, extension_semi_join, lookup_join
from .records import (
    collapse_synonyms,
    drop_duplicate_rows,
    forward_fill,
    group_first_non_null,
    ordered_string_agg,
)
from .values import (
    dms_coordinates,
    dynamic_properties,
    fuzzy_merge_columns,
    normalize_coordinates,
    normalize_timestamp,
    partial_date,
    split_and_explode,
    standardize_life_stage,
    standardize_sex,
    standardize_sex_and_life_stage,
)

__all__ = [
    "StepCounter", "approx_key_audit", "approx_value_profile", "key_audit",
    "CONTINENTS", "OCEANS", "add_prefix", "clean_whitespace", "fossil_fields",
    "move_continents", "move_entities", "move_oceans", "normalize_nulls",
    "occurrence_id", "replace_values", "trim_value",
    "constant_columns", "drop_columns", "drop_unmapped_columns", "empty_extension",
    "ensure_extension", "rename_columns", "select_output_fields",
    "drop_empty_rows", "drop_matched_string", "select_matched_string", "valid_media_rows",
    "chained_lookup_join", "extension_semi_join", "lookup_join",
    "collapse_synonyms", "drop_duplicate_rows", "forward_fill", "group_first_non_null",
    "ordered_string_agg",
    "dms_coordinates", "dynamic_properties", "fuzzy_merge_columns", "normalize_coordinates",
    "normalize_timestamp", "partial_date", "split_and_explode", "standardize_life_stage",
    "standardize_sex", "standardize_sex_and_life_stage",
]
