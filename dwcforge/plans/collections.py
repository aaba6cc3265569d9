"""Dataset configs for the collections, and their lazy core and media tables.

Each ``*_config`` function returns a dataset config for ``publish_dataset``:
the same declarative recipes a data team keeps per export, with the source
tables passed in as ``inputs``. ``*_tables`` functions build the core and
media DataFrames lazily (no sink runs); the sinks are switched on by adding
``load`` settings, see ``with_sinks``.

Every source row carries ``line_no``, its position in the export; recipes use
it as ``order_by`` for keep-first, forward fill and folding.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .dataset import DatasetResult, build_dataset

INSTITUTION = "XNM"

ZOOLOGY = ("fish", "herptiles", "invertebrates", "invertebrate_types")
BIRDS_MAMMALS = ("birds", "mammals")
CRYPTOGAMS = ("algae", "fungi", "mosses")
POLLEN_MARK = "Pollensamlingen"

# Media URL prefix per dataset: the file name or relative path is appended.
MEDIA_URL = "https://media.example.org/images?dataset={dataset}&id=Full_size/"

# Placeholder words that mean "no value" in the zoology place columns.
PLACE_PLACEHOLDERS = ("UNKNOWN", "Unkown", "Unknown", "N/A")
COUNTRY_PLACEHOLDERS = ("UNKNOWN COUNTRY", "UNDETERMINED COUNTRY")

# Output fields of the published tables.
ZOOLOGY_FIELDS = (
    "occurrenceID", "institutionCode", "collectionCode", "catalogNumber", "eventDate", "modified",
    "country", "stateProvince", "waterBody", "recordedBy",
)
BIRDS_MAMMALS_FIELDS = ("occurrenceID", "catalogNumber", "sex", "sex_p", "lifeStage", "eventDate", "modified")
FOSSIL_ANIMAL_FIELDS = (
    "occurrenceID", "catalogNumber", "taxonRemarks", "country", "continent", "waterBody", "locality",
    "eventDate", "modified", "createdDate",
)
FOSSIL_PLANT_FIELDS = (
    "occurrenceID", "catalogNumber", "country", "continent", "waterBody", "locality", "eventDate", "modified",
    "createdDate",
)
CRYPTOGAM_FIELDS = (
    "occurrenceID", "catalogNumber", "country", "locality", "recordedBy", "eventDate", "modified",
    "scientificName", "scientificNameAuthorship",
)
HERBARIUM_FIELDS = (
    "occurrenceID", "catalogNumber", "verbatimLatitude", "verbatimLongitude", "eventDate", "scientificName",
)
MEDIA_FIELDS = ("occurrenceID", "identifier", "creator", "description", "license")


def _step(function: str, **params) -> dict:
    return {"function": function, "params": params}


def _defaults(collection_code: str) -> dict:
    return {"institutionCode": INSTITUTION, "collectionCode": collection_code, "basisOfRecord": "PreservedSpecimen"}


def _media_url(collection: str | None):
    """Media URL prefix of a dataset, or a per-row prefix from the ``collection`` column."""
    if collection is not None:
        return MEDIA_URL.format(dataset=collection)
    head, tail = MEDIA_URL.split("{dataset}")
    return F.concat(F.lit(head), F.col("collection"), F.lit(tail))


def _code(collection: str | None):
    return collection if collection is not None else F.col("collection")


def zoology_config(collection: str | None) -> dict:
    """Zoology export of one collection with its image list.

    With ``collection=None`` the config covers every collection in its input:
    each row's collection names its dataset, and the sinks write one output
    per collection from a single pass.
    """
    media_unmapped = ["CollCatID", "ImagePath", "ThumbPath", "ThumbFileName", "catalogNumber",
                      "institutionCode", "collection", "photographer"]
    if collection is not None:
        media_unmapped.append("collectionCode")
    config = {
        "dataset": collection or "zoology",
        "occurrence": {
            "mapping": {"createdDate": "modified"},
            "defaults": _defaults(_code(collection)),
            "order_by": "line_no",
            "transformations": [
                _step("clean_whitespace"),
                _step("generate_occ_id_triplet"),
                _step("replace_values", columns_to_replace=["country"], to_replace=list(COUNTRY_PLACEHOLDERS), value=""),
                _step("replace_values", columns_to_replace=["country", "stateProvince", "waterBody"],
                      to_replace=list(PLACE_PLACEHOLDERS), value=""),
                _step("trim_value", column="waterBody", value=":"),
                _step("trim_value", column="month", value="00"),
                _step("trim_value", column="day", value="00"),
                _step("create_date", col_year="year", col_month="month", col_day="day", col_date="eventDate"),
                _step("clean_whitespace"),
                _step("drop_empty_rows", column_to_check="catalogNumber"),
                _step("drop_unmapped_columns"),
            ],
            "unmapped": ["expeditionName", "endDay", "endMonth", "endYear", "synonyms"],
            "load": {"database_table_pk_column": "occurrenceID", "order_by": "line_no",
                     "dwc_fields": [*ZOOLOGY_FIELDS, "line_no"]},
        },
        "multimedia": {
            "mapping": {"CatalogNumber": "catalogNumber", "ImageFileName": "identifier"},
            "defaults": {**_defaults(_code(collection)), "type": "StillImage",
                         "license": "http://creativecommons.org/licenses/by/4.0/legalcode"},
            "order_by": "line_no",
            "transformations": [
                _step("clean_whitespace"),
                _step("generate_occ_id_triplet"),
                _step("addprefix", target_column="identifier", prefix=_media_url(collection)),
                _step("drop_unmapped_columns"),
            ],
            "unmapped": media_unmapped,
            "load": {"database_table_pk_column": "identifier", "order_by": "line_no"},
        },
    }
    if collection is None:
        config["dataset_column"] = "collectionCode"
    return config


def birds_mammals_config(collection: str | None) -> dict:
    """Bird and mammal exports: standardised sex and life stage, one row per occurrenceID, no images.

    With ``collection=None`` both are published in one run; the steps that only one
    of them takes then name it.
    """
    birds, mammals = {"only": {"collection": ["birds"]}}, {"only": {"collection": ["mammals"]}}
    config = {
        "dataset": collection or "birds_mammals",
        "occurrence": {
            "mapping": {"createdDate": "modified"},
            "defaults": {**_defaults(_code(collection)), "kingdom": "Animalia"},
            "order_by": "line_no",
            "transformations": [
                # Birds lose rows without a number as exported, mammals as cleaned.
                _step("drop_empty_rows", column_to_check="catalogNumber", **birds),
                _step("clean_whitespace"),
                _step("generate_occ_id_triplet"),
                _step("standardize_sex_and_life_stage"),
                _step("trim_value", column="month", value="00"),
                _step("trim_value", column="day", value="00"),
                _step("trim_value", column="modified", value="00", **birds),
                _step("trim_value", column="modified", value="-", **birds),
                _step("create_date", col_year="year", col_month="month", col_day="day", col_date="eventDate"),
                _step("convert_date_columns", date_column="modified"),
                _step("trim_value", column="dateIdentified", value="-"),
                _step("drop_empty_rows", column_to_check="catalogNumber", **mammals),
                _step("drop_duplicate_rows"),
                _step("drop_unmapped_columns"),
            ],
            "unmapped": ["expeditionName"],
            "load": {"database_table_pk_column": "occurrenceID", "order_by": "line_no",
                     "dwc_fields": [*BIRDS_MAMMALS_FIELDS, "line_no"] + ([] if collection else ["collectionCode"])},
        },
        # No image source: the extension is empty, with the mapped media columns.
        "multimedia": {"mapping": {"ImageFileName": "identifier", "photographer": "creator",
                                   "caption": "description", "licence": "license"}},
    }
    if collection is None:
        config["dataset_column"] = "collectionCode"
    return config


_FOSSIL_MAPPING = {
    "CatalogueID": "catalogNumber", "AssociatedMedia": "associatedMedia", "DateStamp": "modified",
    "CollYear": "year", "CollMonth": "month", "CollDay": "day", "Country": "country",
}


def fossil_config(collection: str) -> dict:
    """Fossil animals (continuation lines folded, images from the export) or plants."""
    code = "PAL" if collection == "animals" else "PALB"
    if collection == "animals":
        # Lines are folded by the ID as exported, before any field is derived, so
        # that the derived fields agree with the folded ones.
        texts = ["associatedMedia", "modified", "year", "month", "day", "country", "LocalityName", "SiteName",
                 "SpeciesName", "Author"]
        steps = [
            _step("clean_whitespace", columns=texts),
            _step("pal_fix_synonyms", key="catalogNumber", species="SpeciesName", author="Author"),
            _step("clean_whitespace", columns=["catalogNumber"]),
        ]
    else:
        steps = [_step("clean_whitespace")]
    steps += [
        _step("pal_move_continents"),
        _step("pal_move_oceans"),
        _step("pal_adhoc_transform"),
        _step("convert_date_columns", date_column="createdDate"),
        _step("create_date", col_year="year", col_month="month", col_day="day", col_date="eventDate"),
        _step("drop_empty_rows", column_to_check="catalogNumber"),
        _step("generate_occ_id_triplet"),
        _step("drop_duplicate_rows"),
    ]
    config = {
        "dataset": collection,
        "occurrence": {
            "mapping": _FOSSIL_MAPPING,
            "defaults": {"institutionCode": INSTITUTION, "collectionCode": code},
            "order_by": "line_no",
            "transformations": steps,
            "load": {"database_table_pk_column": "occurrenceID", "order_by": "line_no",
                     "dwc_fields": [*(FOSSIL_ANIMAL_FIELDS if collection == "animals" else FOSSIL_PLANT_FIELDS), "line_no"]},
        },
        "multimedia": {"mapping": {"CatalogueID": "catalogNumber", "AssociatedMedia": "identifier"}},
    }
    if collection == "animals":
        config["multimedia"] = {
            "mapping": {"CatalogueID": "catalogNumber", "AssociatedMedia": "identifier"},
            "defaults": {"institutionCode": INSTITUTION, "collectionCode": code, "type": "StillImage",
                         "license": "http://creativecommons.org/licenses/by/4.0/legalcode"},
            "order_by": "line_no",
            "transformations": [
                # Images of a continuation line belong to the specimen above it.
                _step("forward_fill", column="catalogNumber"),
                _step("clean_whitespace"),
                _step("drop_empty_rows", column_to_check="catalogNumber"),
                _step("drop_empty_rows", column_to_check="identifier"),
                _step("generate_occ_id_triplet"),
                _step("split_and_explode", column="identifier", delimiter="/"),
                _step("drop_empty_rows", column_to_check="identifier"),
                _step("drop_matched_string", column_to_check="identifier", string_to_match="tumnagel"),
                _step("addprefix", target_column="identifier", prefix=MEDIA_URL.format(dataset="pal")),
                _step("drop_duplicate_rows"),
            ],
            "load": {"database_table_pk_column": "identifier", "order_by": "line_no"},
        }
    return config


def cryptogam_config(collection: str | None) -> dict:
    """Cryptogam export with catalogue and name lookups; images from the shared list.

    With ``collection=None`` every collection in the input is published in one
    run; the shared image list must then carry a ``collection`` column naming
    the collection each row is tried against (see ``cryptogam_family_inputs``).
    """
    config = {
        "dataset": collection or "cryptogams",
        "occurrence": {
            "mapping": {
                "registreringsnummer_text": "catalogNumber", "lokal": "locality", "land": "country",
                "insamlare": "recordedBy", "aendrad_datum": "modified",
                "insamlingsaar": "year", "insamlingsmaanad": "month", "insamlingsdag": "day",
            },
            "defaults": _defaults(_code(collection)),
            "order_by": "line_no",
            "transformations": [
                _step("clean_whitespace"),
                _step("drop_empty_rows", column_to_check="catalogNumber"),
                _step("generate_occ_id_triplet"),
                _step("create_date", col_year="year", col_month="month", col_day="day", col_date="eventDate"),
                _step("convert_date_columns", date_column="modified"),
            ],
            "load": {"dwc_fields": [*CRYPTOGAM_FIELDS, "line_no"] + ([] if collection else ["collectionCode"])},
        },
        "multimedia": {
            "mapping": {"_fk_registreringsnummer": "catalogNumber", "fotograf": "creator",
                        "bildtext_krypto_s": "description", "webbsoekvaeg1": "identifier"},
            "defaults": {"collectionCode": _code(collection), "institutionCode": INSTITUTION,
                         "license": "http://creativecommons.org/licenses/by/4.0/legalcode"},
            "order_by": "line_no",
            "transformations": [
                _step("generate_occ_id_triplet"),
                _step("addprefix", target_column="identifier", prefix=_media_url(collection)),
                _step("drop_matched_string", column_to_check="identifier", string_to_match="tumme"),
                _step("drop_matched_string", column_to_check="identifier", string_to_match="stor"),
                _step("drop_empty_rows", column_to_check="identifier"),
            ],
            "load": {"dwc_fields": list(MEDIA_FIELDS) + ([] if collection else ["collectionCode"])},
        },
        "katalog": {"mapping": {}},
        "namn": {"mapping": {"namn": "scientificName", "auktor": "scientificNameAuthorship"}},
        "merges": [
            {"source": "katalog", "left_on": "katalogID", "right_on": "katalogID", "how": "left"},
            {"source": "namn", "left_on": "katalognamnsID", "right_on": "namnID", "how": "left"},
        ],
    }
    if collection is None:
        config["dataset_column"] = "collectionCode"
    return config


def herbarium_config(dataset: str) -> dict:
    """Vascular plants (pollen rows dropped) or the pollen collection (only pollen rows)."""
    pollen = dataset == "pollen"
    select = (
        [_step("clean_whitespace"), _step("select_matched_string", column_to_check="Herbarium", string_to_match=POLLEN_MARK)]
        if pollen else
        [_step("clean_whitespace"), _step("drop_matched_string", column_to_check="Herbarium", string_to_match=POLLEN_MARK)]
    )
    return {
        "dataset": dataset,
        "occurrence": {
            "mapping": {
                "HerbariumNumber": "catalogNumber", "startaar": "year", "startmaanad": "month", "startdag": "day",
            },
            "defaults": _defaults(dataset),
            "order_by": "line_no",
            "transformations": select + [
                _step("drop_empty_rows", column_to_check="catalogNumber"),
                _step("generate_occ_id_triplet"),
                _step("generate_dms_coordinates_column", degrees_column_name="latitud_grader",
                      minutes_column_name="latitud_minuter", seconds_column_name="latitud_sekuder",
                      direction_column_name="latitud_riktning", dms_column_name="verbatimLatitude"),
                _step("generate_dms_coordinates_column", degrees_column_name="longitud_grader",
                      minutes_column_name="longitud_minuter", seconds_column_name="longitud_sekunder",
                      direction_column_name="longitud_riktning", dms_column_name="verbatimLongitude"),
                _step("create_date", col_year="year", col_month="month", col_day="day", col_date="eventDate"),
            ],
            "load": {"dwc_fields": [*HERBARIUM_FIELDS, "line_no"]},
        },
        "multimedia": {"mapping": {"herbarienummer": "catalogNumber", "imaged_by": "creator",
                                   "webb_file_ref_large_NY": "identifier"}},
        "katalog": {"mapping": {"slaekte_plus_art": "scientificName"}},
        "merges": [{"source": "katalog", "left_on": "art_id", "right_on": "art_id", "how": "left"}],
    }


def copy_config(value):
    """Copy the dicts and lists of a config; Columns and other values are shared."""
    if isinstance(value, Mapping):
        return {k: copy_config(v) for k, v in value.items()}
    if isinstance(value, list):
        return [copy_config(v) for v in value]
    return value


def with_sinks(config: Mapping, out_root: str, table_path: str | None, dwca: bool = True) -> dict:
    """A copy of ``config`` with file, table and archive sinks switched on under ``out_root``."""
    cfg = copy_config(config)
    name = cfg.get("dataset", "dataset")
    core = cfg["occurrence"].setdefault("load", {})
    core.update({"write_to_file": True, "targetFilePath": f"{out_root}/{name}/occurrence", "delimiter": "\t"})
    if table_path:
        core.update({"write_to_db": True, "table_path": table_path})
        core.setdefault("database_table_pk_column", "occurrenceID")
    if dwca:
        core.update({"write_to_dwca": True, "dwcaPath": f"{out_root}/{name}/archive"})
    media = cfg.get("multimedia")
    if media and "transformations" in media:
        mload = media.setdefault("load", {})
        mload.update({"write_to_file": True, "targetFilePath": f"{out_root}/{name}/multimedia", "delimiter": "\t"})
    return cfg


def metadata_of(spark: SparkSession, folder: str, dataset: str) -> dict:
    """The archive metadata row of one dataset (a fixed, small table)."""
    rows = read_table(spark, folder, "dataset_meta").where(F.col("dataset") == dataset).collect()
    return rows[0].asDict() if rows else {}


def zoology_inputs(spark: SparkSession, folder: str, collection: str) -> dict[str, DataFrame]:
    exp = read_table(spark, folder, "zoo_export").where(F.col("collection") == collection)
    img = read_table(spark, folder, "zoo_images").where(F.col("collection") == collection)
    return {"occurrence": exp, "multimedia": img}


def birds_mammals_inputs(spark: SparkSession, folder: str, collection: str) -> dict[str, DataFrame]:
    return {"occurrence": read_table(spark, folder, "zoo_export").where(F.col("collection") == collection)}


def birds_mammals_family_inputs(spark: SparkSession, folder: str, collections=BIRDS_MAMMALS) -> dict[str, DataFrame]:
    """Birds and mammals at once: one filtered pass over the export."""
    return {"occurrence": read_table(spark, folder, "zoo_export").where(F.col("collection").isin(*collections))}


def fossil_inputs(spark: SparkSession, folder: str, collection: str) -> dict[str, DataFrame]:
    exp = read_table(spark, folder, "fossil_export").where(F.col("collection") == collection)
    inputs = {"occurrence": exp}
    if collection == "animals":
        inputs["multimedia"] = exp
    return inputs


def cryptogam_inputs(spark: SparkSession, folder: str, collection: str) -> dict[str, DataFrame]:
    return {
        "occurrence": read_table(spark, folder, "cryptogam_export").where(F.col("collection") == collection),
        "multimedia": read_table(spark, folder, "cryptogam_images"),
        "katalog": read_table(spark, folder, "taxon_catalogue"),
        "namn": read_table(spark, folder, "taxon_names"),
    }


def zoology_family_inputs(spark: SparkSession, folder: str, collections=ZOOLOGY) -> dict[str, DataFrame]:
    """All zoology collections at once: one filtered pass over each table."""
    exp = read_table(spark, folder, "zoo_export").where(F.col("collection").isin(*collections))
    img = read_table(spark, folder, "zoo_images").where(F.col("collection").isin(*collections))
    return {"occurrence": exp, "multimedia": img}


def cryptogam_family_inputs(spark: SparkSession, folder: str, collections=CRYPTOGAMS) -> dict[str, DataFrame]:
    """All cryptogam collections at once. Each shared image row is tried against
    every collection (a generator over the collection names, not a join); the
    media semi-join keeps the rows whose specimen is published."""
    images = read_table(spark, folder, "cryptogam_images").select(
        "*", F.explode(F.array(*[F.lit(c) for c in collections])).alias("collection")
    )
    return {
        "occurrence": read_table(spark, folder, "cryptogam_export").where(F.col("collection").isin(*collections)),
        "multimedia": images,
        "katalog": read_table(spark, folder, "taxon_catalogue"),
        "namn": read_table(spark, folder, "taxon_names"),
    }


def metadata_by_dataset(spark: SparkSession, folder: str, datasets) -> dict[str, dict]:
    """Archive metadata of several datasets (a fixed, small table)."""
    rows = read_table(spark, folder, "dataset_meta").where(F.col("dataset").isin(*datasets)).collect()
    return {r["dataset"]: r.asDict() for r in rows}


def herbarium_inputs(spark: SparkSession, folder: str, dataset: str) -> dict[str, DataFrame]:
    return {
        "occurrence": read_table(spark, folder, "herbarium_export"),
        "katalog": read_table(spark, folder, "taxon_catalogue"),
    }


FAMILIES = {
    **{c: (zoology_config, zoology_inputs) for c in ZOOLOGY},
    **{c: (birds_mammals_config, birds_mammals_inputs) for c in BIRDS_MAMMALS},
    "animals": (fossil_config, fossil_inputs),
    "plants": (fossil_config, fossil_inputs),
    **{c: (cryptogam_config, cryptogam_inputs) for c in CRYPTOGAMS},
    "vascular": (herbarium_config, herbarium_inputs),
    "pollen": (herbarium_config, herbarium_inputs),
}

FIELDS = {
    **{c: ZOOLOGY_FIELDS for c in ZOOLOGY},
    **{c: BIRDS_MAMMALS_FIELDS for c in BIRDS_MAMMALS},
    "animals": FOSSIL_ANIMAL_FIELDS,
    "plants": FOSSIL_PLANT_FIELDS,
    **{c: CRYPTOGAM_FIELDS for c in CRYPTOGAMS},
    "vascular": HERBARIUM_FIELDS,
    "pollen": HERBARIUM_FIELDS,
}


def collection_tables(spark: SparkSession, folder: str, dataset: str) -> DatasetResult:
    """Lazy core and media of one collection's dataset (no sinks)."""
    make_config, make_inputs = FAMILIES[dataset]
    return build_dataset(spark, make_config(dataset), make_inputs(spark, folder, dataset), strict=True)


def family_tables(spark: SparkSession, folder: str, family: str) -> DatasetResult:
    """Lazy core and media of a whole family ("zoology", "birds_mammals" or "cryptogams") in one pass."""
    make_config, make_inputs = {
        "zoology": (zoology_config, zoology_family_inputs),
        "birds_mammals": (birds_mammals_config, birds_mammals_family_inputs),
        "cryptogams": (cryptogam_config, cryptogam_family_inputs),
    }[family]
    return build_dataset(spark, make_config(None), make_inputs(spark, folder), strict=True)


def published_core(spark: SparkSession, folder: str, datasets: tuple[str, ...]) -> DataFrame:
    """Union of the published core fields of several collections of one family."""
    if tuple(datasets) == ZOOLOGY:
        return family_tables(spark, folder, "zoology").core.select(*ZOOLOGY_FIELDS)
    parts = [collection_tables(spark, folder, d).core.select(*FIELDS[d]) for d in datasets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zoology_lines_recipe() -> dict:
    """The zoology core recipe for lines of any collection: collectionCode from the line itself."""
    recipe = copy_config(zoology_config("fish")["occurrence"])
    recipe["defaults"] = {**recipe["defaults"], "collectionCode": F.col("collection")}
    return recipe
