"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from dwcforge.plans import jobs, reports

TABLES = (
    "zoo_export", "zoo_images", "fossil_export", "herbarium_export", "cryptogam_export",
    "taxon_catalogue", "taxon_names", "cryptogam_images", "occurrence_store", "dataset_meta",
)

def _pairs():
    """Every public NAME_SQL constant beside the job it checks (``name_job`` or ``name``)."""
    out = []
    for module in (jobs, reports):
        own = [c for c in vars(module) if c.endswith("_SQL") and not c.startswith("_")]
        if module is reports:
            own = [c for c in own if c not in vars(jobs)]
        for const in sorted(own):
            base = const[:-4].lower()
            job = getattr(module, base + "_job", None) or getattr(module, base, None)
            if job is not None:
                out.append((job, getattr(module, const)))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    """The scale tables and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_equals_reference_sql(spark, folder, duck, job, sql):
    df = job(spark, folder)
    got = Counter(tuple(r) for r in df.collect())
    result = duck.sql(sql)
    assert list(result.columns) == df.columns
    want = Counter(tuple(r) for r in result.fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
