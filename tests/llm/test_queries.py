"""What the ready-made runs return, against plain versions of their rules over a small table."""

from __future__ import annotations

import hashlib
import re

import corpus_pipeline
from dwcforge.llm import queries
from dwcforge.sources import read_table

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
SECRETS = {"assign": ASSIGNED, "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
PERSONAL = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}


def sha(spans):
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_personal(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": all(int(part) <= 255 for part in found.split(".")) if kind == "ip" else None,
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_secrets_hold_every_match_of_the_plain_patterns(spark, small):
    found = {r.doc_id: r for r in queries.document_secrets(spark, small).collect()}
    least, total = {"assign": 6, "access": 20, "hex": 24}, 0
    for doc_id, text in texts(spark, small).items():
        spans = [
            (m.start(), i, kind, m.end())
            for i, (kind, pattern) in enumerate(SECRETS.items()) for m in pattern.finditer(text)
            if len(m[m.re.groups]) >= least[kind]
        ]
        row, listed = found.pop(doc_id), [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert row.base_sha256 == sha(listed)
        assert set(listed) - {""} <= set(row.spans.split(","))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[2] == k for s in spans) for k in SECRETS]
        total += len(spans)
    assert total and not found


def test_personal_data_holds_every_match_of_the_plain_patterns(spark, tiny):
    found, total = {r.doc_id: r for r in queries.document_personal_data(spark, tiny).collect()}, 0
    for doc_id, text in texts(spark, tiny).items():
        spans = {k: [m.span() for m in p.finditer(text) if is_personal(k, m[0])] for k, p in PERSONAL.items()}
        row, listed = found.pop(doc_id), [f"{k}:{a}:{b}" for k, own in spans.items() for a, b in own]
        assert row.base_sha256 == sha(listed)
        assert set(listed) <= set(row.spans.split(","))
        assert [row[f"n_{k}"] for k in PERSONAL] == [len(own) for own in spans.values()]
        total += len(listed)
    assert total and not found


def test_pipeline_keeps_clean_documents_and_encodes_them(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    corpus = corpus_pipeline.run(spark, tiny)
    assert corpus.columns[: len(docs.columns)] == docs.columns and "token_ids" in corpus.columns
    kept, every = {r.doc_id for r in corpus.collect()}, {r.doc_id for r in docs.collect()}
    groups = {r.doc_id: r.component_id for r in queries.near_duplicate_documents(spark, tiny).collect()}
    tainted = {r.doc_id for r in queries.decontaminate_documents(spark, tiny).collect() if r.contaminated}
    toxic = {r.doc_id for r in queries.document_toxicity(spark, tiny).collect() if r.predicted}
    assert kept < every and not kept & (tainted | toxic)
    # A clean document without near copies always stays.
    alone = {d for d, g in groups.items() if list(groups.values()).count(g) == 1}
    assert alone - tainted - toxic <= kept
    assert len({groups[d] for d in kept}) == len(kept)
