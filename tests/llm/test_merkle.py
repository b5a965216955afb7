import pytest
from pyspark.sql.functions import col, concat, lit

from accesslens.llm.merkle import (
    Manifest,
    build_manifest,
    folded_root,
    hash_documents,
    leaf_digest,
)
from tests.llm import brute_force
from tests.llm.support import edge_case_texts, table
from tests.support import to_multiset, explain_plan

DOCS_SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# Sizes at and around powers of three. The last two names would sort in reverse order in UTF-16.
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "B": 3,
    "a": 4,
    "b": 9,
    "c": 10,
    "hot": 100,
    "￮": 27,
    "\U0001f331": 28,
}
ROWS = [
    (7 * n - 20, name, "xx", n, f"é{n}")
    for name, size in SOURCE_SIZES.items()
    for n in range(size)
]


def expected(rows: list[tuple], fan_out: int = 3):
    return to_multiset(
        (*row[:2], *rest) for row, *rest in brute_force.manifest(rows, fan_out)
    )


@pytest.mark.parametrize("fan_out, band_levels", [(3, 4), (2, 3)])
def test_proofs_match_brute_force_for_any_band_size(no_broadcast, fan_out, band_levels):
    leaves = hash_documents(table(no_broadcast, ROWS[::-1], DOCS_SCHEMA))
    manifest = build_manifest(leaves, fan_out, band_levels)
    proofs = manifest.proofs()
    assert to_multiset(proofs) == expected(ROWS, fan_out)
    assert manifest.root == brute_force.manifest(ROWS, fan_out)[0][3]
    assert dict(manifest.subroots().drop("subroot").collect()) == SOURCE_SIZES
    assert "NestedLoop" not in explain_plan(proofs) and "Cartesian" not in explain_plan(
        proofs
    )


def test_every_edge_case_row_becomes_a_leaf(spark):
    rows = [(n % 7, None, None, None, text) for n, text in enumerate(edge_case_texts())]
    rows += [
        (None, None, "-", 0, "-"),
        (None, None, None, None, None),
        rows[3],
        rows[3],
    ]
    assert to_multiset(
        build_manifest(hash_documents(table(spark, rows, DOCS_SCHEMA))).proofs()
    ) == expected(rows)


def test_root_is_leaf_for_single_document_and_none_for_empty_input(spark):
    leaves = hash_documents(table(spark, ROWS[:1], DOCS_SCHEMA))
    ((_, _, leaf, subroot, root, proof),) = build_manifest(leaves).proofs().collect()
    assert leaf == subroot == root and proof == []
    empty = build_manifest(leaves.limit(0))
    assert empty.root is None and empty.proofs().collect() == []


def test_modified_fields_fail_verification_and_extra_columns_are_preserved(spark):
    extra_cols = {name: lit("mine") for name in ("tree", "lo", "level", "a.b", "root")}
    docs = table(spark, ROWS[:40], DOCS_SCHEMA).withColumns(
        {"leaf": leaf_digest(), **extra_cols}
    )
    variants = [
        ("doc_id", "source", "lang", "n_chars", "text"),
        ("doc_id", "source", "lang", "n_chars", concat("text", lit(" "))),
        ("doc_id", "source", lit(None), "n_chars", "text"),
        (col("doc_id") + 1, "source", "lang", "n_chars", "text"),
    ]
    checks = (
        folded_root(leaf_digest(*fields), "proof") == col("root") for fields in variants
    )
    actual = (
        build_manifest(docs).proofs().select("tree", "lo", "level", "`a.b`", *checks)
    )
    assert to_multiset(actual) == {(*["mine"] * 4, True, False, False, False): 40}


def test_reloaded_manifest_returns_proofs_and_detects_changes(spark, work):
    def hash_rows(rows: list[tuple]):
        return hash_documents(table(spark, rows, DOCS_SCHEMA))

    rows = [(n, "a" if n else None, "xx", 1, "text") for n in [None, *range(6)]]
    with pytest.raises(FileNotFoundError):
        Manifest.read(work)
    build_manifest(hash_rows(rows), band_levels=1).write(work)
    manifest = Manifest.read(work)
    assert to_multiset(manifest.proofs()) == expected(rows)
    assert manifest.changes(hash_rows(rows[::-1])).collect() == []
    updated_rows = [
        *rows[1:-1],
        rows[2],
        (5, "b", "xx", 1, "text"),
        (9, None, None, None, None),
    ]
    changes = {None: "removed", 1: "added", 5: "altered", 9: "added"}
    assert dict(manifest.changes(hash_rows(updated_rows)).collect()) == changes


def test_rejects_fan_out_below_two(spark):
    with pytest.raises(ValueError, match="fan_out"):
        build_manifest(hash_documents(table(spark, ROWS, DOCS_SCHEMA)), fan_out=1)
