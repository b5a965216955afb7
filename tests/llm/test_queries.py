"""Compare the built-in corpus queries with brute-force results on a snapshot."""

import os
import re
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from accesslens.llm import merkle, queries
from tests.llm import brute_force
from tests.llm.support import words
from tests.support import to_multiset


@pytest.fixture(scope="module")
def folder(folders):
    return folders["sf0.001"]


def pairs(folder: str, table_name: str, *columns: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet").select(columns)
    return dict(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def texts(folder):
    return pairs(folder, "documents", "doc_id", "text")


def test_quality_verdicts(spark, folder, texts):
    rows = {
        row.doc_id: row for row in queries.quality_verdicts(spark, folder).collect()
    }
    assert {n: row[1:6] for n, row in rows.items()} == {
        n: brute_force.text_counts(text) for n, text in texts.items()
    }
    for doc_id, is_high_quality in pairs(folder, "labels", "doc_id", "quality").items():
        assert rows[doc_id].kept == (is_high_quality and not rows[doc_id].base_failed)
    clean_rows = [
        row for row in rows.values() if not row.base_failed and not row.n_symbols
    ]
    assert np.mean([row.kept for row in clean_rows]) >= 0.98


def test_embedding_duplicates(spark, folder):
    expected = brute_force.cosine_groups(
        pairs(folder, "embeddings", "vec_id", "embedding")
    )
    rows = queries.embedding_duplicates(spark, folder).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in rows} == expected


def test_secret_report(spark, folder, texts):
    docs = queries.read_table(spark, folder, "documents")
    unlabelled = docs.selectExpr(
        "text", "0 AS start", "0 AS end", "boolean(NULL) AS is_secret"
    )
    expected = []
    for doc_id, text in texts.items():
        spans = brute_force.base_secrets(text, whole_matches=True)
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        kinds = [span[0] for span in spans]
        counts = map(kinds.count, ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, brute_force.sha256_hex(serialized), serialized)
        )
    assert to_multiset(queries.secret_report(docs, unlabelled)) == to_multiset(expected)


def test_reported_spans_are_full_matches_sorted_by_start_offset(spark):
    # These credentials are synthetic test data.
    hex_token = "0123456789abcdef01234567"
    access_key = "AKIA" + "B" * 16
    expected = {
        f'\U0001f600 TOKEN = "{hex_token}"': "assign:2:35,hex:11:35",
        f"{hex_token}apikey={access_key}": "hex:0:25,assign:24:51,access:31:51",
        "PASSWORD=short Secret':'longer": "assign:15:30",
    }
    docs = spark.createDataFrame(enumerate(expected), "doc_id bigint, text string")
    unlabelled = docs.selectExpr(
        "text", "0 AS start", "0 AS end", "boolean(NULL) AS is_secret"
    )
    report_df = queries.secret_report(docs, unlabelled).select(
        "doc_id", "spans", "base_sha256"
    )
    expected_rows = [
        (n, spans, brute_force.sha256_hex(spans))
        for n, spans in enumerate(expected.values())
    ]
    assert to_multiset(report_df) == to_multiset(expected_rows)


def test_pseudonymized_documents(spark, folder, texts):
    actual = dict(
        queries.pseudonymized_documents(spark, folder)["doc_id", "text"].collect()
    )
    assert {n: len(text) for n, text in actual.items()} == {
        n: len(t) for n, t in texts.items()
    }
    assert all(
        actual[n] == text for n, text in texts.items() if not re.search(r"[\d@]", text)
    )
    email_pattern = r"(?<!\S)[a-z0-9.]+@[a-z0-9.]+\.[a-z]+"
    matches = [
        (n, match)
        for n, text in texts.items()
        for match in re.finditer(email_pattern, text)
    ]
    assert matches and [actual[n][slice(*match.span())] for n, match in matches] == [
        brute_force.email_pseudonym(match[0], queries.get_pseudonym_key())
        for _, match in matches
    ]


def test_url_report(spark, folder):
    urls = pairs(folder, "pages", "page_id", "url")
    expected = []
    parts = {
        n: re.search("://([^/?#]*)([^?#]*)", url).groups() for n, url in urls.items()
    }
    pages = {
        n: (host.lower().removeprefix("www."), path)
        for n, (host, path) in parts.items()
    }
    blocklist = {page for n, page in pages.items() if n % 2}
    for n, (host, path) in parts.items():
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        fallback = 0, None, "block" if pages[n] in blocklist else "allow"
        expected.append(
            (n, host.lower(), path, *max(matching_rules, default=fallback)[1:])
        )
    pages_df = queries.read_table(spark, folder, "pages")
    pages_df = pages_df.selectExpr("page_id", "substring_index(url, '?', 1) AS url")
    report_df = queries.url_report(pages_df, pages_df.filter("page_id % 2 = 1")).drop(
        "canonical_url"
    )
    assert to_multiset(report_df) == to_multiset(expected)


def test_source_mix(spark, folder, texts):
    source_by_id = pairs(folder, "documents", "doc_id", "source")
    sizes = Counter()
    sampled = Counter()
    rows = queries.source_mix(spark, folder).collect()
    for row in rows:
        sizes[source_by_id[row.doc_id]] += len(words(texts[row.doc_id]))
        sampled[row.source] += row.taken
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}
    targets = brute_force.redistribute_targets(sizes, weights, sizes.total())
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert len(rows) == len(texts) and sampled == pytest.approx(targets, abs=0.5)


def test_simhash_duplicates(spark, folder, texts):
    fingerprints = {n: brute_force.simhash(text) for n, text in texts.items()}
    groups = brute_force.hamming_groups(fingerprints)
    expected = [(n, f"{fingerprints[n]:016x}", groups[n]) for n in sorted(texts)]
    assert sorted(queries.simhash_duplicates(spark, folder).collect()) == expected


def test_repeated_passages(spark, folder, texts):
    assert sorted(queries.repeated_passages(spark, folder).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force.remove_repeated_spans(
            list(texts.items())
        )
    )


def test_packed_documents(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    token_ids = {
        n: [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        for n, t in texts.items()
    }
    rows = queries.packed_documents(spark, folder).collect()
    for row in rows:
        chunk = np.array(
            token_ids[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(chunk) and row.offset + row.length <= 1024
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert len({row.sequence_id for row in rows}) <= 1.02 * total_tokens / 1024


def test_archived_pages(spark, folder):
    pages = {
        n: html.encode()
        for n, html in pairs(folder, "pages", "page_id", "html").items()
    }
    assert sorted(
        row[:3] for row in queries.archived_pages(spark, folder).collect()
    ) == [
        (n, len(data), b32encode(sha1(data).digest()).decode())
        for n, data in sorted(pages.items())
    ]


def test_manifest_report(spark, folder):
    docs = queries.read_table(spark, folder, "documents").select(*merkle.LEAF_FIELDS)
    # Intentionally corrupt every third document.
    received = docs.selectExpr(
        "*", "if(doc_id % 3 = 0, text || '.', text) AS received_text"
    )
    expected = brute_force.verify_manifest(
        docs.collect(), lambda row: row.text + "." * (row.doc_id % 3 == 0)
    )
    assert to_multiset(queries.manifest_report(received)) == to_multiset(expected)
    assert {(row[0] % 3 == 0, row[-1]) for row in expected} == {
        (True, False),
        (False, True),
    }


def test_document_languages(spark, folders):
    langs = pairs(folders["sf0.01"], "documents", "doc_id", "lang")
    rows = queries.document_languages(spark, folders["sf0.01"]).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(langs)
    ]
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_trie_report(spark, folder):
    turns = queries.read_table(spark, folder, "conversations")
    expected = brute_force.trie_nodes(
        brute_force.ordered_conversations(turns.collect())
    )
    assert to_multiset(queries.trie_report(turns)) == to_multiset(expected)
