"""Check query digests against reference results computed in SQL or Python from the sample tables."""

import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from planledger.llm import queries
from planledger.llm.corpus import SCHEMAS, WORD_TOKENIZER, get_tokenizer_path
from tests.llm.support import extract_terms
from tests.support.tables import to_multiset


def read_sorted_rows(data_dir, table, *columns):
    return sorted(to_multiset(pq.read_table(f"{data_dir}/{table}.parquet"), *columns))


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "shared_lines", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(compiling_spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(queries.statement(name)).to_arrow_table()
    result = getattr(queries, name)(compiling_spark, sample_dir).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert to_multiset(result) == to_multiset(expected)


def test_token_digests_match_tokenizer_output(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in read_sorted_rows(sample_dir, "documents", "doc_id", "text"):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert to_multiset(queries.token_file_contents(spark, sample_dir)) == Counter(
        expected
    )


def test_every_page_is_indexed_with_its_digest(spark, sample_dir):
    expected, first_id_by_payload = [], {}
    for page_id, html in read_sorted_rows(sample_dir, "pages", "page_id", "html"):
        payload = html.encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    result = queries.archived_pages(spark, sample_dir)
    assert to_multiset(result, *result.columns[:5]) == Counter(expected)


def test_detects_license_names_at_any_position(spark, sample_dir):
    label_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    expected = []
    for doc_id, text in read_sorted_rows(sample_dir, "documents", "doc_id", "text"):
        words = extract_terms(text)
        matches = {
            start: label
            for start in range(len(words))
            for name, label in label_by_name.items()
            if words[start : start + len(name.split())] == name.split()
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        expected.append(
            (doc_id, len(words), *match_stats, ",".join(sorted(set(matches.values()))))
        )
    result = queries.license_findings(spark, sample_dir).toArrow()
    assert to_multiset(result, *result.column_names[:6]) == Counter(expected)
    assert {("apache,apache-2.0",), ("cc-by-nc",), ("gpl,gpl-3.0",)} & to_multiset(
        result, "labels"
    ).keys()
